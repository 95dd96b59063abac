"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors over all their stems, with document
frequencies of the whole corpus. For each document the examples with the highest cosine are
found exactly: posting lists of the rarer stems are read in full; frequent stems have a column
for each, and each block of examples stores their largest weights, so that a block is only read
if it could still place one of its examples among the nearest.

Most words of a toxic text are harmless, so near copies are all that such neighbours tell apart.
A second vote therefore compares the stems that mark toxic examples, with all other words as one
more term, so that a stray match in a long text weighs little. It decides as far as no example is close
as a whole. Votes become probabilities by way of examples that were held back. The examples that weigh most are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_engine.llm.training import fit_platt, labelled_sample, sigmoid
from exposure_engine.llm.words import slices, split_words

MAX_EXAMPLES = 4000
MAX_TERMS = 256
NEIGHBOURS = 15
BLOCK = 32
MIN_EVIDENCE = 15.0
COPY_SHARE = 0.5
STEM = 5
# Stems that have a column in the index of all stems, and texts that are compared in one go.
COLUMNS = 512
QUERIES = 256
# Cosines of whole texts vote with this power: unrelated texts of one language reach 0.3.
CLOSENESS = 4
# One example in so many is held back to calibrate scores, if that leaves enough of each label.
HELD_BACK = 3
LEAST_HELD_BACK = 20


def letter_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Stems of the words of letters, lower-cased, by way of the distinct white-space words.

    Returns the (vocabulary index, stem) pairs, ordered, then code and row of the texts' words.
    """
    words = split_words(texts)
    cleaned = pc.utf8_lower(pc.replace_substring_regex(words.vocabulary, r"[^\p{L}]+", " "))
    parts = pc.ascii_split_whitespace(cleaned)
    owner = np.repeat(np.arange(len(parts)), parts.value_lengths().to_numpy(zero_copy_only=False))
    found = parts.flatten()
    filled = pc.greater(pc.binary_length(found), 0)
    stems = pc.utf8_slice_codeunits(found.filter(filled), 0, STEM)
    return owner[filled.to_numpy(zero_copy_only=False)], stems, words.code, words.row


def term_counts(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, count) of the given terms in the texts, and the number of words of each text."""
    owner, found, code, words_row = letter_words(texts)
    term = pc.fill_null(pc.index_in(found, terms), -1).to_numpy(zero_copy_only=False)
    owner, term = owner[term >= 0], term[term >= 0]
    first, last = np.searchsorted(owner, code, "left"), np.searchsorted(owner, code, "right")
    hit = last > first
    first, many, row = first[hit], (last - first)[hit], words_row[hit]
    at = np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    both, count = np.unique(np.repeat(row, many) * max(len(terms), 1) + term[at], return_counts=True)
    return both // max(len(terms), 1), both % max(len(terms), 1), count, np.bincount(words_row, minlength=len(texts))


def stem_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash of the stem, count) of all stems of the texts, ordered by row."""
    owner, found, code, row = letter_words(texts)
    names = found.dictionary_encode()
    first, last = np.searchsorted(owner, code, "left"), np.searchsorted(owner, code, "right")
    many = last - first
    at = np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    width = max(len(names.dictionary), 1)
    both, count = np.unique(np.repeat(row, many) * width + names.indices.to_numpy(zero_copy_only=False)[at], return_counts=True)
    hashed = pd.util.hash_array(names.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return both // width, hashed[both % width], count


def find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands among the ordered ones, and whether it does."""
    place = np.searchsorted(ordered, values)
    known = place < len(ordered)
    known[known] = ordered[place[known]] == values[known]
    return place, known


@dataclass
class StemRarity:
    """In how many of all documents each stem of the examples occurs, by its ordered hash.

    Other stems have no part in a cosine but lengthen the text's vector. They count as if they stood in ``others`` documents,
    so that the stems of the corpus, which have no natural limit, need not be known.
    """

    stem: np.ndarray
    documents: np.ndarray
    total: int
    others: float

    def of(self, stems: np.ndarray) -> np.ndarray:
        """Inverse document frequencies."""
        place, known = find(self.stem, stems)
        return np.log((self.total + 1) / (np.where(known, np.append(self.documents, 0)[place], self.others) + 1)) + 1

    def vectorise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, stem, weight) of the texts' unit vectors."""
        row, stem, count = stem_counts(texts)
        weight = (1 + np.log(count)) * self.of(stem)
        return row, stem, weight / np.sqrt(np.bincount(row, weight**2, len(texts)))[row]


def count_stems(documents: DataFrame, examples: pa.Array) -> StemRarity:
    """Count all documents that hold each stem of the example texts. A stem in no example is taken to be as frequent as one in a single example."""
    wanted = np.unique(stem_counts(examples)[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            stem, count = np.unique(stem_counts(piece.column("text"))[1], return_counts=True)
            known = find(wanted, stem)[1]
            yield pa.RecordBatch.from_arrays([pa.array(stem[known].view(np.int64)), pa.array(count[known])], ["stem", "documents"])

    counted = documents.select(F.col("text").cast("string")).mapInArrow(run, "stem long, documents long")
    table = counted.groupBy("stem").agg(F.sum("documents").alias("documents")).toArrow()
    stem = table["stem"].to_numpy().view(np.uint64)
    order = np.argsort(stem)
    total = documents.count()
    return StemRarity(stem[order], table["documents"].to_numpy()[order], total, total / max(len(examples), 1))


def block_maxima(vectors: np.ndarray) -> np.ndarray:
    return np.array([vectors[i : i + BLOCK].max(axis=0) for i in range(0, len(vectors), BLOCK)]).reshape(-(-len(vectors) // BLOCK), vectors.shape[1])


def nearest_examples(queries: np.ndarray, vectors: np.ndarray, highest: np.ndarray, k: int, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Cosines and positions of the ``k`` nearest examples; of equal ones the first. Position -1: there is none.

    ``known`` is what terms without a column add to each cosine.
    """
    bound = queries @ highest.T
    if known is not None and len(vectors):
        bound += np.maximum.reduceat(known, np.arange(0, len(vectors), BLOCK), axis=1)
    blocks = np.argsort(-bound.sum(axis=0), kind="stable")
    # Columns stand in the order in which blocks are read.
    cosine = np.full((len(queries), len(blocks) * BLOCK), -1.0)
    place = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
    best = np.full((len(queries), k), -1.0)
    for i, block in enumerate(blocks):
        rows = np.flatnonzero(bound[:, block] + 1e-9 >= best[:, 0])
        if len(rows):
            start, end = block * BLOCK, min((block + 1) * BLOCK, len(vectors))
            found = (queries if len(rows) == len(queries) else queries[rows]) @ vectors[start:end].T
            cosine[rows, i * BLOCK : i * BLOCK + end - start] = np.round(found if known is None else found + known[rows, start:end], 12)
        if i % 8 == 7 or i == len(blocks) - 1:
            best = np.partition(np.hstack([best, cosine[:, i // 8 * 8 * BLOCK : (i + 1) * BLOCK]]), -k, axis=1)[:, -k:]
    row, column = np.nonzero((cosine >= best[:, :1]) & (cosine > 0))
    value = cosine[row, column]
    order = np.lexsort((place[column], -value, row))
    row, column, value = row[order], column[order], value[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    row, column, value, rank = (x[rank < k] for x in (row, column, value, rank))
    nearest, where = np.zeros((len(queries), k)), np.full((len(queries), k), -1)
    nearest[row, rank], where[row, rank] = value, place[column]
    return nearest, where


@dataclass
class StemIndex:
    """All stems of the examples: ``column`` of the frequent ones, posting lists of the others."""

    rarity: StemRarity
    stem: np.ndarray
    column: np.ndarray
    vectors: np.ndarray
    highest: np.ndarray
    start: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    toxic: np.ndarray
    example_id: np.ndarray

    @classmethod
    def of(cls, rarity: StemRarity, example_id: np.ndarray, texts: pa.Array, toxic: np.ndarray, columns: int = COLUMNS) -> StemIndex:
        row, stem, weight = rarity.vectorise(texts)
        stems, term, size = np.unique(stem, return_inverse=True, return_counts=True)
        frequent = np.argsort(-size, kind="stable")[:columns]
        column = np.full(len(stems), -1)
        column[frequent] = np.arange(len(frequent))
        dense = column[term] >= 0
        vectors = np.zeros((len(texts), len(frequent)))
        vectors[row[dense], column[term[dense]]] = weight[dense]
        # Examples with the same leading stem stand together, which keeps the blocks' largest weights low.
        order = np.argsort(vectors.argmax(axis=1), kind="stable") if len(frequent) else np.arange(len(texts))
        position = np.argsort(order)
        listed = np.flatnonzero(~dense)[np.argsort(term[~dense], kind="stable")]
        start = np.searchsorted(term[listed], np.arange(len(stems) + 1))
        vectors = vectors[order]
        return cls(rarity, stems, column, vectors, block_maxima(vectors), start, position[row[listed]], weight[listed], toxic[order], example_id[order])

    def nearest(self, texts: pa.Array, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Like ``nearest_examples``, for each text."""
        cosine, place = np.zeros((len(texts), k)), np.full((len(texts), k), -1)
        if not len(self.stem):
            return cosine, place
        row, stem, weight = self.rarity.vectorise(texts)
        term = np.minimum(np.searchsorted(self.stem, stem), len(self.stem) - 1)
        shared = self.stem[term] == stem
        row, term, weight = row[shared], term[shared], weight[shared]
        for first in range(0, len(texts), QUERIES):
            part = slice(*np.searchsorted(row, [first, first + QUERIES]))
            own, terms, weights = row[part] - first, term[part], weight[part]
            n = min(QUERIES, len(texts) - first)
            dense = self.column[terms] >= 0
            queries = np.zeros((n, self.vectors.shape[1]))
            queries[own[dense], self.column[terms[dense]]] = weights[dense]
            many = self.start[terms + 1] - self.start[terms]
            at = np.repeat(self.start[terms] - (np.cumsum(many) - many), many) + np.arange(many.sum())
            known = np.bincount(np.repeat(own, many) * len(self.vectors) + self.example[at], np.repeat(weights, many) * self.weight[at], n * len(self.vectors))
            found = nearest_examples(queries, self.vectors, self.highest, k, known.reshape(n, -1))
            cosine[first : first + n], place[first : first + n] = found
        return cosine, place


@dataclass
class ToxicityIndex:
    """Unit vectors of the examples that have a marking term, in blocks, with the largest weights of each block."""

    terms: pa.Array
    rarity: np.ndarray
    vectors: np.ndarray
    toxic: np.ndarray
    example_id: np.ndarray
    highest: np.ndarray
    base_rate: float

    def vectorise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rows with a term, and their unit vectors."""
        row, term, count, size = term_counts(texts, self.terms)
        rows, place = np.unique(row, return_inverse=True)
        vectors = np.zeros((len(rows), len(self.terms) + 1))
        vectors[place, term] = (1 + np.log(count)) * self.rarity[term]
        vectors[:, -1] = 1 + np.log(np.maximum(size[rows] - np.bincount(place, count, len(rows)), 1))
        return rows, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)

    def nearest(self, queries: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and positions of the ``k`` nearest examples; of equal ones the first. Position -1: there is none."""
        return nearest_examples(queries, self.vectors, self.highest, k)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weighted share of toxic neighbours, drawn to the base rate as one more vote; the neighbours' weights and positions."""
        score = np.full(len(texts), self.base_rate)
        weight, place = np.zeros((len(texts), NEIGHBOURS)), np.full((len(texts), NEIGHBOURS), -1)
        if len(self.vectors):
            rows, queries = self.vectorise(texts)
            cosine, place[rows] = self.nearest(queries)
            total = cosine.sum(axis=1) + 1
            score[rows] = ((cosine * self.toxic[place[rows]]).sum(axis=1) + self.base_rate) / total
            weight[rows] = cosine / total[:, None]
        return score, weight, place


@dataclass
class ToxicityModel:
    """Votes of the nearest examples by all stems, and by the marking ones as one more vote.

    ``slope`` and ``offset`` turn the log-odds of a vote into those of the score.
    """

    marks: ToxicityIndex
    stems: StemIndex
    slope: float = 1.0
    offset: float = 0.0

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """Calibrated scores, and the ids of the three examples that weigh most in each."""
        share, evidence = self.votes(texts)
        return sigmoid(self.slope * log_odds(share) + self.offset), evidence

    def votes(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """The share of the votes that are toxic, and the evidence."""
        score, marked_weight, marked = self.marks.score(texts)
        if not len(self.stems.toxic):
            return score, [[]] * len(texts)
        cosine, near = self.stems.nearest(texts)
        vote = cosine**CLOSENESS
        score = ((vote * self.stems.toxic[near]).sum(axis=1) + score) / (vote.sum(axis=1) + 1)
        weight = np.hstack([vote, marked_weight])
        ids = np.hstack([self.stems.example_id[near], self.marks.example_id[marked] if len(self.marks.example_id) else np.zeros_like(marked)])
        order = np.argsort(-weight, axis=1, kind="stable")[:, :6]
        weight, ids = np.take_along_axis(weight, order, 1), np.take_along_axis(ids, order, 1)
        return score, [list(dict.fromkeys(i for i, w in zip(*both) if w > 0))[:3] for both in zip(ids.tolist(), weight.tolist())]


def log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def without_copies(sketches: np.ndarray) -> np.ndarray:
    """Positions of the examples that don't share most of their sketch with an earlier one that stays."""
    kept: list[int] = []
    for i, sketch in enumerate(sketches):
        if not kept or (sketches[kept] == sketch).mean(axis=1).max() < COPY_SHARE:
            kept.append(i)
    return np.array(kept, dtype=np.int64)


def build_index(example_id: np.ndarray, texts: pa.Array, toxic: np.ndarray, rarity: StemRarity) -> ToxicityIndex:
    """Choose the marking terms and index the examples that have one.

    A term is used if a likelihood-ratio test ties it to toxic examples.
    Copies of a toxic text count once there, as they would make all their words look toxic.
    """
    owner, found, code, row = letter_words(texts)
    names = found.dictionary_encode()
    first, last = np.searchsorted(owner, code, "left"), np.searchsorted(owner, code, "right")
    many = last - first
    at = np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    width = max(len(names.dictionary), 1)
    pairs = np.unique(np.repeat(row, many) * width + names.indices.to_numpy(zero_copy_only=False)[at])
    row, term = pairs // width, pairs % width
    hashed = pd.util.hash_array(names.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    ends = np.searchsorted(row, np.arange(len(texts) + 1))
    positives = np.flatnonzero((toxic == 1) & (np.diff(ends) > 0))
    keys = np.random.default_rng(11).integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)
    sketches = np.array([[(hashed[term[ends[i] : ends[i + 1]]] * key).min() for key in keys] for i in positives]).reshape(len(positives), 16)
    counted = toxic == 0
    counted[positives[without_copies(sketches)]] = True
    n_toxic, n_clean = (counted & (toxic == 1)).sum(), (counted & (toxic == 0)).sum()
    in_toxic, in_clean = (np.bincount(term[counted[row] & (toxic[row] == x)], minlength=width) for x in (1, 0))
    share = (in_toxic + in_clean) / max(n_toxic + n_clean, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.where(in_toxic, in_toxic * np.log(in_toxic / (n_toxic * share)), 0) + np.where(in_clean, in_clean * np.log(in_clean / (n_clean * share)), 0))
    marks = np.flatnonzero((ratio >= MIN_EVIDENCE) & (in_toxic * n_clean > 3 * in_clean * n_toxic))
    marks = np.sort(marks[np.argsort(-ratio[marks], kind="stable")[:MAX_TERMS]])
    terms = names.dictionary.take(pa.array(marks))
    index = ToxicityIndex(terms, rarity.of(hashed[marks]), np.zeros((0, len(marks) + 1)), toxic[:0], example_id[:0], np.zeros((0, len(marks) + 1)), 0.0)
    rows, vectors = index.vectorise(texts) if len(marks) else (np.zeros(0, np.int64), index.vectors)
    # Examples with the same leading term stand together, which keeps the blocks' largest weights low.
    order = np.lexsort((rows, vectors[:, :-1].argmax(axis=1) if len(rows) else rows))
    index.vectors, index.toxic, index.example_id = vectors[order], toxic[rows[order]], example_id[rows[order]]
    index.highest = block_maxima(index.vectors)
    silent = np.ones(len(texts), bool)
    silent[rows] = False
    index.base_rate = float((toxic[silent].sum() + 0.1) / (silent.sum() + 1))
    return index


def calibrate(example_id: np.ndarray, texts: pa.Array, toxic: np.ndarray, rarity: StemRarity) -> tuple[float, float]:
    """Slope and offset for ``ToxicityModel``, from the votes of most examples on the others.

    Fewer than ``LEAST_HELD_BACK`` examples of a label among the others say too little; votes are scores then.
    """
    held = np.arange(len(toxic)) % HELD_BACK == 0
    if min((toxic[held] == 1).sum(), (toxic[held] == 0).sum()) < LEAST_HELD_BACK:
        return 1.0, 0.0
    known = example_id[~held], texts.filter(pa.array(~held)), toxic[~held]
    judges = ToxicityModel(build_index(*known, rarity), StemIndex.of(rarity, *known))
    return fit_platt(log_odds(judges.votes(texts.filter(pa.array(held)))[0]), toxic[held])


def train_toxicity_index(documents: DataFrame, labels: DataFrame, allowed: Column | None = None, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Index at most ``max_examples`` labelled documents, with the document frequencies of their stems in all documents."""
    table = labelled_sample(documents, labels, "toxic", max_examples, allowed).toArrow()
    texts = pa.concat_arrays([pa.array([], pa.string()), *(x.cast(pa.string()) for x in table["text"].chunks)])
    examples = table["doc_id"].to_numpy(), texts, table["label"].to_numpy().astype(int)
    rarity = count_stems(documents, texts)
    return ToxicityModel(build_index(*examples, rarity), StemIndex.of(rarity, *examples), *calibrate(*examples, rarity))


def score_toxicity(documents: DataFrame, index: ToxicityModel) -> DataFrame:
    """(doc_id, score, evidence) for each row; evidence holds the ids of up to three examples that weigh most in the score.

    Null texts and empty texts get the share of toxic examples among those without a marking term.
    Repeated rows are scored each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            score, evidence = index.score(piece.column("text"))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(score), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double, evidence array<long>")
