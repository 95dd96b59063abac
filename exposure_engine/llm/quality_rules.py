"""Quality rules: counts that every rule set needs, and a learned verdict.

The counts are exact. The verdict comes from a logistic regression on hashed
word and character n-grams, trained on labelled documents and calibrated to
probabilities, against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.llm.training import fit_platt, labelled_sample, prior_logit, sigmoid
from exposure_engine.llm.words import MIX_LEFT, MIX_RIGHT, Words, distinct_pairs, follows, slices, split_words

BUCKETS = 1 << 17
MAX_EXAMPLES = 2500
KEEP_SCORE = 0.3
MIN_WORDS = 20
# Examples of each label that calibration needs for itself.
LEAST_HELD = 10
MAX_REPEATED_PERCENT = 30
WINDOW = 8
CHARACTERS = 3


def character_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of each run of three bytes in each word, the word's ends marked."""
    marked = pc.binary_join_element_wise("\x02", vocabulary, "\x03", "")
    offsets = np.frombuffer(marked.buffers()[1], np.int32)[marked.offset : marked.offset + len(marked) + 1]
    data = np.frombuffer(marked.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
    size = np.diff(offsets) - (CHARACTERS - 1)
    word = np.repeat(np.arange(len(marked)), size)
    start = np.repeat(offsets[:-1] - offsets[0], size) + np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
    packed = (data[start] << np.uint64(16)) | (data[start + 1] << np.uint64(8)) | data[start + 2]
    return word, ((packed * MIX_LEFT) >> np.uint64(64 - 17)).astype(np.int64)


def pair_buckets(words: Words, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of each two neighbouring words; a word said twice in a row is the same pair for all words."""
    inside = follows(words)
    pair = own[words.code[:-1]] * MIX_LEFT + own[words.code[1:]] * MIX_RIGHT
    pair[words.code[1:] == words.code[:-1]] = MIX_RIGHT
    return words.row[1:][inside], (pair[inside] >> np.uint64(64 - 17)).astype(np.int64)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket, value) of the training rows: the share of each n-gram among those of its kind."""
    words = split_words(texts)
    if not len(words.code):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    own = words.hashes()
    kinds = [(words.row, (own >> np.uint64(64 - 17)).astype(np.int64)[words.code]), pair_buckets(words, own)]
    word, bucket = character_ngrams(words.vocabulary)
    size = np.bincount(word, minlength=len(words.vocabulary))
    first = np.cumsum(size) - size
    many = size[words.code]
    at = np.repeat(first[words.code], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    kinds.append((np.repeat(words.row, many), bucket[at]))
    rows, buckets, values = [], [], []
    for kind, (row, bucket) in enumerate(kinds):
        both, count = np.unique(row * BUCKETS * 3 + kind * BUCKETS + bucket, return_counts=True)
        row = both // (BUCKETS * 3)
        total = np.bincount(row, count, len(texts))
        rows.append(row), buckets.append(both % (BUCKETS * 3)), values.append(count / total[row])
    return tuple(np.concatenate(x) for x in (rows, buckets, values))


@dataclass
class RuleModel:
    """Weights by kind of n-gram (word, pair of words, characters) and bucket."""

    weight: np.ndarray
    offset: float

    def score(self, words: Words) -> np.ndarray:
        """Probability that each text is good. The parts of a word are weighed once for each distinct word."""
        rows = len(words.per_row)
        margin = np.zeros(rows)
        if len(words.code):
            own = words.hashes()
            by_word, by_pair, by_characters = self.weight.reshape(3, BUCKETS)
            word, bucket = character_ngrams(words.vocabulary)
            size = np.bincount(word, minlength=len(words.vocabulary))
            inner = np.bincount(word, by_characters[bucket], len(words.vocabulary))
            margin += np.bincount(words.row, by_word[(own >> np.uint64(64 - 17)).astype(np.int64)][words.code], rows) / np.maximum(words.per_row, 1)
            margin += np.bincount(words.row, inner[words.code], rows) / np.maximum(np.bincount(words.row, size[words.code], rows), 1)
            row, bucket = pair_buckets(words, own)
            margin += np.bincount(row, by_pair[bucket], rows) / np.maximum(words.per_row - 1, 1)
        return sigmoid(margin + self.offset)


def fit(row: np.ndarray, bucket: np.ndarray, value: np.ndarray, label: np.ndarray, rounds: int = 80, rate: float = 2.0, ridge: float = 1e-6) -> RuleModel:
    """Logistic regression by gradient steps that adapt to each weight, calibrated on every fifth example.

    Few examples are all used for both, as a handful of one label says little about chances.
    N-grams of fewer than three examples get no weight. Without examples of
    both labels every text gets the same score.
    """
    nothing = np.zeros(BUCKETS * 3)
    if len(label) < 10 or label.min() == label.max():
        return RuleModel(nothing, prior_logit(label))
    common = np.bincount(bucket, minlength=BUCKETS * 3)[bucket] >= 3
    row, bucket, value = row[common], bucket[common], value[common]
    used = np.bincount(bucket, minlength=BUCKETS * 3) > 0
    columns, bucket = np.flatnonzero(used), (np.cumsum(used) - 1).astype(np.int32)[bucket]
    held = np.arange(len(label)) % 5 == 4
    if np.bincount(label[held], minlength=2).min() < LEAST_HELD:
        held = np.zeros(len(label), bool)
    importance = np.where(held, 0.0, np.where(label == 1, 0.5 / max((label[~held] == 1).sum(), 1), 0.5 / max((label[~held] == 0).sum(), 1)))
    weight, past, offset, past_offset = np.zeros(len(columns)), np.full(len(columns), 1e-12), 0.0, 1e-12
    for _ in range(rounds):
        slope = (sigmoid(np.bincount(row, weight[bucket] * value, len(label)) + offset) - label) * importance
        gradient = np.bincount(bucket, slope[row] * value, len(columns)) + ridge * weight
        past += gradient**2
        weight -= rate * gradient / np.sqrt(past)
        past_offset += slope.sum() ** 2
        offset -= 0.1 * slope.sum() / np.sqrt(past_offset)
    check = held if held.any() else np.ones(len(label), bool)
    slope, start = fit_platt((np.bincount(row, weight[bucket] * value, len(label)) + offset)[check], label[check])
    nothing[columns] = weight * slope
    return RuleModel(nothing, offset * slope + start)


def train_rule_model(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> RuleModel:
    """Learn from at most ``max_examples`` labelled documents; only their hashed n-grams reach the driver."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            row, bucket, value = features(piece.column("text"))
            order = np.argsort(row, kind="stable")
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=piece.num_rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("label"), pa.ListArray.from_arrays(ends, bucket[order].astype(np.int32)), pa.ListArray.from_arrays(ends, value[order].astype(np.float32))],
                ["label", "ngrams", "shares"],
            )

    sample = labelled_sample(documents, labels, "quality", max_examples)
    table = sample.mapInArrow(extract, "label int, ngrams array<int>, shares array<float>").toArrow().combine_chunks()
    ngrams, shares = table["ngrams"].combine_chunks(), table["shares"].combine_chunks()
    row = np.repeat(np.arange(len(table), dtype=np.int32), ngrams.value_lengths().to_numpy(zero_copy_only=False)) if len(table) else np.zeros(0, np.int32)
    return fit(row, ngrams.flatten().to_numpy(), shares.flatten().to_numpy(), table["label"].to_numpy().astype(int))


def repeated_words(words: Words) -> np.ndarray:
    """For each text, the words that lie in a window of eight words found at least twice in it."""
    n, rows = len(words.code), len(words.per_row)
    if n < WINDOW:
        return np.zeros(rows, np.int64)
    own = words.hashes()[words.code]
    starts = n - WINDOW + 1
    window = np.zeros(starts, np.uint64)
    for i in range(WINDOW):
        window = window * MIX_LEFT + own[i : i + starts]
    whole = words.row[:starts] == words.row[WINDOW - 1 :]
    at = np.flatnonzero(whole)
    key = (window[at] ^ (window[at] >> np.uint64(29))) * MIX_RIGHT + words.row[at].astype(np.uint64) * MIX_LEFT
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, at[twice], 1)
    np.add.at(edge, at[twice] + WINDOW, -1)
    return np.bincount(words.row[np.cumsum(edge[:-1]) > 0], minlength=rows)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """For each text, the lines with a word that equal an earlier line of it."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    row = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy(zero_copy_only=False))
    lines = lists.flatten().dictionary_encode()
    worded = pc.match_substring_regex(lines.dictionary, r"[^ \t-\r]").to_numpy(zero_copy_only=False)
    code = lines.indices.to_numpy(zero_copy_only=False)
    row, code = row[worded[code]], code[worded[code]]
    first, _ = distinct_pairs(row, code, max(len(lines.dictionary), 1))
    return np.bincount(row, minlength=len(texts)) - np.bincount(first, minlength=len(texts))


def judge(texts: pa.Array, model: RuleModel) -> dict[str, np.ndarray]:
    """The counts, the rules on them and the verdict for each text."""
    words = split_words(texts)
    length = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    n_words, repeats = words.per_row.astype(np.int64), repeated_words(words)
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
    score = model.score(words)
    return {
        "n_words": n_words,
        "word_chars": np.bincount(words.row, length[words.code], len(texts)).astype(np.int64),
        "n_symbols": pc.count_substring_regex(pc.fill_null(texts, ""), r"[#*$%&|<>]").to_numpy(zero_copy_only=False).astype(np.int64),
        "n_dup_lines": repeated_lines(texts).astype(np.int64),
        "n_repeat_words": repeats.astype(np.int64),
        "base_failed": failed,
        "kept": ~failed & (score >= KEEP_SCORE),
        "score": score,
    }


COUNTS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, score double"


def apply_quality_rules(documents: DataFrame, model: RuleModel) -> DataFrame:
    """One row of counts and verdicts for each document.

    A null text counts as empty and fails for its lack of words. Repeated rows
    are judged each; columns other than ``doc_id`` and ``text`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            found = judge(piece.column("text"), model)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, COUNTS)


def keep_good_documents(documents: DataFrame, model: RuleModel) -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            yield piece.filter(pa.array(judge(piece.column("text"), model)["kept"]))

    return documents.mapInArrow(run, documents.schema)
