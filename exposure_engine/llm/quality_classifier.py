"""Quality scores by Naive Bayes support vectors.

Each text is the set of its one- and two-word n-grams. An n-gram counts with
the log ratio of its share among good and among bad examples, and a linear
hinge-loss model on these scaled indicators, fitted by dual coordinate
descent, gives a margin that is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_engine.llm.training import fit_platt, labelled_sample, prior_logit, sigmoid
from exposure_engine.llm.words import MIX_LEFT, MIX_RIGHT, distinct_pairs, follows, slices, split_marks

BUCKETS = 1 << 18
MAX_EXAMPLES = 6000
MIN_EXAMPLES_WITH_NGRAM = 3


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) pairs of the hashed n-grams.

    Words and runs of punctuation are the units. A unit that repeats the one
    before is written as the same mark for all words, so that stuttering text has an n-gram of its own.
    """
    words = split_marks(texts)
    own = words.hashes()[words.code] if len(words.code) else np.zeros(0, np.uint64)
    pair = own[:-1] * MIX_LEFT + own[1:] * MIX_RIGHT
    pair[words.code[1:] == words.code[:-1]] = MIX_RIGHT
    inside = follows(words)
    row = np.concatenate([words.row, words.row[1:][inside]])
    bucket = (np.concatenate([own, pair[inside]]) >> np.uint64(64 - 18)).astype(np.int64)
    return row, bucket


@dataclass
class QualityModel:
    """``weight`` and ``square`` by n-gram bucket; zero for n-grams too rare to judge."""

    weight: np.ndarray
    square: np.ndarray
    slope: float
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        row, bucket = ngrams(texts)
        known = self.square[bucket] > 0
        row, bucket = distinct_pairs(row[known], bucket[known], BUCKETS)
        total = np.bincount(row, self.weight[bucket], len(texts))
        norm = np.sqrt(np.bincount(row, self.square[bucket], len(texts)))
        return sigmoid(self.slope * total / np.maximum(norm, 1e-12) + self.offset)


def dual_coordinate_descent(starts: np.ndarray, column: np.ndarray, value: np.ndarray, sign: np.ndarray, width: int, cost: float = 1.0, epochs: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of the linear model with the least squared norm plus ``cost`` times the hinge losses.

    Rows are in compressed form: row i has ``column`` and ``value`` from
    ``starts[i]`` to ``starts[i + 1]``. Classes are weighed so that both count alike.
    """
    weight = np.zeros(width)
    alpha = np.zeros(len(sign))
    share = np.where(sign > 0, (sign < 0).mean(), (sign > 0).mean()) * 2
    squares = np.add.reduceat(np.append(value**2, 0), np.minimum(starts[:-1], len(value))) * (np.diff(starts) > 0)
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(sign)):
            if squares[i] <= 0:
                continue
            at = slice(starts[i], starts[i + 1])
            gradient = sign[i] * (weight[column[at]] @ value[at]) - 1
            new = min(max(alpha[i] - gradient / squares[i], 0.0), cost * share[i])
            if new != alpha[i]:
                weight[column[at]] += (new - alpha[i]) * sign[i] * value[at]
                alpha[i] = new
    return weight


def fit(examples: list[np.ndarray], label: np.ndarray) -> QualityModel:
    """Fit on the n-gram buckets of each example.

    Every fifth example is kept back to calibrate the margins. Without
    examples of both labels the score is the same for all texts.
    """
    nothing = np.zeros(BUCKETS)
    if len(label) < 10 or label.min() == label.max():
        return QualityModel(nothing, nothing, 0.0, prior_logit(label))
    size = np.array([len(x) for x in examples])
    bucket = np.concatenate(examples)
    positive = np.repeat(label == 1, size)
    good, bad = (np.bincount(bucket[x], minlength=BUCKETS) for x in (positive, ~positive))
    ratio = np.log((good + 1) / (good + 1).sum()) - np.log((bad + 1) / (bad + 1).sum())
    ratio[good + bad < MIN_EXAMPLES_WITH_NGRAM] = 0
    value = ratio[bucket]
    row = np.repeat(np.arange(len(size)), size)
    norm = np.sqrt(np.bincount(row, value**2, len(size)))
    value = value / np.maximum(norm, 1e-12)[row]
    keep = value != 0
    bucket, value = bucket[keep], value[keep]
    starts = np.concatenate([[0], np.cumsum(np.bincount(row[keep], minlength=len(size)))])
    sign = np.where(label == 1, 1.0, -1.0)

    held = np.arange(len(label)) % 5 == 4
    if len({*label[held]}) < 2 or len({*label[~held]}) < 2:
        held = np.ones(len(label), bool)
    masked = np.where(held, 0.0, 1.0) if not held.all() else np.ones(len(label))
    chosen = np.flatnonzero(masked)
    at = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in chosen])
    part = np.concatenate([[0], np.cumsum(np.diff(starts)[chosen])])
    weight = dual_coordinate_descent(part, bucket[at], value[at], sign[chosen], BUCKETS)
    margin = np.bincount(np.repeat(np.arange(len(label)), np.diff(starts)), weight[bucket] * value, len(label))
    slope, offset = fit_platt(margin[held], label[held])
    return QualityModel(weight * ratio, ratio**2, slope, offset)


def train_quality_model(documents: DataFrame, labels: DataFrame, allowed: Column | None = None, max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Learn from at most ``max_examples`` labelled documents; only their hashed n-grams reach the driver."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            row, bucket = distinct_pairs(*ngrams(piece.column("text")), BUCKETS)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=piece.num_rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([piece.column("label"), pa.ListArray.from_arrays(ends, bucket.astype(np.int32))], ["label", "ngrams"])

    sample = labelled_sample(documents, labels, "quality", max_examples, allowed)
    table = sample.mapInArrow(extract, "label int, ngrams array<int>").toArrow()
    return fit([x.values.to_numpy() for x in table["ngrams"]], table["label"].to_numpy().astype(int))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for each row: the probability that a text is good.

    Null and empty texts get the score of a text without known n-grams. Repeated
    rows are scored each; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(model.score(piece.column("text")))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
