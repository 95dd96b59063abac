"""Labelled examples for the text classifiers, and the calibration of their scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int, allowed: Column | None = None) -> DataFrame:
    """At most ``size`` labelled texts as (doc_id, text, label), the same ones on every run.

    Labels with a null id or value are left out; an id with both values counts
    as 1. ``allowed`` restricts the label rows. The sample is spread evenly over the ids by a
    hash, so that it doesn't depend on how the tables are laid out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if allowed is not None:
        known = known.where(allowed)
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # ``picked`` holds at most ``size`` short rows, so that each task may have a copy of it. Ids may
    # repeat in the documents, hence the second bound.
    found = texts.join(F.broadcast(picked), "doc_id")
    return found.orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).limit(size).select("doc_id", "text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def fit_platt(margin: np.ndarray, label: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton's method on smoothed targets."""
    positive, negative = label.sum(), (1 - label).sum()
    target = np.where(label == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x = np.column_stack([margin, np.ones(len(margin))])
    fit = np.array([1.0, np.log((positive + 1) / (negative + 1))])
    for _ in range(rounds):
        p = sigmoid(x @ fit)
        step = np.linalg.solve((x.T * np.maximum(p * (1 - p), 1e-9)) @ x + 1e-4 * np.eye(2), x.T @ (p - target) + 1e-4 * (fit - [1.0, 0.0]))
        fit = fit - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-7:
            break
    return max(float(fit[0]), 0.0), float(fit[1])


def prior_logit(label: np.ndarray) -> float:
    """Log-odds of label 1 among the examples, smoothed; 0 without examples."""
    return float(np.log((label.sum() + 1) / ((1 - label).sum() + 1)))
