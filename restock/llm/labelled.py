"""Bounded samples of labelled documents, and the logistic layer that classifiers share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fold(parts: int) -> Column:
    """A document's fold, from 0 to ``parts`` - 1, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[bytes], np.ndarray]:
    """At most ``per_class`` texts of each class with their labels, chosen by a hash of doc_id.

    ``labels`` has ``doc_id`` and ``label``.  The driver receives these texts
    whole, however long they are; a null text counts as empty.
    """
    rows = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("truth"))
    chosen = None
    for value in (0, 1):
        some = rows.where(F.col("truth") == value).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_class)
        chosen = some if chosen is None else chosen.union(some)
    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "truth")
        .collect()
    )
    found.sort(key=lambda r: (r.doc_id, r.text))
    return [r.text.encode() for r in found], np.array([r.truth for r in found], np.float64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logistic_fit(features: np.ndarray, truth: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights, the last for a constant, by Newton's method; without both classes only the constant is fitted."""
    if len(set(truth.tolist())) < 2:
        share = (truth.sum() + 1) / (len(truth) + 2)
        return np.append(np.zeros(features.shape[1]), np.log(share / (1 - share)))
    x = np.hstack([features, np.ones((len(features), 1))])
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (truth - p) - ridge * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        if np.abs(slope).max() < 1e-6:
            break
    return weights


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, quality, toxic`` of the documents that were judged by hand."""
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
