"""Bounded training samples and small numeric helpers for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def training_texts(documents: DataFrame, labels: DataFrame, limit: int) -> tuple[DataFrame, dict]:
    """Texts and labels of at most ``limit`` labelled documents, and how many documents have each label.

    ``labels`` has ``doc_id`` and ``label``; NULL labels are ignored, and a
    document with several labels has the largest. Rare labels come whole, and
    the common ones share what is left in equal parts, each in the order of
    its doc_id hashes. Every label has a text, even beyond ``limit``.
    """
    known = labels.select("doc_id", "label").na.drop().groupBy("doc_id").agg(F.max("label").alias("label"))
    known = known.withColumn("hash", F.xxhash64("doc_id"))
    found = known.groupBy("label").agg(F.count("*").alias("size"), F.min("hash").alias("first")).collect()
    sizes = {row["label"]: row["size"] for row in found}
    parts = quotas(sizes, limit)
    kind = f"label {known.schema['label'].dataType.simpleString()}, first long, thinning double"
    shares = documents.sparkSession.createDataFrame([(y, first, n / parts[y]) for y, n, first in found], kind)
    # The k-th of n evenly spread hashes comes at about k / quota, so one order over all labels fills each quota.
    place = (F.col("hash") / 2.0**64 + 0.5) * F.col("thinning")
    place = F.when((F.col("thinning") <= 1) | (F.col("hash") == F.col("first")), -1.0).otherwise(place)
    chosen = known.join(F.broadcast(shares), "label").orderBy(place, "hash", "doc_id").limit(max(limit, len(sizes))).select("doc_id", "label")
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")
    return texts, sizes


def quotas(sizes: dict, limit: int) -> dict:
    """Equal parts of ``limit`` for all labels, at least 1; what small labels leave goes to the larger ones."""
    out, left = {}, limit
    for k, label in enumerate(sorted(sizes, key=sizes.get)):
        out[label] = min(sizes[label], max(1, left // (len(sizes) - k)))
        left -= out[label]
    return out


def some_texts(documents: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` texts, chosen by the hash of their doc_id."""
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).distinct()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text")


def vectors(texts: DataFrame, features: Column) -> np.ndarray:
    """Feature rows of a bounded sample on the driver; each feature value is a float32 array as bytes."""
    rows = texts.select(features.alias("x")).toPandas()["x"]
    return np.stack([np.frombuffer(x, np.float32) for x in rows]) if len(rows) else np.empty((0, 0), np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


class Adam:
    """Adam updates for a list of arrays, in place."""

    def __init__(self, weights: list[np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for w, m, s, g in zip(self.weights, self.mean, self.square, gradients, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(s / (1 - 0.999**self.step)) + 1e-8)
