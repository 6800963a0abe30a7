"""Text quality by positive-unlabelled learning.

The classifier sees trusted good texts and unlabelled web text. Its loss is
the non-negative unbiased risk: what unlabelled text costs as negatives, less
the part that the good texts among it must cost, never below zero.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from storelens.llm.learning import Adam, sigmoid, some_texts, training_texts, vectors
from storelens.llm.texts import word_hashes

#: Kind of each byte: lower case, upper case, digit, blank, line end and control, sentence mark, symbol, non-ASCII.
_KINDS = np.array(
    [0 if 97 <= c <= 122 else 1 if 65 <= c <= 90 else 2 if 48 <= c <= 57 else 3 if c == 32 else 4 if c < 32 or c == 127
     else 5 if chr(c) in ".,;:'\"?!-()" else 7 if c > 127 else 6 for c in range(256)], np.int64)


def shape(text: bytes) -> np.ndarray:
    """Language-independent features: how bytes of each kind follow each other, and how words repeat."""
    kinds = _KINDS[np.frombuffer(text, np.uint8)]
    triples = np.bincount(kinds[:-2] * 64 + kinds[1:-1] * 8 + kinds[2:], minlength=512) if len(kinds) > 2 else np.zeros(512)
    words = word_hashes(text.split())
    n = max(len(words), 1)
    again = [np.count_nonzero(words[lag:] == words[:-lag]) / n for lag in (1, 2, 3)]
    # Distinct words grow more slowly than the text, roughly as this power of it.
    words_seen = len(np.unique(words)) / n**0.85
    length = [np.log1p(len(words)) / 10, len(text) / n / 10 if len(text) < 50 * n else 5.0]
    return np.concatenate([np.sqrt(triples / max(len(kinds), 1)), np.sqrt(again), [words_seen], length]).astype(np.float32)


@F.pandas_udf(BinaryType())
def shape_bytes(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: shape((t or "").encode()).tobytes())


class QualityModel:
    """A network with one hidden layer; ``score`` is the probability of good text."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, *, hidden: int = 32, epochs: int = 30, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        both = np.concatenate([positive, unlabelled])
        self.mean, self.scale = both.mean(0), both.std(0) + 0.01
        positive, unlabelled = ((x - self.mean) / self.scale for x in (positive, unlabelled))
        self.weights = [
            rng.normal(0, both.shape[1] ** -0.5, (both.shape[1], hidden)).astype(np.float32), np.zeros(hidden, np.float32),
            rng.normal(0, hidden**-0.5, hidden).astype(np.float32), np.zeros(1, np.float32),
        ]
        optimiser, size = Adam(self.weights, 2e-3), 256
        steps = max(200, epochs * -(-len(unlabelled) // size))
        for _ in range(steps):
            p = positive[rng.integers(0, len(positive), size)]
            u = unlabelled[rng.integers(0, len(unlabelled), size)]
            self._step(optimiser, p, u, prior)

    def _step(self, optimiser: Adam, p: np.ndarray, u: np.ndarray, prior: float) -> None:
        x = np.concatenate([p, u])
        inner, out = self._forward(x)
        score = sigmoid(out)
        good, mixed = score[: len(p)], score[len(p) :]
        as_negative = -np.log1p(-np.clip(score, 0, 1 - 1e-7))
        negative_risk = as_negative[len(p) :].mean() - prior * as_negative[: len(p)].mean()
        # Below zero the network has begun to learn single texts by heart: undo that part.
        sign = 1.0 if negative_risk >= 0 else -1.0
        positive_part = prior * (good - 1) / len(p) if negative_risk >= 0 else 0 * good
        slope = np.concatenate([positive_part - sign * prior * good / len(p), sign * mixed / len(u)]).astype(np.float32)
        back = np.outer(slope, self.weights[2]) * (inner > 0)
        decay = 1e-4
        optimiser.update([x.T @ back + decay * self.weights[0], back.sum(0), inner.T @ slope + decay * self.weights[2], slope.sum(keepdims=True)])

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.maximum(x @ self.weights[0] + self.weights[1], 0)
        return inner, inner @ self.weights[2] + self.weights[3]

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._forward((features - self.mean) / self.scale)[1].astype(np.float64))


def positive_share(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the share of positives among unlabelled features, without any negatives.

    A model learned from every other row orders the rest. Above each score lie
    parts of the positives and of the unlabelled rows. If only positives lie
    there, the ratio of the parts is the share sought; where others mix in, it
    is higher. So the least ratio counts, with a margin for small parts.
    """
    halves = [(x[::2], x[1::2] if len(x) > 1 else x) for x in (positive, unlabelled)]
    model = QualityModel(halves[0][0], halves[1][0], 0.5)
    good, mixed = (np.sort(model.score(x)) for _, x in halves)
    at = np.unique(good)
    good_part, mixed_part = (1 - np.searchsorted(x, at) / len(x) for x in (good, mixed))
    margin = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + len(mixed) ** -0.5)
    best = np.argmin((mixed_part + margin) / good_part)
    return float(np.clip(mixed_part[best] / good_part[best], 0.001, 1))


def quality_scorer(documents: DataFrame, labels: DataFrame, *, sample: int = 10_000) -> Column:
    """Learn what good text looks like; returns the score of column ``text``, from 0 to 1.

    ``documents`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1) are the
    rows to learn from. At most ``sample`` labelled and ``sample`` unlabelled
    texts are used. Positives are the texts labelled 1; the class prior is
    their share among all labelled texts, which are taken for a random sample.
    Without negatives it is estimated from positives and unlabelled texts.
    NULL texts score as empty ones. Without positives every score is 0.5.
    """
    known, sizes = training_texts(documents, labels, sample)
    rows = known.select("label", shape_bytes("text").alias("x")).toPandas()
    good = rows[rows["label"] == 1]["x"]
    others = vectors(some_texts(documents, sample), shape_bytes("text"))
    if not len(good) or not len(others):
        return F.lit(0.5)
    positive = np.stack([np.frombuffer(x, np.float32) for x in good])
    prior = sizes[1] / sum(sizes.values()) if len(sizes) > 1 else positive_share(positive, others)
    model = QualityModel(positive, others, prior)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([shape((t or "").encode()) for t in texts]))) if len(texts) else pd.Series([], dtype=float)

    return score(F.col("text").cast("string"))
