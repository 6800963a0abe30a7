"""Toxicity by a factorization machine over hashed terms.

Linear weights add up single terms. The factors add a weight for each pair of
terms, so that an insult next to the mention of a group can count for more
than both alone.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from storelens.llm.learning import Adam, sigmoid, training_texts
from storelens.llm.texts import words_of


#: Beginnings of words, in bytes, that count as terms too: they join the inflected forms of a word.
STEMS = (4, 5, 7)


def terms_of(text: str | None) -> set[int]:
    """Hashes of the distinct words of a text and of their beginnings."""
    words = set(words_of((text or "").encode()))
    stems = {w[:n] + b"*" for n in STEMS for w in words if len(w) > n}
    return set(map(zlib.crc32, words | stems))


@F.pandas_udf(BinaryType())
def hashed_terms(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: np.fromiter(terms_of(t), np.uint32).tobytes())


class FactorizationMachine:
    """Scores sets of hashed terms; learns only terms whose rates differ between the classes."""

    def __init__(self, terms: list[np.ndarray], labels: np.ndarray, *, most: int = 2048, factors: int = 8, epochs: int = 20, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.columns = {int(term): k for k, term in enumerate(telling_terms(terms, labels, most))}
        size = len(self.columns)
        rows = [np.array([self.columns[t] for t in own.tolist() if t in self.columns], np.int64) for own in terms]
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.bias = np.array([np.log(share / (1 - share))], np.float32)
        self.linear = np.zeros(size, np.float32)
        self.factors = rng.normal(0, 0.05, (size, factors)).astype(np.float32)
        optimiser = Adam([self.bias, self.linear, self.factors], 0.02)
        steps = max(300, epochs * -(-len(rows) // 256))
        for _ in range(steps):
            chosen = rng.integers(0, len(rows), 256)
            x = np.zeros((len(chosen), size), np.float32)
            for k, row in enumerate(chosen):
                x[k, rows[row]] = 1
            sums = x @ self.factors
            out = self.bias + x @ self.linear + (sums**2 - x @ self.factors**2).sum(1) / 2
            slope = ((sigmoid(out) - labels[chosen]) / len(chosen)).astype(np.float32)
            pulled = x * slope[:, None]
            optimiser.update([
                slope.sum(keepdims=True),
                pulled.sum(0) + 1e-5 * self.linear,
                pulled.T @ sums - pulled.sum(0)[:, None] * self.factors + 1e-4 * self.factors,
            ])

    def score(self, terms: set[int]) -> float:
        found = sorted(self.columns[t] for t in terms & self.columns.keys())
        factors = self.factors[found]
        pairs = (factors.sum(0) ** 2 - (factors**2).sum(0)).sum() / 2
        return float(sigmoid(np.float64(self.bias[0] + self.linear[found].sum() + pairs)))


def telling_terms(terms: list[np.ndarray], labels: np.ndarray, most: int) -> np.ndarray:
    """Terms whose rates differ by over three standard errors, the clearest first."""
    every, counts = np.unique(np.concatenate(terms), return_counts=True)
    toxic, own = np.unique(np.concatenate([np.empty(0, np.uint32), *(t for t, y in zip(terms, labels) if y)]), return_counts=True)
    positive = np.zeros(len(every))
    positive[np.searchsorted(every, toxic)] = own
    n1, n0 = max(labels.sum(), 1), max(len(labels) - labels.sum(), 1)
    rate = np.clip(counts / len(labels), 1e-9, 1 - 1e-9)
    apart = np.abs(positive / n1 - (counts - positive) / n0) / np.sqrt(rate * (1 - rate) * (1 / n1 + 1 / n0))
    apart[counts < 5] = 0
    order = np.lexsort((every, -apart))[:most]
    return every[order[apart[order] > 3]]


def toxicity_scorer(documents: DataFrame, labels: DataFrame, *, sample: int = 12_000) -> Column:
    """Learn toxicity from labelled texts; returns the score of column ``text``, from 0 to 1.

    ``documents`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1) are the
    rows to learn from; at most ``sample`` labelled texts are used, half
    of them toxic if there are enough. NULL and empty texts have no terms and get the score of the bias alone. Without
    labelled texts every score is 0.
    """
    texts, sizes = training_texts(documents, labels, sample)
    rows = texts.select("label", hashed_terms("text").alias("x")).toPandas()
    if not len(rows):
        return F.lit(0.0)
    model = FactorizationMachine([np.frombuffer(x, np.uint32) for x in rows["x"]], rows["label"].to_numpy(np.float64))
    taken = rows["label"].value_counts()
    if len(taken) == 2:
        # The sample holds the rarer class more often than all labelled texts do.
        model.bias += np.log(sizes[1] / taken[1]) - np.log(sizes[0] / taken[0])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.score(terms_of(t))).astype(float)

    return score(F.col("text").cast("string"))
