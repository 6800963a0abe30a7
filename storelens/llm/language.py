"""Language identification by sparse multinomial regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.learning import training_texts

#: Hashed n-grams of one to three characters.
GRAMS = 1 << 14
UNKNOWN = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in the lower-cased text."""
    x = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    two = x[:-1] * np.uint32(0x01000193) + x[1:]
    three = two[:-1] * np.uint32(0x01000193) + x[2:]
    every = np.concatenate([x, two ^ np.uint32(0x5BD1E995), three]) * np.uint32(0x9E3779B1)
    return np.bincount(every >> np.uint32(18), minlength=GRAMS)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def document_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram occurs, and the number of texts that have letters."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, texts = np.zeros(GRAMS, np.int64), 0
        for batch in batches:
            for text in filter(has_letter, batch["text"]):
                found += gram_counts(text) > 0
                texts += 1
        grams = np.flatnonzero(found)
        yield pd.DataFrame({"gram": np.append(grams, -1), "texts": np.append(found[grams], texts)})

    rows = documents.select(F.col("text").cast("string").alias("text")).mapInPandas(count, "gram long, texts long")
    total = rows.groupBy("gram").agg(F.sum("texts").alias("texts")).toPandas()
    out = np.zeros(GRAMS + 1, np.int64)
    out[total["gram"]] = total["texts"]
    return out[:-1], int(out[-1])


class LanguageModel:
    """Follow-the-regularised-leader with elastic-net penalties, then one temperature.

    ``sizes`` says how many documents each language has. The rows to learn
    from hold rare languages more often than that; ``offsets`` undoes this.
    """

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, names: list[str], weights: np.ndarray,
                 sizes: np.ndarray, *, epochs: int = 3, rate: float = 0.5, l1: float = 0.02, l2: float = 1.0, seed: int = 1) -> None:
        self.names, self.inverse, self.temperature = names, weights, 1.0
        classes = len(names)
        self.offsets = np.log(sizes / np.bincount(labels, minlength=classes))
        z, n = np.zeros((GRAMS, classes)), np.zeros((GRAMS, classes))

        def solved(at: np.ndarray) -> np.ndarray:
            own = z[at]
            return np.where(np.abs(own) <= l1, 0, -(own - np.sign(own) * l1) / ((1 + np.sqrt(n[at])) / rate + l2))

        order = np.random.default_rng(seed).permutation(len(rows))
        kept, held = order[: max(1, len(order) * 9 // 10)], order[len(order) * 9 // 10 :]
        for _ in range(epochs):
            for k in kept:
                grams, values = self.scaled(*rows[k])
                own = solved(grams)
                slope = _softmax(values @ own)
                slope[labels[k]] -= 1
                gradient = np.outer(values, slope)
                step = (np.sqrt(n[grams] + gradient**2) - np.sqrt(n[grams])) / rate
                z[grams] += gradient - step * own
                n[grams] += gradient**2
        self.weights = solved(np.arange(GRAMS)).astype(np.float32)
        if len(held):
            logits = np.stack([self.logits(*rows[k]) for k in held])
            loss = lambda t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(held)), labels[held]], 1e-12)).mean()
            self.temperature = float(min(np.geomspace(0.05, 20, 61), key=loss))

    def scaled(self, grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """TF-IDF values of length 1."""
        values = np.log1p(counts) * self.inverse[grams]
        return grams, values / max(np.sqrt(values @ values), 1e-12)

    def logits(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        grams, values = self.scaled(grams, counts)
        return values @ self.weights[grams]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not has_letter(text):
            return UNKNOWN, 0.0
        chances = _softmax(self.logits(*_sparse(text)) / self.temperature + self.offsets)
        best = int(np.argmax(chances))
        return self.names[best], float(chances[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _sparse(text: str) -> tuple[np.ndarray, np.ndarray]:
    counts = gram_counts(text)
    grams = np.flatnonzero(counts)
    return grams, counts[grams]


def language_scorer(documents: DataFrame, *, sample: int = 8_000) -> Column:
    """Learn languages; returns struct<lang_pred, score> for column ``text``.

    ``documents`` (doc_id, text, lang) are the rows to learn from. Document
    frequencies cover them all; the regression uses at most ``sample`` of
    those with a language, some of each language. NULL texts and texts without a letter are ``und``
    with score 0, as is every text when nothing can be learned.
    """
    chosen, sizes = training_texts(documents, documents.select("doc_id", F.col("lang").alias("label")), sample)
    texts = chosen.toPandas()
    texts = texts[texts["text"].map(has_letter)]
    model = None
    if len(texts):
        found, total = document_frequencies(documents)
        names = sorted(texts["label"].unique())
        labels = texts["label"].map({name: k for k, name in enumerate(names)}).to_numpy()
        inverse = np.log((1 + total) / (1 + found)) + 1
        model = LanguageModel([_sparse(t) for t in texts["text"]], labels, names, inverse, np.array([sizes[name] for name in names]))

    @F.pandas_udf("lang_pred string, score double")
    def predict(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) if model else (UNKNOWN, 0.0) for t in column], columns=["lang_pred", "score"])

    return predict(F.col("text").cast("string"))
