"""Token counts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"


def piece_scores(path: str) -> list[tuple[str, float]]:
    """Ordinary pieces of a SentencePiece file and their scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = (k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)))
    return [(model.id_to_piece(k), model.get_score(k)) for k in ids]


class UnigramCounter:
    """Number of pieces in the best split of a text into vocabulary pieces.

    Of splits with equal scores, the one whose last piece is longest wins, at
    every position. A character that is no piece costs 10 more than the worst
    piece; neighbouring characters of that kind count as one token.
    """

    def __init__(self, pieces: list[tuple[str, float]], remember: int = 400_000) -> None:
        self.matcher = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matcher.add_word(piece, (len(piece), score))
        self.matcher.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min((score for _, score in pieces), default=0.0) - 10
        self.known: dict[str, int] = {}
        self.remember = remember

    def word(self, word: str) -> int:
        """Pieces of one word, by dynamic programming over its vocabulary matches."""
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, match in self.matcher.iter(word):
            ending[end].append(match)
        best, pieces, strange = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(n):
            top, size = None, 0
            for length, score in ending[end]:
                total = best[end + 1 - length] + score
                if top is None or total > top or total == top and length > size:
                    top, size = total, length
            odd = False
            if word[end] not in self.single:
                total = best[end] + self.unknown
                if top is None or total > top:
                    top, size, odd = total, 1, True
            best[end + 1], strange[end + 1] = top, odd
            pieces[end + 1] = pieces[end + 1 - size] + (not (odd and strange[end]))
        return pieces[n]

    def text(self, text: str | None) -> int:
        """Pieces of a text, each of whose words begins with the space mark."""
        if not text:
            return 0
        total = 0
        for word in text.replace(SPACE, " ").removeprefix(" ").split(" "):
            count = self.known.get(word)
            if count is None:
                count = self.word(SPACE + word)
                if len(self.known) < self.remember:
                    self.known[word] = count
            total += count
        return total


def token_counts(documents: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """Tokens per document row under a unigram vocabulary of (piece, score).

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Spaces become the mark that begins a word, and no piece crosses words.
    Returns doc_id, n_chars and n_tokens; NULL and empty texts have 0 of both.
    """

    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = UnigramCounter(pieces)
        for batch in texts:
            yield batch.map(counter.text).astype("int64")

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select("doc_id", F.length(text).cast("long").alias("n_chars"), F.pandas_udf(count, "long")(text).alias("n_tokens"))
