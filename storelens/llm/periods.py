"""Runs of words that repeat with a fixed period, such as a line pasted many times.

A run is a longest stretch of words that repeats with one period at least three
times. Comparing every word with those at all distances would cost the square
of the text. Instead, some positions are chosen by hashes of the words that
follow them (a string synchronising set). Wherever the same words stand, the
same positions are chosen, so a run shows as chosen positions with equal
contexts, one period apart. This is done at scales that double, each for the
periods of its size. Stretches with a much shorter period have no chosen
positions; those are the runs that smaller scales, and for the shortest periods
a direct comparison, have found before.

Hashes only propose periods. Every run is then extended on the words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.texts import mixed, slices, text_bytes

#: Periods below this are found by comparing the words at that distance.
SHORT = 8
LARGEST = np.uint64(2**64 - 1)
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of stretches from the hashes of their two parts."""
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def chosen_positions(hashes: np.ndarray, size: int, runs: dict[tuple[int, int], int]) -> np.ndarray:
    """The synchronising set for contexts of ``2 * size`` words.

    ``hashes`` belong to the stretches of ``size`` words. A position is chosen if
    the smallest hash of the next ``size + 1`` stretches is the first or the last.
    Stretches whose period is at most a third of ``size`` don't take part.
    """
    edges = np.zeros(len(hashes) + 1, np.int64)
    for (start, end), period in runs.items():
        if 3 * period <= size <= end - start:
            edges[start] += 1
            edges[end - size + 1] -= 1
    hashes = np.where(np.cumsum(edges[:-1]) > 0, LARGEST, hashes)
    least, width = hashes, 1
    while width < size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    first, last = hashes[: len(least)], hashes[size : size + len(least)]
    return np.flatnonzero((least != LARGEST) & ((first == least) | (last == least)))


def _equal_words(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards, equal the one a period later."""
    total, width = 0, 64
    while True:
        low, high = (at + total, min(at + total + width, len(words) - period)) if step > 0 else (max(at - total - width + 1, 0), at - total + 1)
        if low >= high:
            return total
        differs = np.flatnonzero(words[low:high] != words[low + period : high + period])
        if len(differs):
            return total + int(differs[0] if step > 0 else high - low - 1 - differs[-1])
        total, width = total + high - low, 2 * width


def find_runs(words: np.ndarray, longest: int) -> dict[tuple[int, int], int]:
    """(start, end) and smallest period of every stretch that repeats three times or more.

    ``words`` are numbers, equal for equal words; ``longest`` is the length of the
    longest text in them. Several texts can be searched at once if a number that
    occurs nowhere else stands after each.
    """
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, min(SHORT, len(words))):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        change = np.diff(same)
        start, end = np.flatnonzero(change > 0), np.flatnonzero(change < 0) + period
        long = end - start >= max(3 * period, 4)
        for run in zip(start[long].tolist(), end[long].tolist()):
            runs.setdefault(run, period)

    size, hashes = SHORT // 2, mixed(words.astype(np.uint64) + np.uint64(1))
    for width in (1, 2):
        hashes = _joined(hashes[:-width], hashes[width:])
    while 6 * size <= longest:
        double = _joined(hashes[:-size], hashes[size:])
        chosen = chosen_positions(hashes, size, runs)
        contexts = {3: _joined(double[:-size], hashes[2 * size :]), 4: _joined(double[: -2 * size], double[2 * size :])}
        for parts, context in contexts.items():
            # A context as long as the period occurs nowhere between two repeats.
            at = chosen[chosen < len(context)]
            order = np.argsort(context[at], kind="stable")
            at, context = at[order], context[at][order]
            period = at[1:] - at[:-1]
            pair = (context[1:] == context[:-1]) & (period >= (parts - 1) * size) & (period < parts * size)
            _extend(words, at[:-1][pair], period[pair], runs)
        hashes, size = double, 2 * size
    return runs


def _extend(words: np.ndarray, at: np.ndarray, period: np.ndarray, runs: dict[tuple[int, int], int]) -> None:
    """Adds the runs around positions whose context occurs again a period later."""
    last, covered = 0, 0
    order = np.lexsort((at, period))
    for start, length in zip(at[order].tolist(), period[order].tolist()):
        if length == last and start < covered:
            continue
        last, covered = length, start + _equal_words(words, start, length, 1)
        begin, end = start - _equal_words(words, start - 1, length, -1), covered + length
        if end - begin >= 3 * length:
            runs.setdefault((begin, end), length)


def texts_runs(texts: list[list[bytes]], shortest: int) -> list[list[tuple[int, int, int]]]:
    """start, length and period of the runs of ``shortest`` words or more, for each text's words."""
    number: defaultdict[bytes, int] = defaultdict(count(len(texts)).__next__)
    parts = []
    for k, words in enumerate(texts):
        parts += [np.fromiter(map(number.__getitem__, words), np.int64, len(words)), [k]]
    begins = np.cumsum([0, *(len(words) + 1 for words in texts)])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    runs = find_runs(np.concatenate(parts), max(map(len, texts))) if texts else {}
    for start, period, end in sorted((start, period, end) for (start, end), period in runs.items()):
        if end - start >= shortest:
            k = int(np.searchsorted(begins, start, side="right")) - 1
            found[k].append((start - int(begins[k]), end - start, period))
    return found


def without_runs(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words if kept.all() else (words[k] for k in np.flatnonzero(kept)))


def periodic_runs(documents: DataFrame, *, shortest: int = 24) -> DataFrame:
    """Finds stretches of each text that repeat three times or more, and collapses them.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are runs without ASCII white space, compared as they are and numbered from 0.
    A run is a stretch of ``shortest`` words or more, and of three periods or
    more, that no neighbouring word extends; its period is the smallest it has.

    Returns per row doc_id, n_words, ``runs`` (start, length and period in words,
    by start, then period) and ``collapsed``: the words joined by one space, without
    those that some run holds after its first period. NULL and empty texts have no
    runs and an empty ``collapsed``. Repeated rows each get their result.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text.split() if text else [] for text in text_bytes(batch.column(1))]
            found = texts_runs(texts, shortest)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array(map(len, texts), pa.int64()),
                pa.array([[dict(zip(("start", "length", "period"), run)) for run in runs] for runs in found], RUNS),
                pa.array(map(without_runs, texts, found), pa.binary()).cast(pa.string()),
            ], ["doc_id", "n_words", "runs", "collapsed"])

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
