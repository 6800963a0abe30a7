"""Benchmark decontamination: verbatim benchmark passages found through suffix arrays.

Each task turns its documents into shards of words, sorts the suffixes of a
shard, and looks every benchmark suffix up in them by binary search. Only
suffixes that begin with as many benchmark words as the shortest window are
sorted, since no other suffix can match. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.texts import bounded, slices, text_bytes, words_of
from storelens.session import cut_lineage

MATCH = "struct<start: int, length: int, item_id: string, item_start: int>"
_MATCHES = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("item_id", pa.string()), ("item_start", pa.int32())]))


class Passages:
    """One block of benchmark items: vocabulary, words and windows to look up."""

    def __init__(self, items: dict[tuple[bytes, ...], list[str]], window: int) -> None:
        self.width = window
        self.ids = [sorted(ids) for ids in items.values()]
        self.vocabulary = {w: k for k, w in enumerate(dict.fromkeys(w for words in items for w in words), 1)}
        low, high, self.item, self.start, self.length = [], [], [], [], []
        for n, words in enumerate(items):
            coded = [self.vocabulary[w] for w in words]
            size = min(window, len(coded))
            for k in range(len(coded) - size + 1):
                low.append(coded[k : k + size] + [0] * (window - size))
                high.append(coded[k : k + size] + [2**32 - 1] * (window - size))
                self.item.append(n)
                self.start.append(k)
                self.length.append(size)
        self.item, self.start, self.length = (np.array(x, np.int64) for x in (self.item, self.start, self.length))
        self.low, self.high = (_keys(np.array(x, np.uint32).reshape(-1, window)) for x in (low, high))
        self.least = int(self.length.min(initial=window))

    def matches(self, coded: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest matches in a shard of coded words: position, length, item, start in the item."""
        positions, keys = suffix_array(coded, self.width, self.least)
        first = np.searchsorted(keys, self.low, "left")
        count = np.searchsorted(keys, self.high, "right") - first
        window = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
        at = positions[first[window] + within]
        item, start, length = self.item[window], self.start[window], self.length[window]
        # Windows that follow each other in both texts are one longer match.
        order = np.lexsort((at, at - start, item))
        at, item, start, length = at[order], item[order], start[order], length[order]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(start) != 1) | (np.diff(item) != 0)
        head = np.flatnonzero(new)
        runs = np.diff(np.append(head, len(at)))
        return at[head], length[head] + runs - 1, item[head], start[head]


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def suffix_array(coded: np.ndarray, depth: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes, compared over ``depth`` words, that begin with ``least`` known words.

    Word number 0 stands for unknown words and for the ends of documents; a
    suffix counts as ended there.
    """
    n = len(coded)
    here = np.arange(n)
    known = np.minimum.accumulate(np.where(coded > 0, n, here)[::-1])[::-1] - here
    positions = np.flatnonzero(known >= least)
    offsets = np.arange(depth)
    rows = np.append(coded, np.zeros(depth, coded.dtype))[positions[:, None] + offsets]
    keys = _keys(np.where(offsets < known[positions][:, None], rows, 0).astype(np.uint32))
    order = np.argsort(keys, kind="stable")
    return positions[order], keys[order]


def _search(passages: Callable[[], Passages], shard_words: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = passages()
        for batch in slices(batches):
            found, words, lengths, size = [], [], [], 0
            texts = text_bytes(batch.column(1))
            for k, text in enumerate(texts):
                own = words_of(text)
                lengths.append(len(own))
                words.append([known.vocabulary.get(w, 0) for w in own] + [0])
                size += len(own)
                if size >= shard_words or k == len(texts) - 1:
                    found += _in_shard(known, words)
                    words, size = [], 0
            hits, items, matches = zip(*found) if found else ((), (), ())
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(hits, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(matches, _MATCHES)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_hit", "items", "matches"])

    return search


def _in_shard(known: Passages, words: list[list[int]]) -> list[tuple[int, list[str], list[dict]]]:
    """For each document of a shard: words hit, items found, longest matches."""
    ends = np.cumsum([len(w) for w in words])
    begins = ends - [len(w) for w in words]
    coded = np.concatenate([np.array(w, np.int64) for w in words])
    at, length, item, start = known.matches(coded)
    edges = np.zeros(len(coded) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + length, -1)
    hit = np.append(0, np.cumsum(np.cumsum(edges[:-1]) > 0))
    out: list[tuple[int, list[str], list[dict]]] = [(0, [], [])] * len(words)
    order = np.argsort(at, kind="stable")
    documents = np.searchsorted(ends, at[order], "right")
    for document in np.unique(documents):
        own = order[np.searchsorted(documents, document) : np.searchsorted(documents, document, "right")]
        items = sorted({i for n in np.unique(item[own]) for i in known.ids[n]})
        matches = [
            {"start": int(at[m] - begins[document]), "length": int(length[m]), "item_id": known.ids[item[m]][0], "item_start": int(start[m])}
            for m in own
        ]
        out[document] = (int(hit[ends[document]] - hit[begins[document]]), items, matches)
    return out


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_words: int = 500_000,
    shard_words: int = 500_000,
) -> DataFrame:
    """Longest verbatim benchmark passages in each document.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Words are lower-cased runs of ASCII
    letters, digits and non-ASCII characters. A window is ``window``
    consecutive words of an item, or all words of a shorter item.

    Returns a row per document row: doc_id, n_words, n_hit (words inside any
    occurrence of a window), items (sorted ids of items with an occurrence)
    and matches (start, length, item_id and item_start of each longest match,
    counted in words; for items with equal words the smallest id stands).
    NULL and empty texts have no words and no matches; NULL item ids are
    ignored. The benchmark is the query set: it passes through in blocks of
    ``block_words`` words, with one scan of the documents for each.
    """
    spark = documents.sparkSession
    blocks = [spark.sparkContext.broadcast(Passages(items, window)) for items in _blocks(benchmark, block_words)]
    text = F.col("text").cast("string")
    # Rows of several scans meet again by doc_id and text, since different texts can share a doc_id.
    key = F.col("doc_id") if len(blocks) == 1 else F.struct("doc_id", F.md5(text).alias("digest"))
    rows = documents.select(key.alias("id"), text.alias("text"))
    kind = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_hit long, items array<string>, matches array<{MATCH}>"
    parts = [rows.mapInArrow(_search(lambda shared=shared: shared.value, shard_words), kind) for shared in blocks]
    if len(parts) == 1:
        return parts[0].withColumnRenamed("id", "doc_id")
    return _merged(parts).select("id.doc_id", "n_words", "n_hit", "items", "matches")


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[dict[tuple[bytes, ...], list[str]]]:
    """Items by their words, in blocks that fit the driver and every task; one empty block if there are none."""
    items: dict[tuple[bytes, ...], list[str]] = {}
    size = done = 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).na.drop().distinct()
    for item, text in rows.toLocalIterator():
        words = tuple(words_of(text.encode()))
        if words:
            items.setdefault(words, []).append(item)
            size += len(words)
        if size >= block_words:
            yield items
            items, size, done = {}, 0, done + 1
    if items or not done:
        yield items


def _merged(parts: list[DataFrame]) -> DataFrame:
    """One row per document row from the rows that each block gave it."""
    every = parts[0]
    for part in parts[1:]:
        every = every.unionAll(part)
    found = every.groupBy("id", "n_words").agg(
        F.count("*").alias("rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("matches")))).alias("matches"),
    )
    # Matches in order of their start: each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        "matches",
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end")),
        lambda a, m: F.struct(
            (a["hit"] + F.greatest(F.lit(0), m["start"] + m["length"] - F.greatest(a["end"], m["start"]))).cast("long").alias("hit"),
            F.greatest(a["end"], (m["start"] + m["length"]).cast("long")).alias("end"),
        ),
        lambda a: a["hit"],
    )
    copies = F.explode(F.sequence(F.lit(1), (F.col("rows") / len(parts)).cast("int")))
    return found.select("id", "n_words", covered.alias("n_hit"), "items", "matches", copies.alias("copy")).drop("copy")


def without_leaks(documents: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """The documents, with all their columns, in which no benchmark window occurs.

    Documents that share a doc_id go together. Rows with a NULL doc_id cannot
    be told apart and stay.
    """
    hit = benchmark_matches(documents, benchmark, **options).where("n_hit > 0").select("doc_id").distinct()
    return documents.join(bounded(cut_lineage(hit)), "doc_id", "left_anti")
