"""Substring deduplication: long passages that already stand in an earlier document.

A window is a run of consecutive words; its minimiser is the smallest hash of
the short word runs inside it. Equal windows have equal minimisers, so windows
can be compared within the bucket of their minimiser, and consecutive windows
that share one travel there as one packed string.

Most text is unique. A first pass therefore sends only the minimisers, and
strings travel just for those that occur in several documents. The windows of
a minimiser with very many of them travel one by one, as digests, so that no
bucket grows with the corpus. Exact copies of a text are found by its hash
and take no part in this.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh3_128_digest

from storelens.llm.texts import bounded, rolled, slices, text_bytes, unused_name, word_hashes
from storelens.session import cut_lineage

#: Words in the runs that minimisers are chosen from.
MINIMISER = 8
#: Windows that a bucket takes; those of larger ones travel alone.
BUCKET = 50_000
KEY = ["doc_id", "version"]


def super_kmers(text: bytes | None, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each run that shares a minimiser."""
    words = text.split() if text else []
    if len(words) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    size = min(MINIMISER, window)
    least = rolled(word_hashes(words), size)
    # Minima over windows, by doubling the width that each element covers.
    width, whole = 1, window - size + 1
    while width < whole:
        step = min(width, whole - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    start = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    return least[start], start, np.diff(np.append(start, len(least)))


def _runs(rows: DataFrame, window: int) -> DataFrame:
    """minimiser, doc_id, version, start and windows of every super-k-mer."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [super_kmers(t, window) for t in text_bytes(batch.column(2))]
            row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            minimiser, start, windows = (np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in range(3))
            columns = [pa.array(minimiser.view(np.int64)), batch.column(0).take(row), batch.column(1).take(row), pa.array(start, pa.int32()), pa.array(windows, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["minimiser", *KEY, "start", "windows"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"minimiser long, doc_id {kind}, version long, start int, windows int")


def _packed(texts: DataFrame, window: int) -> DataFrame:
    """The words of each listed run as one string: bucket, doc_id, version, start, words."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out: list[tuple] = []
            for doc, version, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                words = text.encode().split()
                out += [(r["minimiser"], doc, version, r["start"], b" ".join(words[r["start"] : r["start"] + r["windows"] + window - 1])) for r in runs]
            yield _batch(out, [pa.int64(), batch.column(0).type, pa.int64(), pa.int32(), pa.binary()], ["bucket", *KEY, "start", "words"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(pack, f"bucket long, doc_id {kind}, version long, start int, words binary")


def _digests(texts: DataFrame, window: int) -> DataFrame:
    """One row for each window of the listed runs: digest, doc_id, version, start."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for doc, version, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                words = text.encode().split()
                starts = [k for r in runs for k in range(r["start"], r["start"] + r["windows"])]
                out = [(xxh3_128_digest(b" ".join(words[k : k + window])), doc, version, k) for k in starts]
                yield _batch(out, [pa.binary(), batch.column(0).type, pa.int64(), pa.int32()], ["digest", *KEY, "start"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(digest, f"digest binary, doc_id {kind}, version long, start int")


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _later_windows(packed: DataFrame, window: int) -> DataFrame:
    """Runs of windows that also start in a document with a smaller doc_id: doc_id, version, start, windows.

    The windows of a bucket are sorted, which puts equal ones side by side,
    the smallest doc_id first.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        kinds, names = [doc_type, pa.int64(), pa.int32(), pa.int32()], [*KEY, "start", "windows"]
        out: list[tuple] = []
        for _, bucket in groupby(rows, key=lambda row: row[0]):
            windows = []
            for _, doc, version, start, words in bucket:
                ends = np.flatnonzero(np.frombuffer(words + b" ", np.uint8) == 32).tolist()
                begins = [0, *(e + 1 for e in ends)]
                windows += [(words[begins[k] : ends[k + window - 1]], doc, version, start + k) for k in range(len(ends) - window + 1)]
            windows.sort()
            later = []
            for _, equal in groupby(windows, key=lambda w: w[0]):
                equal = list(equal)
                later += [w[1:] for w in equal if w[1] > equal[0][1]]
            later.sort()
            for doc, version, start in later:
                if out and out[-1][:2] == (doc, version) and out[-1][2] + out[-1][3] == start:
                    out[-1] = (doc, version, out[-1][2], out[-1][3] + 1)
                else:
                    out.append((doc, version, start, 1))
            if len(out) > 10_000:
                yield _batch(out, kinds, names)
                out = []
        yield _batch(out, kinds, names)

    kind = packed.schema["doc_id"].dataType.simpleString()
    doc_type = to_arrow_type(packed.schema["doc_id"].dataType)
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, f"doc_id {kind}, version long, start int, windows int")


def repeated_windows(documents: DataFrame, window: int = 50) -> DataFrame:
    """Where windows of each document repeat an earlier document: doc_id, version, runs.

    ``version`` is the hash of the text, which tells apart rows that share a
    doc_id; ``runs`` lists start and windows (-1: all that the text has).
    Only documents with such windows, and exact copies, have a row.
    """
    rows = _versions(documents.select("doc_id", "text")).where("doc_id IS NOT NULL AND text IS NOT NULL").select(*KEY, "text")
    # Texts count as equal by 128 bits, since copies lose all their words.
    hashed, text = rows.select(*KEY, F.xxhash64(F.lit(1), "text").alias("second")), ["version", "second"]
    copied = hashed.groupBy(*text).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = cut_lineage(hashed.join(copied, text).where("doc_id > first").select(*KEY).distinct())
    rows = rows.join(bounded(copies), KEY, "left_anti")

    runs = cut_lineage(_runs(rows, window))
    shared = runs.groupBy("minimiser").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.sum("windows").alias("all_windows")).where("low < high")
    listed = cut_lineage(
        runs.join(shared.select("minimiser", (F.col("all_windows") > BUCKET).alias("hot")), "minimiser")
        .groupBy(*KEY, "hot").agg(F.collect_set(F.struct("minimiser", "start", "windows")).alias("runs")))
    texts = rows.join(bounded(listed.select(*KEY).distinct()), KEY, "left_semi")

    few = texts.join(listed.where("NOT hot").drop("hot"), KEY)
    many = cut_lineage(_digests(texts.join(listed.where("hot").drop("hot"), KEY), window))
    first = many.groupBy("digest").agg(F.min("doc_id").alias("first"))
    alone = many.join(first, "digest").where("doc_id > first").select(*KEY, "start", F.lit(1).alias("windows"))
    later = _later_windows(_packed(few, window), window).unionAll(alone)
    whole = copies.select(*KEY, F.lit(0).alias("start"), F.lit(-1).alias("windows"))
    return later.unionAll(whole).groupBy(*KEY).agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def _versions(documents: DataFrame, name: str = "version") -> DataFrame:
    return documents.withColumn(name, F.xxhash64("text"))


def without_repeats(documents: DataFrame, *, window: int = 50) -> DataFrame:
    """Remove passages that an earlier document holds already.

    ``documents`` needs ``doc_id`` and ``text`` (a string). Words are runs
    without ASCII white space, compared as they are. A word goes if it lies in
    a window of ``window`` words that also starts in a document with a smaller
    doc_id; windows are judged on the input.

    Returns the rows with all their columns and one more, ``n_removed``. Texts
    that lose words become their other words joined by one space, or empty;
    all others stay as they are. NULL texts and rows with a NULL doc_id
    neither lose words nor count as earlier. Rows that share a doc_id are no
    repeats of each other. A column ``n_removed`` of the input is replaced.
    """
    documents = documents.drop("n_removed")
    version, runs, left = (unused_name(documents, name) for name in ("version", "runs", "left"))
    found = cut_lineage(repeated_windows(documents, window)).withColumnsRenamed({"version": version, "runs": runs})
    names, key = [c for c in documents.columns if c != "text"], ["doc_id", version]

    @F.pandas_udf("text string, n_removed long")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, runs):
            words = np.array(text.encode().split(), object)
            edges = np.zeros(len(words) + 1, np.int64)
            for run in own if len(words) >= window else ():
                edges[run["start"]] += 1
                edges[-1 if run["windows"] < 0 else run["start"] + run["windows"] + window - 1] -= 1
            kept = np.cumsum(edges[:-1]) == 0
            out.append((text if kept.all() else b" ".join(words[kept]).decode(), int(len(words) - kept.sum())))
        return pd.DataFrame(out, columns=["text", "n_removed"])

    rows, keys = _versions(documents, version), bounded(found.select(*key))
    same = rows.join(keys, key, "left_anti").select(*names, "text", F.lit(0).cast("long").alias("n_removed"))
    changed = rows.join(keys, key, "left_semi").join(found, key).select(*names, cut("text", runs).alias(left))
    return same.unionAll(changed.select(*names, f"{left}.text", f"{left}.n_removed")).select(*documents.columns, "n_removed")
