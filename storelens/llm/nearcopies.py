"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures.

A signature has 40 values of 16 bits. It is split into chunks of four values.
If two signatures differ in at most 19 values, some chunk differs in at most
one, so the two share a key made of the other three: every pair within that
distance is found. Sets whose similarity is 0.8 differ in 8 values on average
and in 20 or more about once in 50,000 pairs.

Groups of copies never become all their pairs. Documents with equal shingle
sets are one node. The nodes of a key are first linked to its most typical
node. Only nodes of different groups are then compared with each other, inside
bounded blocks, by sketches that never take two sets for further apart than they
are. So just the close pairs leave a task, and no link is lost: the closest one of
each node first, which joins most of what belongs together, then all that are left.
Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from storelens.llm.texts import LOWER, bounded, mixed, rolled, slices, text_bytes, word_hashes
from storelens.operators.components import connected_components
from storelens.session import cut_lineage

VALUES, CHUNK = 40, 4
#: Bytes of the smallest sketch.
SKETCH = 128
#: Nodes of a key that one task compares with each other.
BLOCK = 4096


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of all words at once if there are fewer."""
    words = word_hashes(text.translate(LOWER).split()) if text else np.empty(0, np.uint64)
    return np.unique(rolled(words, min(size, len(words)))) if len(words) else words


def signature(hashes: np.ndarray, values: int = VALUES) -> np.ndarray:
    """64 well-mixed bits of each permutation's smallest value."""
    factors = mixed(np.arange(1, values + 1, dtype=np.uint64))[:, None] | np.uint64(1)
    least = np.full(values, 2**64 - 1, np.uint64)
    for k in range(0, len(hashes), 1 << 12):
        least = np.minimum(least, (hashes[k : k + (1 << 12)] * factors).min(1))
    return mixed(least)


def shingle_sets(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, two hashes that identify the set, and the signature, per document row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(t, size) for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([int(mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([(signature(s) >> np.uint64(48)).astype("<u2").tobytes() for s in sets], pa.binary()),
            ], ["doc_id", "n_shingles", "sum1", "sum2", "signature"])

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"doc_id {kind}, n_shingles long, sum1 long, sum2 long, signature binary")


def chunk_keys(signature: Column) -> Column:
    """One key per chunk and left-out value: its place and the three values that remain."""
    keys = []
    for chunk in range(VALUES // CHUNK):
        for left_out in range(CHUNK):
            at = [chunk * CHUNK + k for k in range(CHUNK) if k != left_out]
            rest = F.concat(*(F.substring(signature, 2 * k + 1, 2) for k in at))
            keys.append(F.concat(F.lit(bytes([chunk * CHUNK + left_out])), rest))
    return F.explode(F.array(*keys))


def first_key(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Place of the first key that a signature shares with each of the others, which share one at least."""
    differs = (others != one).reshape(-1, VALUES // CHUNK, CHUNK)
    rest = differs.sum(2, keepdims=True) - differs  # differences besides the value left out
    return (rest == 0).reshape(-1, VALUES).argmax(1)


def similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a similarity of at least ``percent`` per cent."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None
        for batch in slices(batches):
            kept = []
            for one, other in zip(text_bytes(batch.column(2)), text_bytes(batch.column(3))):
                if other != last:
                    last, held = other, shingles(other, size)
                own = shingles(one, size)
                common = len(np.intersect1d(own, held, assume_unique=True))
                kept.append(100 * common >= percent * (len(own) + len(held) - common))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    kind = pairs.schema["a"].dataType.simpleString()
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")


def sketch(hashes: np.ndarray) -> bytes:
    """One bit per group of hash values: whether the set has an odd number of them.

    Every shingle that only one of two sets has changes one bit, so sketches differ
    in no more bits than the sets do in shingles. Large sets get longer sketches.
    """
    bits = max(8 * SKETCH, 4 << len(hashes).bit_length())
    odd = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def folded(sketch: bytes, size: int = SKETCH) -> np.ndarray:
    """The sketch that the same set would have with ``size`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, size // 8))


def with_sketches(texts: DataFrame, size: int) -> DataFrame:
    """Adds n_shingles and the sketch to rows of doc_id and text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(t, size) for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(s) for s in sets], pa.int64()), pa.array(map(sketch, sets), pa.binary())], ["doc_id", "text", "n", "sketch"])

    return texts.mapInArrow(describe, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text string, n long, sketch binary")


def close_pairs(nodes: DataFrame, percent: int, *, closest: bool = False) -> DataFrame:
    """Pairs (a, b) of one key, but of different components, that may be similar enough.

    With ``closest`` a node is paired only with the closest of the nodes before it.
    Otherwise a pair is compared at the first key that it shares, and nowhere else.

    ``nodes`` has key, nodes (rows of the key), node, component, n, signature and sketch.
    A key with many nodes is split into blocks, and each pair of blocks is
    compared by itself.
    """

    def close_enough(one: bytes, other: bytes, both: int) -> bool:
        size = min(len(one), len(other))
        return size == SKETCH or (100 + percent) * int(np.bitwise_count(folded(one, size) ^ folded(other, size)).sum()) <= (100 - percent) * both

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple] = []
        for (key, low, high), group in groupby(rows, key=lambda row: row[:3]):
            _, _, _, block, node, component, n, short, sketches = zip(*group)
            values = np.stack([folded(own) for own in sketches])
            signatures = np.frombuffer(b"".join(short), "<u2").reshape(-1, VALUES)
            block, component, n = np.array(block), np.unique(component, return_inverse=True)[1], np.array(n)
            for k in range(1, len(node)):
                near = (component[:k] != component[k]) & (100 * np.minimum(n[:k], n[k]) >= percent * np.maximum(n[:k], n[k]))
                near &= (block[:k] != block[k]) | (low == high)
                at = np.flatnonzero(near)
                if not closest:
                    at = at[first_key(signatures[k], signatures[at]) == key[0]]
                distance = np.bitwise_count(values[at] ^ values[k]).sum(1, dtype=np.int64)
                # How many shingles two sets of these sizes may differ in.
                possible = (100 + percent) * distance <= (100 - percent) * (n[at] + n[k])
                at, distance = at[possible], distance[possible]
                if closest:
                    at = at[np.argsort(distance, kind="stable")[:1]]
                at = [i for i in at if close_enough(sketches[i], sketches[k], int(n[i] + n[k]))]
                found += [(max(node[k], node[i]), min(node[k], node[i])) for i in at]
            if len(found) > 10_000:
                yield _pairs(found, node_type)
                found = []
        if found:
            yield _pairs(found, node_type)

    blocks = F.ceil(F.col("nodes") / BLOCK).cast("int")
    cells = nodes.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cells = cells.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "component", "n", "signature", "sketch")
    kind, node_type = nodes.schema["node"].dataType.simpleString(), to_arrow_type(nodes.schema["node"].dataType)
    dealt = cells.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return dealt.mapInArrow(compare, f"a {kind}, b {kind}").distinct()


def _pairs(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x in zip(*set(found))], ["a", "b"])


def near_copies(documents: DataFrame, *, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that a chain of near copies joins.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    The set of a document is its distinct runs of ``size`` words, ASCII
    letters lower-cased. Two documents are linked if their sets have a
    similarity (shared runs by all runs) of at least ``percent`` per cent.

    Returns doc_id, n_shingles, component_id (smallest doc_id of the group)
    and kept (doc_id = component_id) per document row. Texts without words
    are linked with nothing. Rows that share a doc_id are one document. Rows
    with a NULL doc_id have no component_id and are kept.
    """
    sets = cut_lineage(shingle_sets(documents, size))
    identity = ["n_shingles", "sum1", "sum2"]
    nodes = sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*identity).agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature"))
    members = cut_lineage(_shared_keys(nodes))
    candidates = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(
        bounded(members.select(F.col("node").alias("doc_id")).distinct()), "doc_id", "left_semi")
    described = cut_lineage(with_sketches(candidates, size))
    texts = described.select("doc_id", "text")

    central = members.groupBy("key").agg(F.max_by("node", F.struct("popularity", "node")).alias("centre"))
    stars = members.join(central, "key").where("node != centre").select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b"))
    stars = cut_lineage(stars.distinct())
    links = cut_lineage(similar(stars, texts, size, percent))

    tried = stars
    for closest in (True, False):
        grouped = members.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
        split = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("nodes")).where("low < high")
        apart = grouped.join(split, "key").join(described.select(F.col("doc_id").alias("node"), "n", "sketch"), "node").join(nodes.select("node", "signature"), "node")
        pairs = close_pairs(apart.select("key", "nodes", "node", "component", "n", "signature", "sketch"), percent, closest=closest)
        pairs = cut_lineage(pairs.join(tried, ["a", "b"], "left_anti"))
        links = cut_lineage(links.unionAll(similar(pairs, texts, size, percent)))
        tried = tried.unionAll(pairs)
    groups = connected_components(links)

    named = nodes.join(groups, "node", "left").select(*identity, F.coalesce("component", "node").alias("component_id"))
    found = sets.join(named, identity, "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _shared_keys(nodes: DataFrame) -> DataFrame:
    """Keys that several nodes have: key, node, and how popular the node's keys are."""
    keys = nodes.select(chunk_keys(F.col("signature")).alias("key"), "node")
    counts = keys.groupBy("key").agg(F.count("*").alias("nodes")).where("nodes > 1")
    shared = keys.join(counts, "key")
    popular = shared.groupBy("node").agg(F.sum("nodes").alias("popularity"))
    return shared.select("key", "node").join(popular, "node")
