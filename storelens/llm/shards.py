"""Balanced shards: a minimax contiguous partition of atomic groups of texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Atomic groups: texts by hash, so equal texts stay together. Bounds the table of group sizes.
GROUPS = 1 << 14
#: Parts of a shard that are numbered side by side.
SLICES = 1 << 12


def _entries_up_to(totals: Column, limit: Column) -> Column:
    """How many running totals do not exceed ``limit``, by binary search."""
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(GROUPS.bit_length())),
        F.struct(F.lit(0).alias("low"), F.size(totals).alias("high")),
        lambda s, _: F.when(s["low"] >= s["high"], s).when(
            F.get(totals, F.floor((s["low"] + s["high"]) / 2).cast("int")) <= limit,
            F.struct((F.floor((s["low"] + s["high"]) / 2).cast("int") + 1).alias("low"), s["high"].alias("high")),
        ).otherwise(F.struct(s["low"].alias("low"), F.floor((s["low"] + s["high"]) / 2).cast("int").alias("high"))),
        lambda s: s["low"],
    )


def _greedy_cuts(totals: Column, capacity: Column, shards: int) -> Column:
    """Ends of the shards when each takes as many groups as ``capacity`` allows."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)),
        F.array().cast("array<int>"),
        lambda ends, _: F.concat(ends, F.array(_entries_up_to(
            totals,
            capacity + F.when(F.size(ends) == 0, F.lit(0)).otherwise(
                F.coalesce(F.get(totals, F.coalesce(F.get(ends, F.size(ends) - 1), F.lit(0)) - 1), F.lit(0))),
        ))),
    )


def minimax_cuts(sizes: DataFrame, shards: int) -> list[int]:
    """First group of each shard but the first, for ordered rows (part, bytes).

    ``sizes`` holds at most ``GROUPS`` rows. The smallest capacity at which a
    greedy pass needs no more than ``shards`` shards is found by binary search.
    """
    running = sizes.select("part", "bytes", F.sum("bytes").over(Window.orderBy("part")).alias("total"))
    line = running.agg(
        F.array_sort(F.collect_list(F.struct("part", "total"))).alias("line"),
        F.coalesce(F.max("bytes"), F.lit(0)).cast("long").alias("low"),
        F.coalesce(F.max("total"), F.lit(0)).cast("long").alias("high"),
    )
    # Bound to a variable, the arrays are made once and not for each use.
    row = F.struct(F.col("line.part").alias("parts"), F.col("line.total").alias("totals"), "low", "high")
    return list(line.select(F.transform(F.array(row), lambda x: _first_groups(x, shards))).first()[0][0])


def _first_groups(line: Column, shards: int) -> Column:
    """First group of each shard but the first, at the smallest capacity that is enough."""
    middle = lambda s: F.floor((s["low"] + s["high"]) / 2).cast("long")
    fits = lambda capacity: F.element_at(_greedy_cuts(line["totals"], capacity, shards), -1) == F.size(line["totals"])
    capacity = F.aggregate(
        F.sequence(F.lit(1), F.lit(63)),
        F.struct(line["low"].alias("low"), line["high"].alias("high")),
        lambda s, _: F.when(s["low"] >= s["high"], s)
        .when(fits(middle(s)), F.struct(s["low"].alias("low"), middle(s).alias("high")))
        .otherwise(F.struct((middle(s) + 1).alias("low"), s["high"].alias("high"))),
        lambda s: s["low"],
    )
    ends = F.element_at(F.transform(F.array(capacity), lambda c: _greedy_cuts(line["totals"], c, shards)), 1)
    return F.transform(F.slice(ends, 1, shards - 1), lambda end: F.coalesce(F.get(line["parts"], end), F.lit(GROUPS)))


def balanced_shards(documents: DataFrame, *, shards: int = 16) -> DataFrame:
    """Deal documents into ``shards`` shards of near equal bytes, equal texts together.

    ``documents`` needs ``doc_id`` and ``text``. Texts form atomic groups by
    hash; the groups, in hash order, are cut where the largest shard is as
    small as possible. Returns a row per document row: doc_id, size (UTF-8
    bytes of the text plus 1; NULL texts have none), text_crc32 (of a NULL
    text as of an empty one), shard from 0, and slot, which numbers the rows
    of a shard from 0 without gaps. Repeated rows get a slot each; a group
    larger than an even share makes its shard larger.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("part"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice"),
    )
    cuts = minimax_cuts(rows.groupBy("part").agg(F.sum("size").alias("bytes")), shards)
    shard = sum((F.when(F.col("part") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    rows = rows.withColumn("shard", shard.cast("int"))
    # At most shards x SLICES rows, whatever the input.
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "slice").count().select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    return rows.join(F.broadcast(offsets), ["shard", "slice"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.row_number().over(order) - 1).cast("long").alias("slot"))
