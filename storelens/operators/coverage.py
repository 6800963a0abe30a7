"""Greedy set cover on Spark: which sets to take, in which order, to cover most soonest."""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import cut_lineage

# Groups compared in each pass at least; their members have at most 2 ** 16 patterns.
LEAST_GROUPS = 16


def _flags(numbers: set[int], size: int) -> Column:
    """An array that holds true at the given positions; written as text, it is one literal."""
    return F.split(F.lit(",".join("true" if k in numbers else "false" for k in range(size))), ",").cast("array<boolean>")


def _best_first(patterns: list[tuple[list[int], int]], rest: tuple[int, int] | None) -> list[tuple[int, int]]:
    """Greedy choice among the groups of ``patterns`` (groups, members that are in just these).

    Gives (group, gain) and stops where ``rest``, the best other group as (-gain, group), may be better.
    """
    gains, having = defaultdict(int), defaultdict(list)
    for k, (groups, n) in enumerate(patterns):
        for g in groups:
            gains[g] += n
            having[g].append(k)
    queue = [(-n, g) for g, n in gains.items()]
    heapq.heapify(queue)
    taken, covered = [], set()
    while queue and (rest is None or queue[0] < rest):
        loss, g = heapq.heappop(queue)
        if -loss != gains[g]:  # it lost members since it was queued
            if gains[g]:
                heapq.heappush(queue, (-gains[g], g))
            continue
        taken.append((g, -loss))
        for k in having[g]:
            if k not in covered:
                covered.add(k)
                for other in patterns[k][0]:
                    gains[other] -= patterns[k][1]
    return taken


def greedy_cover(members: DataFrame, group: str, member: str, most: int = 200_000) -> DataFrame:
    """Groups in the order in which each next one adds the most members: ``group`` and ``gain``.

    Ties go to the smaller group, and groups that add nothing are left out. Sorted by
    falling gain, then by group, the rows are in greedy order.

    Members of the same groups are one row with their number. A pass counts what each
    group would add, then how the members of the largest groups overlap. That is enough
    to choose among these groups until one outside them may add more. As many groups are
    compared as have ``most`` rows together, so what the driver gets stays small however
    many members there are.
    """
    pairs = members.select(group, member).where(F.col(group).isNotNull() & F.col(member).isNotNull()).distinct()
    # One row per group, so a single window can number them.
    names = cut_lineage(pairs.select(group).distinct().select(
        group, (F.row_number().over(Window.orderBy(group)) - 1).alias("number")))
    size = names.count()
    left = stored = cut_lineage(pairs.join(names, group).groupBy(member).agg(F.sort_array(F.collect_list("number")).alias("groups"))
                                .groupBy("groups").agg(F.count(F.lit(1)).alias("n")))
    taken, since, rows_stored = [], set(), None
    while True:
        sizes = sorted((-r.gain, r.number, r.rows) for r in left.select(F.explode("groups").alias("number"), "n")
                       .groupBy("number").agg(F.sum("n").alias("gain"), F.count(F.lit(1)).alias("rows")).collect())
        if not sizes:
            break
        rows = sum(r for *_, r in sizes)
        rows_stored = rows_stored or rows
        if 2 * rows < rows_stored:  # later passes read only what is left
            left = stored = cut_lineage(left)
            since, rows_stored = set(), rows
        compared, total = 0, 0
        while compared < len(sizes) and (compared < LEAST_GROUPS or total + sizes[compared][2] <= most):
            total += sizes[compared][2]
            compared += 1
        among = _flags({g for _, g, _ in sizes[:compared]}, size)
        patterns = (left.select(F.filter("groups", lambda g: F.get(among, g)).alias("groups"), "n")
                    .where(F.size("groups") > 0).groupBy("groups").agg(F.sum("n").alias("n")).collect())
        new = _best_first([tuple(p) for p in patterns], sizes[compared][:2] if compared < len(sizes) else None)
        taken += new
        since |= {g for g, _ in new}
        gone = _flags(since, size)
        left = stored.where(~F.exists("groups", lambda g: F.get(gone, g)))
    chosen = members.sparkSession.createDataFrame(taken, "number int, gain bigint")
    return chosen.join(names, "number").select(group, "gain")
