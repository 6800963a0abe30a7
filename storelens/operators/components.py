"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import cut_lineage

#: Edges up to which minima are broadcast, and edges that one task writes.
BROADCAST, TASK = 1_000_000, 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (a, b): columns node, component.

    Alternates two rewrites that keep the components: every node passes its
    smallest neighbour on to its larger neighbours, then to its smaller ones.
    Stars around the smallest nodes remain after a logarithmic number of
    rounds. Hubs are no hot spot: minima combine before the shuffle, and
    skewed joins are split.
    """
    edges = cut_lineage(_oriented(links))
    state = _state(edges)
    while True:
        small = state[0] <= BROADCAST  # no round has more edges than the one before
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(F.broadcast(least) if small else least, "a").where("b > a").select("b", F.least("a", "least").alias("least"))
        edges = _oriented(larger.toDF("a", "b"))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges.join(F.broadcast(least) if small else least, "a").select("b", "least").unionAll(least)
        edges = cut_lineage(_oriented(smaller.toDF("a", "b")).coalesce(1 + state[0] // TASK))
        if (after := _state(edges)) == state:
            return edges.toDF("node", "component").unionAll(edges.select("b", "b").distinct())
        state = after


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
