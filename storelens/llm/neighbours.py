"""Approximate nearest neighbours through learned partitions.

A sample of the vectors gives a neighbour graph, which is cut into balanced
parts that separate few neighbours. A small classifier learns the part of a
vector. It puts every vector into its most probable part, and sends a query to
several probable parts, where inner products are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.llm.learning import Adam

#: Vectors and queries that meet in one task at most, about.
CANDIDATES, QUERIES = 50_000, 10_000


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Row numbers of the ``degree`` vectors with the largest inner product, per vector."""
    out = []
    for k in range(0, len(vectors), 100):
        scores = vectors[k : k + 100] @ vectors.T
        scores[np.arange(len(scores)), np.arange(k, k + len(scores))] = -np.inf
        out.append(np.argpartition(-scores, degree - 1, axis=1)[:, :degree].copy())  # a view would keep the whole block
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, parts: int, rng: np.random.Generator, *, slack: float = 1.1, rounds: int = 12) -> np.ndarray:
    """Part of each node: few edges between parts, none of them over ``slack`` times the mean size.

    Parts grow along the edges from random nodes; then nodes move to the part
    that holds most of their neighbours, as long as it has room.
    """
    n, room = len(graph), int(np.ceil(len(graph) / parts * slack))
    part, size = np.full(n, -1), np.zeros(parts, int)
    fronts = [[int(k)] for k in rng.choice(n, parts, replace=False)]
    spare = iter(rng.permutation(n).tolist())
    while (part < 0).any():
        for p in np.argsort(size, kind="stable").tolist():
            while fronts[p] and part[fronts[p][-1]] >= 0:
                fronts[p].pop()
            node = fronts[p].pop() if fronts[p] else next((k for k in spare if part[k] < 0), None)
            if node is None:
                break
            if size[p] < room:
                part[node], size[p] = p, size[p] + 1
                fronts[p][:0] = [k for k in graph[node].tolist() if part[k] < 0]
    both = [[] for _ in range(n)]
    for node, near in enumerate(graph.tolist()):
        for other in near:
            both[node].append(other)
            both[other].append(node)
    for _ in range(rounds):
        moved = 0
        for node in rng.permutation(n).tolist():
            ties = np.bincount(part[both[node]], minlength=parts)
            ties[size >= room] = 0
            best = int(np.argmax(ties))
            if ties[best] > np.count_nonzero(part[both[node]] == part[node]):
                size[part[node]] -= 1
                size[best] += 1
                part[node], moved = best, moved + 1
        if moved < n / 200:
            break
    return part


class Router:
    """A network with one hidden layer that predicts the part of a vector."""

    def __init__(self, vectors: np.ndarray, part: np.ndarray, parts: int, rng: np.random.Generator, *, hidden: int = 128, epochs: int = 25) -> None:
        scale = float(np.sqrt((vectors**2).sum(1).mean() / vectors.shape[1])) or 1.0
        self.scale = scale
        self.weights = [
            rng.normal(0, vectors.shape[1] ** -0.5, (vectors.shape[1], hidden)).astype(np.float32), np.zeros(hidden, np.float32),
            rng.normal(0, hidden**-0.5, (hidden, parts)).astype(np.float32), np.zeros(parts, np.float32),
        ]
        optimiser = Adam(self.weights, 3e-3)
        for _ in range(epochs * -(-len(vectors) // 256)):
            rows = rng.integers(0, len(vectors), 256)
            x = (vectors[rows] / scale).astype(np.float32)
            inner = np.maximum(x @ self.weights[0] + self.weights[1], 0)
            out = inner @ self.weights[2] + self.weights[3]
            slope = np.exp(out - out.max(1, keepdims=True))
            slope /= slope.sum(1, keepdims=True)
            slope[np.arange(len(rows)), part[rows]] -= 1
            slope /= len(rows)
            back = (slope @ self.weights[2].T) * (inner > 0)
            optimiser.update([x.T @ back, back.sum(0), inner.T @ slope, slope.sum(0)])

    def parts(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each vector, the best first."""
        inner = np.maximum((vectors / self.scale).astype(np.float32) @ self.weights[0] + self.weights[1], 0)
        return np.argsort(-(inner @ self.weights[2] + self.weights[3]), axis=1, kind="stable")[:, :count]


def probes_needed(router: Router, known: np.ndarray, held: np.ndarray, parts: int, count: int, recall: float) -> int:
    """Parts to search so that vectors the router has not seen find ``recall`` of their neighbours in the sample."""
    if parts == 1 or not len(held):
        return parts
    near = np.concatenate([np.argpartition(-(held[k : k + 100] @ known.T), count - 1, axis=1)[:, :count].copy() for k in range(0, len(held), 100)])
    place = np.argsort(router.parts(held, parts), axis=1)  # of each part in a query's order
    places = np.take_along_axis(place, router.parts(known, 1)[:, 0][near], axis=1)
    return int(np.sort(places, axis=None)[int(np.ceil(recall * places.size)) - 1]) + 1


def _usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _sampled(rows: DataFrame, size: int) -> list[np.ndarray]:
    """Vectors of about ``size`` rows, all if there are fewer; the same ones in each run.

    Rows are picked by the hash of their id, so that no task returns more than its share.
    """
    share = min(1.0, size / max(1, rows.count()))
    picked = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    return rows.where(picked).select("embedding").toPandas()["embedding"].to_list()


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    *,
    count: int = 20,
    parts: int = 32,
    recall: float = 0.95,
    sample: int = 10_000,
    seed: int = 1,
) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query.

    ``vectors`` needs ``vec_id`` and ``embedding`` (array of numbers);
    ``is_query`` picks the queries among them. All vectors are indexed; the
    partitions are learned from about ``sample`` of them. Returns query_id,
    rank (from 1), vec_id and score (double precision), ties to the smaller
    vec_id; a query is no neighbour of itself.

    A query searches as many of the ``parts`` partitions as sampled vectors
    need to find the share ``recall`` of their neighbours: few if the vectors
    form clusters, most if they have no structure.

    Vectors that are NULL, zero, hold NULL or non-finite numbers, or are not
    as long as most take no part, nor do rows without vec_id. Of rows that
    share a vec_id the one with the smallest vector counts.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    rows = rows.where(F.size("embedding") == lengths["length"]).groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.first("is_query").alias("is_query"))

    known = np.unique(np.stack(_sampled(rows, sample)), axis=0)
    rng = np.random.default_rng(seed)
    parts = max(1, min(parts, len(known) // 100))
    known, held = np.split(rng.permutation(known), [len(known) - len(known) // 10])
    part = balanced_parts(neighbour_graph(known, 10), parts, rng) if parts > 1 else np.zeros(len(known), int)
    router = Router(known, part, parts, rng)
    probes = probes_needed(router, known, held, parts, count, recall)

    @F.pandas_udf("array<int>")
    def routed(column: pd.Series) -> pd.Series:
        return pd.Series(list(router.parts(np.stack(column.to_list()), probes))) if len(column) else pd.Series([], dtype=object)

    # No query needs more of a group of equal vectors than this, itself included.
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    indexed = rows.select("vec_id", "embedding", first.alias("copy")).where(F.col("copy") <= count + 1)
    indexed = indexed.select("vec_id", "embedding", routed("embedding")[0].alias("part"))
    asked = rows.where("is_query").select("vec_id", "embedding", F.explode(routed("embedding")).alias("part"))
    return _ranked(_searched(indexed, asked, count), count)


def _searched(indexed: DataFrame, asked: DataFrame, count: int) -> DataFrame:
    """Best candidates of every query in each block of its parts."""
    sizes = indexed.groupBy("part").agg(F.ceil(F.count("*") / CANDIDATES).cast("int").alias("blocks"))
    groups = asked.groupBy("part").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("groups"))
    grid = F.broadcast(sizes.join(groups, "part"))  # a row for each part
    block, group = (F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int") for n in ("blocks", "groups"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = indexed.join(grid, "part").select("part", block.alias("block"), every("groups").alias("group"), "vec_id", "embedding")
    right = asked.join(grid, "part").select("part", every("blocks").alias("block"), group.alias("group"), F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(candidates) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x, ids = np.stack(candidates["embedding"].to_list()), candidates["vec_id"].to_numpy()
        out = [_best(x, ids, q, i, count) for q, i in _slices(queries)]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    cell = ["part", "block", "group"]
    kind = indexed.schema["vec_id"].dataType.simpleString()
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(search, f"query_id {kind}, vec_id {kind}, score double")


def _slices(queries: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for k in range(0, len(queries), 200):
        own = queries.iloc[k : k + 200]
        yield np.stack(own["query"].to_list()), own["query_id"].to_numpy()


def _best(x: np.ndarray, ids: np.ndarray, queries: np.ndarray, names: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Query, candidate and score of all candidates that may be among the best ``count``."""
    scores = queries @ x.T
    scores[names[:, None] == ids] = -np.inf
    # Products of a matrix differ in the last bits from single ones, which are the ones returned.
    least = -np.partition(-scores, min(count, len(ids)) - 1, axis=1)[:, min(count, len(ids)) - 1]
    margin = 1e-12 * np.sqrt((queries**2).sum(1) * (x**2).sum(1).max())
    query, at = np.nonzero((scores >= (least - margin)[:, None]) & (scores > -np.inf))
    return names[query], ids[at], (queries[query] * x[at]).sum(1)


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
