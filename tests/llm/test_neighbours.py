import numpy as np
from pyspark.sql import functions as F

from storelens.llm import neighbours
from storelens.llm.neighbours import balanced_parts, nearest_neighbours, neighbour_graph


def exact(vectors, queries, count):
    out = {}
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids])
    for q in queries:
        score = (x * np.array(vectors[q])).sum(1)
        order = [k for k in np.lexsort((ids, -score)) if ids[k] != q][:count]
        out[q] = [(int(ids[k]), score[k]) for k in order]
    return out


def test_finds_most_of_the_true_neighbours(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    x = centres[rng.integers(0, 12, 4000)] + 0.4 * rng.normal(size=(4000, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    monkeypatch.setattr(neighbours, "CANDIDATES", 60)
    monkeypatch.setattr(neighbours, "QUERIES", 30)
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, parts=16).collect()
    truth = exact(dict(rows), range(0, 4000, 20), 20)
    found = {(r.query_id, r.vec_id) for r in got}
    assert len(found) == len(got) == 200 * 20
    assert np.mean([(q, v) in found for q, own in truth.items() for v, _ in own]) > 0.9


def test_ties_copies_and_unusable_vectors(spark):
    rows = [(k, [1.0, 2.0]) for k in range(100)] + [(200, [3.0, 1.0]), (201, None), (202, [0.0, 0.0]), (203, [1.0, None]), (204, [float("nan"), 1.0]), (205, [float("inf"), 1.0]), (206, [1.0]), (None, [9.0, 9.0]), (200, [3.0, 1.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    got = nearest_neighbours(vectors, F.col("vec_id").isin(0, 50, 200, 201), count=5).orderBy("query_id", "rank").collect()
    own = lambda q: [(r["rank"], r.vec_id, r.score) for r in got if r.query_id == q]
    assert own(0) == [(k, k, 5.0) for k in range(1, 6)]
    assert own(50) == [(k + 1, k, 5.0) for k in range(5)]
    assert own(200) == [(k + 1, k, 5.0) for k in range(5)] and not own(201)
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_parts_are_balanced_and_keep_neighbours_together():
    rng = np.random.default_rng(2)
    x = np.repeat(10 * np.eye(8), 50, axis=0) + rng.normal(size=(400, 8))
    graph = neighbour_graph(x, 8)
    part = balanced_parts(graph, 8, rng)
    assert np.bincount(part, minlength=8).max() <= 56
    assert np.mean(part[graph] == part[:, None]) > 0.7
