"""Property tests over generated values (made up for the tests)."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storelens.operators import distributions as dist
from storelens.operators import publishers as pub

values = st.lists(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=60)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _direct_gini(xs):
    xs = sorted(xs)
    n, total = len(xs), sum(xs)
    if n == 0 or total == 0:
        return 0.0
    running, acc = 0, 0
    for x in xs:
        running += x
        acc += running
    return (n + 1 - 2 * acc / total) / n


@SETTINGS
@given(xs=values, scale=st.integers(min_value=2, max_value=50))
def test_gini_matches_definition_and_ignores_scale(spark, xs, scale):
    df = spark.createDataFrame([("a", x) for x in xs] + [("b", x * scale) for x in xs], "grp string, v bigint")
    got = {r.grp: r.gini for r in pub.gini(pub.value_offsets(df, "v", ["grp"], buckets=4), ["grp"]).collect()}
    assert got["a"] == pytest.approx(_direct_gini(xs), abs=1e-9)
    assert got["b"] == pytest.approx(got["a"], abs=1e-9)
    assert 0 <= got["a"] < 1


@SETTINGS
@given(xs=st.lists(st.integers(min_value=0, max_value=1000), min_size=2, max_size=60))
def test_lorenz_monotone_and_ends_at_one(spark, xs):
    if sum(xs) == 0:
        return
    df = spark.createDataFrame([("a", x) for x in xs], "grp string, v bigint")
    pts = pub.lorenz_points(pub.value_offsets(df, "v", ["grp"], buckets=3), ["grp"], points=25).orderBy("j").collect()
    assert [p.j for p in pts] == list(range(25))
    assert all(a.x <= b.x and a.y <= b.y + 1e-12 for a, b in zip(pts, pts[1:]))
    assert pts[-1].x == pytest.approx(1.0) and pts[-1].y == pytest.approx(1.0)


@SETTINGS
@given(xs=st.lists(st.floats(min_value=-50, max_value=50, allow_nan=False), min_size=1, max_size=80),
       bins=st.integers(min_value=1, max_value=12))
def test_histogram_counts_every_value(spark, xs, bins):
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    rows = dist.equal_width_histogram(df, "v", bins).collect()
    assert len(rows) == bins and sum(r.n for r in rows) == len(xs)


@SETTINGS
@given(xs=values)
def test_results_ignore_partitioning(spark, xs):
    df = spark.createDataFrame([("a", x) for x in xs], "grp string, v bigint")
    one = pub.top_share(pub.value_offsets(df.coalesce(1), "v", ["grp"]), ["grp"]).first()
    many = pub.top_share(pub.value_offsets(df.repartition(5), "v", ["grp"]), ["grp"]).first()
    assert one.pct_top == pytest.approx(many.pct_top)
