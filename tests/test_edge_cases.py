"""Hand-computed cases for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.functions.publishers import is_major
from storelens.operators import distributions as dist
from storelens.operators import ingest, market
from storelens.operators import publishers as pub
from storelens.operators.catalog import update_age
from storelens.plans.freshness import RECENCY_EDGES, RECENCY_LABELS, days_before_newest
from storelens.functions.columns import INSTALL_BAND_EDGES, INSTALL_BAND_LABELS
from storelens.sources.schemas import DETAIL_PAYLOADS, SIGHTINGS, STORE_LISTINGS


def test_major_matching_word_and_substring(spark):
    df = spark.createDataFrame([("Google LLC",), ("Vertex Corporation",), ("BoldGoogleApps",), (None,),
                                ("Operação Opal",), ("Opaline Studio",), ("Nova & Co",)], "developer string")
    patterns = ["google", "vertex corp", "opal", "nova & co"]
    rows = df.select(is_major("developer", patterns, "word").alias("w"),
                     is_major("developer", patterns, "substring").alias("s")).collect()
    assert [(r.w, r.s) for r in rows] == [
        (True, True), (False, True), (False, True), (False, False), (True, True), (False, True), (True, True)]


def test_top_three_share(spark):
    df = spark.createDataFrame([("g", 100), ("g", 50), ("g", 30), ("g", 20), ("z", 0), ("z", 0)],
                               "genre string, v bigint")
    got = {r.genre: r.cr_share for r in market.top_n_share(df, ["genre"], "v", 3).collect()}
    assert got == {"g": pytest.approx(0.9), "z": 0.0}


@pytest.mark.parametrize("values,expected", [([1, 1, 1, 1], 0.0), ([0, 0, 0, 10], 0.75)])
def test_gini(spark, values, expected):
    df = spark.createDataFrame([("a", v) for v in values], "grp string, v bigint")
    row = pub.gini(pub.value_offsets(df, "v", ["grp"]), ["grp"]).first()
    assert row.gini == pytest.approx(expected)


def test_lorenz_three_points(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2)], "grp string, v bigint")
    pts = pub.lorenz_points(pub.value_offsets(df, "v", ["grp"]), ["grp"], points=3).orderBy("j").collect()
    assert [(p.x, p.y) for p in pts] == [(0.0, 0.25), (0.5, 0.5), (1.0, 1.0)]


def test_top_share_ties_at_boundary(spark):
    df = spark.createDataFrame([("a", 5)] * 150 + [("a", 1)] * 50, "grp string, v bigint")
    row = pub.top_share(pub.value_offsets(df, "v", ["grp"]), ["grp"]).first()
    assert (row.n, row.m) == (200, 2)
    assert row.pct_top == pytest.approx(100.0 * 10 / 800)


def test_recency_drops_day_zero(spark):
    newest = dt.datetime(2026, 2, 1)
    df = spark.createDataFrame([(newest,), (newest - dt.timedelta(days=30),),
                                (newest - dt.timedelta(days=31),)], "updated_at timestamp")
    counts = dist.banded_counts(days_before_newest(df), "days", RECENCY_EDGES, RECENCY_LABELS, "right")
    got = {r.band: r.n for r in counts.collect()}
    assert got["<1 month"] == 1 and got["1-3 months"] == 1 and sum(got.values()) == 2


def test_install_bands_left_closed(spark):
    df = spark.createDataFrame([(999,), (1000,), (None,)], "min_installs bigint")
    got = {r.band: r.n for r in dist.banded_counts(df, "min_installs", INSTALL_BAND_EDGES,
                                                   INSTALL_BAND_LABELS, "left").collect()}
    assert got["<1K"] == 1 and got["1K-10K"] == 1 and sum(got.values()) == 2 and len(got) == 7


def test_single_genre_scores_seventy(spark):
    stats = spark.createDataFrame([("Tools", 30, 1000.0, 0.5, 4.0)],
                                  "genre string, app_count bigint, median_installs double, "
                                  "cr3_share double, avg_score double")
    assert market.opportunity_score(stats).first().opportunity_score == pytest.approx(70.0)


def test_stale_threshold_at_720_days(spark):
    as_of = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(as_of - dt.timedelta(days=719),), (as_of - dt.timedelta(days=720),)],
                               "updated_at timestamp")
    months = [r.months for r in update_age(df, "2024-01-01").orderBy("days").collect()]
    assert months[0] < 24 <= months[1]


def test_chart_page_ranks(spark):
    # Made-up chart pages for the test.
    html = ('<a href="/store/apps/details?id=com.a.b">x</a> <a href="/store/apps/details?id=com.a.b">'
            '<a href="/store/apps/details?id=com.1x"> <a href="/other?id=net.q.r"> '
            '<a href="/store/apps/details\\u003dorg.c">')
    ts = dt.datetime(2026, 1, 5)
    pages = spark.createDataFrame([(1, 7, 1, "us", "TOOLS", "topgrossing", html, ts),
                                   (2, 7, 2, "us", "TOOLS", "topgrossing", None, ts)],
                                  "page_id bigint, fetch_id bigint, page_no int, country string, category string, "
                                  "collection string, html string, fetched_at timestamp")
    got = [(r.app_id, r.chart_rank) for r in ingest.extract_chart_signals(pages).orderBy("chart_rank").collect()]
    assert got == [("com.a.b", 1), ("org.c", 2)]


def test_search_rank_counts_invalid_positions(spark):
    ts = dt.datetime(2026, 1, 5)
    searches = spark.createDataFrame([(1, "us", "notes", ["bad", "com.a.b", None, "9lives.app", "x.y"], ts)],
                                     "search_id bigint, country string, keyword string, hits array<string>, "
                                     "fetched_at timestamp")
    got = [(r.app_id, r.chart_rank) for r in ingest.extract_search_signals(searches).orderBy("chart_rank").collect()]
    assert got == [("com.a.b", 2), ("x.y", 5)]


def test_same_sighting_twice(spark):
    ts = dt.datetime(2026, 1, 5)
    row = ("com.a.b", "search", "us", None, "notes", None, 3, ts)
    sightings = spark.createDataFrame([(1, *row), (2, *row)], SIGHTINGS)
    assert ingest.dedupe_signals(sightings).count() == 1
    queue = spark.createDataFrame([], "app_id string, status string, min_installs bigint, source_count int, "
                                  "first_discovered_at timestamp, last_discovered_at timestamp, "
                                  "processed_at timestamp, last_error string")
    merged = ingest.merge_discovery_counts(queue, sightings).first()
    assert (merged.status, merged.source_count) == ("pending", 2)


def test_absent_and_null_keys(spark):
    ts = dt.datetime(2026, 1, 5)
    raw = spark.createDataFrame([
        ("com.a.b", "us", '{"realInstalls": 7, "offersIAP": true}', None, ts, 1),
        ("com.a.b", "us", '{"realInstalls": 7, "maxInstalls": null, "containsAds": true}', None, ts, 2),
    ], DETAIL_PAYLOADS)
    rows = ingest.normalize_payloads(raw).orderBy("seq").collect()
    assert [r.max_installs for r in rows] == [7, None]
    assert [r.contains_ads for r in rows] == [False, True]
    assert [r.in_app_purchases for r in rows] == [True, None]


def test_refresh_keeps_frozen_columns(spark):
    stored = spark.createDataFrame([{"app_id": "com.a.b", "title": "Old", "genre": "Tools",
                                     "scraped_at": dt.datetime(2026, 1, 1)}], STORE_LISTINGS)
    batch = ingest.normalize_payloads(spark.createDataFrame(
        [("com.a.b", "us", '{"title": "New", "genre": "Games", "minInstalls": 200000}', None,
          dt.datetime(2026, 1, 9), 5)], DETAIL_PAYLOADS), whole=True)
    row = ingest.upsert_listings(stored, batch).first()
    assert (row.title, row.genre, row.min_installs) == ("New", "Tools", 200000)


def test_signal_key_writes_nulls_and_zero_rank_empty(spark):
    ts = dt.datetime(2026, 1, 5)
    df = spark.createDataFrame([(1, "a.b", "search", "us", None, "k", None, 0, ts)], SIGHTINGS)
    assert ingest.with_signal_key(df).first().signal_key == "a.b|search|us||k||"


def test_equal_width_histogram_puts_max_in_last_bin(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 2.0, 10.0]], "v double")
    rows = dist.equal_width_histogram(df, "v", 5).orderBy("bin").collect()
    assert [r.n for r in rows] == [2, 1, 0, 0, 1]
    single = dist.equal_width_histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 4)
    assert [r.n for r in single.orderBy("bin").collect()] == [2, 0, 0, 0]


def test_ordered_positions_matches_row_number(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"), F.col("id"))
    got = ingest.ordered_positions(df, [F.col("k").desc(), F.col("id")], partitions=7)
    assert sorted((r.k, r.position) for r in got.collect()) == [(k, 500 - k) for k in range(500)]


def test_ordered_positions_within_groups(spark):
    df = spark.range(0, 300).select((F.col("id") % 3).cast("string").alias("g"), F.col("id"))
    got = ingest.ordered_positions(df, [F.col("id").desc()], "pos", partitions=5, within=["g"])
    rows = {(r.g, r.id): r.pos for r in got.collect()}
    for g in "012":
        ids = sorted((i for i in range(300) if str(i % 3) == g), reverse=True)
        assert [rows[(g, i)] for i in ids] == list(range(1, 101))


def test_materialize_reuses_until_refresh(spark):
    import tempfile

    from storelens.session import materialize

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/result"
    first = materialize(spark.range(3), path)
    assert sorted(r.id for r in first.collect()) == [0, 1, 2]
    reused = materialize(spark.range(10), path)
    assert reused.count() == 3
    refreshed = materialize(spark.range(5), path, refresh=True)
    assert refreshed.count() == 5 and materialize(spark.range(1), path).count() == 5


def test_wrong_json_types_become_null(spark):
    ts = dt.datetime(2026, 1, 5)
    # Made-up payload with a value of the wrong JSON type in every field kind.
    payload = ('{"title": 123, "minInstalls": "1,000", "score": "4.5", "free": "yes", '
               '"histogram": [1, "x"], "developer": " Pad Studio ", "ratings": 12.0, "price": 2}')
    raw = spark.createDataFrame([("com.a.b", "us", payload, None, ts, 1)], DETAIL_PAYLOADS)
    row = ingest.normalize_payloads(raw).first()
    assert (row.title, row.min_installs, row.score, row.free, row.histogram) == (None, None, None, None, None)
    assert (row.developer, row.price) == (" Pad Studio ", 2.0)
