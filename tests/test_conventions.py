"""Rules that hold whatever the session or the data: time zones, lists that change, odd payloads."""

import datetime as dt

from pyspark.sql import functions as F

from storelens.functions.columns import utc_date
from storelens.functions.publishers import is_major, pattern_list
from storelens.operators import ingest
from storelens.sources.conform import parse_update_time


def test_times_do_not_follow_the_session_time_zone(spark):
    rows = spark.createDataFrame([("2020-01-01 23:30:00",), ("Jan 02, 2020",), ("",), (None,)], "t string")
    found = rows.select(F.unix_micros(parse_update_time("t")).alias("us"), utc_date(parse_update_time("t")).alias("day"))
    expected = [(1577921400000000, dt.date(2020, 1, 1)), (1577923200000000, dt.date(2020, 1, 2)), (None, None), (None, None)]
    try:
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [tuple(r) for r in found.collect()] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_publisher_flags_follow_the_table(spark):
    names = spark.createDataFrame([("Big Games Inc",), ("Ambig Games",), ("A.B. Co",), ("AxB Co",), (None,)], "developer string")
    flags = lambda patterns, mode: [r[0] for r in names.select(is_major("developer", patterns, mode)).collect()]
    for patterns, word, substring in (
        (["big games", ""], [True, False, False, False, False], [True, True, False, False, False]),
        (["a.b", None], [False, False, True, False, False], [False, False, True, False, False]),
        ([], [False] * 5, [False] * 5),
    ):
        table = spark.createDataFrame([(p,) for p in patterns], "pattern string")
        assert flags(pattern_list(table), "word") == word
        assert flags(pattern_list(table), "substring") == substring


def test_payloads_with_repeated_keys_and_null_votes(spark):
    payload = '{"minInstalls": 5, "minInstalls": 900000, "histogram": [1, null, 3, 4, 5]}'  # made up for the test
    raw = spark.createDataFrame([(1, "com.a.b", "us", payload, None, dt.datetime(2026, 1, 1))], "seq long, app_id string, country string, payload string, error string, fetched_at timestamp")
    (row,) = ingest.normalize_payloads(raw).collect()
    assert row.min_installs == 900000 and row.histogram == [1, None, 3, 4, 5]
    assert ingest.admit_by_installs(raw).first().status == "done"
    assert spark.range(1).select(ingest._histogram_text(F.array(F.lit(1), F.lit(None), F.lit(3)))).first()[0] == "[1, null, 3]"


def test_package_ids_end_where_the_text_ends(spark):
    ids = spark.createDataFrame([("com.a.b",), ("com.a.b\n",), ("single",)], "id string")
    assert [r[0] for r in ids.select(F.col("id").rlike(ingest.VALID_PACKAGE)).collect()] == [True, False, False]
