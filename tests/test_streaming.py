"""Streams over small made-up files: split batches, late rows and restarts."""

import datetime as dt
import tempfile

from storelens.operators.ingest import dedupe_signals
from storelens.sources.schemas import COUNTRY_STATS, CRAWL_QUEUE, DETAIL_PAYLOADS, SIGHTINGS, STORE_LISTINGS
from storelens.streaming import signals as stream
from storelens.streaming.batches import read_batches, write_batch
from storelens.streaming.listings import listings_stream


def _land(spark, folder, rows):
    spark.createDataFrame(rows, SIGHTINGS).coalesce(1).write.mode("append").parquet(folder)


def _source(spark, folder):
    return spark.readStream.schema(SIGHTINGS).option("maxFilesPerTrigger", 1).parquet(folder)


def _sighting(i, app, rank, day, keyword="notes"):
    return (i, app, "search", "us", None, keyword, None, rank, dt.datetime(2026, 1, day))


def test_split_batches_and_restart(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, root, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    first = [_sighting(1, "a.b", 1, 10), _sighting(2, "c.d", 2, 10)]
    # A later batch re-emits a.b/rank 1 with an earlier time: the key is already admitted.
    second = [_sighting(3, "a.b", 1, 5), _sighting(4, "e.f", 3, 11), _sighting(4, "e.f", 3, 11)]
    _land(spark, landing, first)
    stream.run_to_end(stream.start_signals_stream(_source(spark, landing), root, ckpt))
    _land(spark, landing, second)
    stream.run_to_end(stream.start_signals_stream(_source(spark, landing), root, ckpt))
    stream.run_to_end(stream.start_signals_stream(_source(spark, landing), root, ckpt))
    got = {r.signal_key: r.sighting_id for r in stream.admitted_signals(spark, root).collect()}
    assert got == {"a.b|search|us||notes||1": 1, "c.d|search|us||notes||2": 2,
                   "e.f|search|us||notes||3": 4}


def test_one_batch_equals_batch_dedupe(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [_sighting(1, "a.b", 1, 10), _sighting(2, "a.b", 1, 9), _sighting(3, "a.b", None, 8),
            _sighting(4, "a.b", 0, 7), _sighting(5, "A.b", 1, 7)]
    _land(spark, f"{work}/landing", rows)
    streamed = stream.signals_stream(_source(spark, f"{work}/landing"))
    batch = dedupe_signals(spark.createDataFrame(rows, SIGHTINGS))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_discovery_counts_ignore_batch_split(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    _land(spark, landing, [_sighting(1, "a.b", 1, 10), _sighting(2, "a.b", 2, 12)])
    _land(spark, landing, [_sighting(3, "a.b", 1, 3), _sighting(3, "a.b", 1, 3), _sighting(4, "c.d", 1, 4)])
    got = {r.app_id: (r.sightings, r.first_seen.day, r.last_seen.day)
           for r in stream.discovery_counts_stream(_source(spark, landing)).collect()}
    assert got == {"a.b": (4, 3, 12), "c.d": (1, 4, 4)}


def test_listings_survive_a_restart(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = [spark.createDataFrame([], schema) for schema in (STORE_LISTINGS, COUNTRY_STATS, CRAWL_QUEUE)]
    payload = '{"title": "made up for the test", "minInstalls": 900000}'
    found = []
    for seq, app in enumerate(("com.a.first", "com.b.second"), 1):
        row = {"app_id": app, "country": "us", "payload": payload, "error": None, "fetched_at": dt.datetime(2026, 1, seq), "seq": seq}
        spark.createDataFrame([tuple(row[f.name] for f in DETAIL_PAYLOADS.fields)], DETAIL_PAYLOADS).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        source = spark.readStream.schema(DETAIL_PAYLOADS).parquet(f"{work}/landing")
        state = listings_stream(source, *tables, checkpoint=f"{work}/checkpoint")
        found.append(sorted(r.app_id for r in state.current_listings(spark).collect()))
    assert found == [["com.a.first"], ["com.a.first", "com.b.second"]]
    assert state.current_country_stats(spark).count() == 2


def test_readers_skip_writes_that_never_finished(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([("a",), ("b",)], "app_id string")
    assert read_batches(spark, root, "apps", rows.schema).count() == 0
    # A write that stopped half-way: some of the rows, under an attempt that sorts first.
    rows.limit(1).write.parquet(f"{root}/apps/batch_id=0/attempt=0")
    assert read_batches(spark, root, "apps", rows.schema).count() == 0
    write_batch(rows, root, "apps", 0)
    write_batch(rows, root, "apps", 0)
    assert sorted(r.app_id for r in read_batches(spark, root, "apps", rows.schema).collect()) == ["a", "b"]
