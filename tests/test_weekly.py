"""Weekly collection runs over small tables that are made up for the tests."""

import datetime as dt
import json
import tempfile

import pytest

from storelens.plans.weekly import collection_states, weekly_collection
from storelens.sources import states
from tests.small import write_tables

FIRST, SECOND = dt.datetime(2026, 1, 6), dt.datetime(2026, 1, 13)
CHART = {"country": "us", "category": "TOOLS", "collection": "topselling_free"}
LANDED = {
    "search_terms": [{"term_id": 1, "country": None, "kind": "global", "term": "notes", "position": 1}],
    "landed_searches": [
        {"search_id": 1, "country": "us", "keyword": "notes", "hits": ["com.a.one", "com.b.two", "bad"], "fetched_at": FIRST},
        # This target is done by then, so its result is not used.
        {"search_id": 2, "country": "us", "keyword": "notes", "hits": ["com.c.three"], "fetched_at": SECOND}],
    "landed_pages": [
        # Without its first page a fetch fails, and the target stays open.
        {"page_id": 1, "fetch_id": 1, "page_no": 1, "html": None, "fetched_at": FIRST, **CHART},
        {"page_id": 2, "fetch_id": 2, "page_no": 1, "html": "/store/apps/details?id=com.d.four /store/apps/details?id=com.a.one", "fetched_at": SECOND, **CHART}],
    "detail_payloads": [
        {"app_id": "com.a.one", "country": "us", "payload": json.dumps({"title": "One", "minInstalls": 500_000}), "fetched_at": FIRST, "seq": 1},
        {"app_id": "com.b.two", "country": "us", "payload": None, "error": "timeout", "fetched_at": FIRST, "seq": 2},
        # Done already, so this payload is not used.
        {"app_id": "com.a.one", "country": "us", "payload": json.dumps({"title": "Uno", "minInstalls": 1}), "fetched_at": SECOND, "seq": 3},
        {"app_id": "com.b.two", "country": "us", "payload": json.dumps({"title": "Two", "minInstalls": 50}), "fetched_at": SECOND, "seq": 4}],
}


@pytest.fixture(scope="module")
def data_dir(spark):
    empty = {name: [] for name in ("sightings", "crawl_queue", "task_attempts", "store_listings", "country_stats")}
    return write_tables(spark, LANDED | empty)


def state_of(found):
    queue = {r.app_id: (r.status, r.source_count, r.min_installs) for r in found.table("crawl_queue").collect()}
    titles = {r.app_id: r.title for r in found.table("store_listings").collect()}
    stats = sorted((r.app_id, r.min_installs) for r in found.table("country_stats").collect())
    sightings = sorted((r.app_id, r.source) for r in found.table("sightings").collect())
    outcomes = sorted((r.source, r.status, r.completed_at) for r in found.table("task_outcomes").collect())
    return queue, titles, stats, sightings, outcomes


AFTER_FIRST = (
    {"com.a.one": ("done", 1, 500_000), "com.b.two": ("failed", 1, None)}, {"com.a.one": "One"}, [("com.a.one", 500_000)],
    [("com.a.one", "search"), ("com.b.two", "search")], [("chart_page", "failed", FIRST), ("search", "done", FIRST)])
AFTER_SECOND = (
    {"com.a.one": ("done", 2, 500_000), "com.b.two": ("skipped_low_installs", 1, 50), "com.d.four": ("pending", 1, None)},
    {"com.a.one": "One"}, [("com.a.one", 500_000)],
    [("com.a.one", "chart_page"), ("com.a.one", "search"), ("com.b.two", "search"), ("com.d.four", "chart_page")],
    [("chart_page", "failed", SECOND), ("search", "done", FIRST)])


def test_a_stopped_run_is_not_seen_and_is_done_once_afterwards(spark, data_dir, monkeypatch):
    folder, write, stopped = tempfile.mkdtemp(prefix="run-", dir="/tmp"), states.Run.write, []

    def stop_once(run, name, rows):
        if name == "country_stats" and run.label == "2026-01-12" and not stopped:
            stopped.append(name)
            raise KeyboardInterrupt
        return write(run, name, rows)

    monkeypatch.setattr(states.Run, "write", stop_once)
    with pytest.raises(KeyboardInterrupt):
        weekly_collection(spark, data_dir, folder)
    assert state_of(collection_states(spark, data_dir, folder)) == AFTER_FIRST
    for _ in range(2):  # the second call finds nothing new
        weekly_collection(spark, data_dir, folder)
        assert state_of(collection_states(spark, data_dir, folder)) == AFTER_SECOND


def test_a_run_has_to_write_every_table(spark):
    found = states.TableStates(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), {"apps": spark.range(2)})
    with pytest.raises(ValueError, match="apps"):
        found.open_run("1").complete()
    assert found.table("apps").count() == 2
