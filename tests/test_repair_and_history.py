"""Repairs, listing versions, publisher groups and crawl plans on rows made up for the tests."""

import datetime as dt
import json
import random
import tempfile

from storelens.plans import collection, history, publishers, trends
from storelens.plans.weekly import collection_repair, collection_states, weekly_collection
from tests.small import write_tables

AT = dt.datetime(2026, 1, 5)


def day(n):
    return AT + dt.timedelta(days=n)


def test_repair_is_the_state_that_the_next_run_starts_from(spark):
    queued = [("a.done", "done"), ("a.lost", "done"), ("a.open", "pending"), ("a.unmeasured", "pending"), ("a.low", "skipped_low_installs"), ("a.failed", "failed")]
    queue = [{"app_id": app, "status": status, "source_count": 3, "min_installs": 7, "first_discovered_at": AT, "last_discovered_at": AT, "processed_at": AT, "last_error": "x"} for app, status in queued]
    stored = ["a.done", "a.open", "a.unmeasured", "a.low", "a.failed", "a.unseen"]
    tables = {
        "crawl_queue": queue, "task_attempts": [], "search_terms": [], "landed_pages": [], "landed_searches": [],
        "store_listings": [{"app_id": app, "min_installs": None if app == "a.open" else 9, "scraped_at": day(1)} for app in stored],
        "country_stats": [{"id": k, "app_id": app, "country": "us", "scrape_date": AT.date()} for k, app in enumerate(["a.done", "a.open", "a.low", "a.failed", "a.unseen", "a.lost"])],
        "sightings": [{"sighting_id": k, "app_id": app, "source": "search", "discovered_at": day(k)} for k, app in enumerate(["a.new", "a.new", "a.done", "a.unseen"])],
        "detail_payloads": [{"app_id": "a.lost", "country": "us", "payload": json.dumps({"title": "L", "minInstalls": 200_000}), "fetched_at": day(9), "seq": 1}]}
    data_dir, folder = write_tables(spark, tables), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    found = {r.app_id: r for r in collection_repair(spark, data_dir, folder).collect()}
    assert {app: (r.status, r.repair) for app, r in found.items()} == {
        "a.done": ("done", "none"), "a.lost": ("pending", "reopened"), "a.open": ("done", "closed"), "a.unmeasured": ("pending", "none"),
        "a.low": ("skipped_low_installs", "none"), "a.failed": ("failed", "none"), "a.new": ("pending", "added"), "a.unseen": ("done", "added")}
    assert (found["a.open"].min_installs, found["a.open"].processed_at, found["a.open"].last_error, found["a.open"].source_count) == (0, day(1), None, 3)
    assert (found["a.lost"].min_installs, found["a.lost"].processed_at, found["a.new"].source_count, found["a.new"].last_discovered_at) == (None, None, 2, day(1))

    state = collection_states(spark, data_dir, folder)
    assert {r.app_id for r in state.table("country_stats").collect()} == {"a.done", "a.open", "a.low", "a.failed", "a.unseen"}
    assert state.table("store_listings").count() == len(stored) and state.table("sightings").count() == 4
    assert {r.repair for r in collection_repair(spark, data_dir, folder).collect()} == {"none"}

    after = {r.app_id: r.status for r in weekly_collection(spark, data_dir, folder).collect()}
    assert after == {app: r.status for app, r in found.items()} | {"a.lost": "done"}
    stats = sorted(r.app_id for r in collection_states(spark, data_dir, folder).table("country_stats").collect())
    assert stats == ["a.done", "a.failed", "a.lost", "a.low", "a.open", "a.unseen"]


def fetch(app, at, seq, country="us", **values):
    return {"app_id": app, "country": country, "payload": json.dumps(values) if values else None, "fetched_at": day(at), "seq": seq}


def test_late_fetches_find_their_place_in_the_history(spark):
    listings = [{"app_id": "a", "title": "One", "price": 0.0, "scraped_at": day(3)}, {"app_id": "b", "title": "B", "scraped_at": day(1)}]
    first = [fetch("a", 5, 1, title="One", price=0), fetch("a", 5, 2, title="Two", price=0), fetch("a", 7, 3, title="One", price=0),
             fetch("a", 8, 4), fetch("a", 9, 5, country="de", title="Eins")]
    late = [fetch("a", 4, 6, title="One", price=2, version="1"), fetch("a", 3, 7, title="Zero", price=0)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def told(payloads, folder=folder):
        rows = history.listing_history(spark, write_tables(spark, {"store_listings": listings, "detail_payloads": payloads}), folder).collect()
        return sorted((r.app_id, r.version_no, r.title, r.price, r.valid_from, r.valid_to, tuple(r.changed)) for r in rows)

    b = ("b", 1, "B", None, day(1), None, ())
    assert told(first * 2) == [
        ("a", 1, "One", 0.0, day(3), day(5), ()), ("a", 2, "Two", 0.0, day(5), day(7), ("title",)), ("a", 3, "One", 0.0, day(7), None, ("title",)), b]
    whole = [("a", 1, "Zero", 0.0, day(3), day(4), ()), ("a", 2, "One", 2.0, day(4), day(5), ("title", "price", "version")),
             ("a", 3, "Two", 0.0, day(5), day(7), ("title", "price", "version")), ("a", 4, "One", 0.0, day(7), None, ("title",)), b]
    assert told(late) == whole  # the earlier fetches are no longer landed, but known
    assert told(first + late) == whole
    assert told(late + first, None) == whole


def test_accounts_are_joined_through_chains_of_contacts(spark):
    rows = [("c", "X@a.test ", None, 1), ("b", "x@a.test", "w.test", None), ("a", None, " W.test", 5), ("d", "w.test", " ", 2), ("e", "", None, 3), ("e", None, None, 4),
            (None, "x@a.test", None, 9), (" ", "x@a.test", None, 9)]
    listings = [{"app_id": f"app{k}", "developer_id": d, "developer_email": e, "developer_website": w, "min_installs": n} for k, (d, e, w, n) in enumerate(rows)]
    found = publishers.publisher_groups(spark, write_tables(spark, {"store_listings": listings})).collect()
    assert sorted(map(tuple, found)) == [("a", "a", 3, 3, 6), ("b", "a", 3, 3, 6), ("c", "a", 3, 3, 6), ("d", "d", 1, 1, 2), ("e", "e", 1, 2, 7)]


def test_a_span_is_charted_after_its_first_day_and_up_to_its_last(spark):
    stats = [{"id": k, "app_id": "a", "country": "us", "ratings": n, "scrape_date": day(d).date(), "scraped_at": day(d)}
             for k, (d, n) in enumerate([(0, 10), (2, 30), (4, 34), (4, 36), (5, None), (6, 30)])]
    seen = [{"sighting_id": k, "app_id": "a", "country": c, "source": s, "discovered_at": day(d)}
            for k, (d, c, s) in enumerate([(0, "us", "chart_page"), (4, "us", "chart_page"), (4, "us", "chart_page"), (1, "de", "chart_page"), (6, "us", "search")])]
    (row,) = trends.chart_uplift(spark, write_tables(spark, {"country_stats": stats, "sightings": seen})).collect()
    assert tuple(row) == ("us", 1, 3 - (10 - 3) / 2, 0.0)


def test_crawl_plan_takes_the_best_target_at_every_step(spark):
    rng = random.Random(3)
    sets = {f"t{k:02}": {f"a{min(rng.randrange(60), rng.randrange(60))}" for _ in range(rng.randrange(1, 14))} for k in range(40)}
    sightings = [{"app_id": a, "source": t, "discovered_at": AT} for t, apps in sets.items() for a in sorted(apps)] * 2
    found = collection.crawl_plan(spark, write_tables(spark, {"sightings": sightings})).collect()
    want, covered, total = [], set(), len(set().union(*sets.values()))
    while len(covered) < total:
        best = min(sets, key=lambda t: (-len(sets[t] - covered), t))
        gain = len(sets[best] - covered)
        covered |= sets[best]
        want.append((len(want) + 1, f"{best}||||", len(sets[best]), gain, len(covered) / total))
    assert sorted(map(tuple, found)) == want
    assert collection.crawl_plan(spark, write_tables(spark, {"sightings": []})).collect() == []
