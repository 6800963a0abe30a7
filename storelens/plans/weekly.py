"""Collection over several weeks: every run, repairs included, goes on from the state that the run before left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import ingest as ops
from storelens.plans import inputs
from storelens.session import new_version, table_path
from storelens.sources.states import Run, TableStates

LANDED = ("landed_pages", "landed_searches", "detail_payloads")
#: Tables that a run changes. Sightings and country measures only grow.
GROWING = ("sightings", "country_stats")


def collection_states(spark: SparkSession, data_dir: str, folder: str) -> TableStates:
    """The collection tables of a data folder as the start of the states kept in ``folder``."""
    start = {name: inputs.table(spark, data_dir, name) for name in ("crawl_queue", "store_listings", *GROWING)}
    start["task_outcomes"] = ops.latest_task_outcomes(inputs.table(spark, data_dir, "task_attempts"))
    return TableStates(spark, folder, start, GROWING)


def _monday(at: Column) -> Column:
    return F.date_trunc("week", at).cast("date")


def landed_weeks(pages: DataFrame, searches: DataFrame, payloads: DataFrame) -> list[dt.date]:
    """Mondays of the UTC weeks in which something landed; a chart fetch counts by its latest page."""
    fetches = pages.groupBy("fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    weeks = [rows.select(_monday(F.col("fetched_at")).alias("week")).distinct() for rows in (fetches, searches, payloads)]
    return sorted(r.week for r in weeks[0].unionAll(weeks[1]).unionAll(weeks[2]).distinct().collect() if r.week)


def _largest(rows: DataFrame, column: str) -> int:
    return int(rows.agg(F.max(column)).first()[0] or 0)


def _discover(run: Run, pages: DataFrame, searches: DataFrame, terms: DataFrame, landed: Column) -> DataFrame:
    """Records the week's fetches of targets that are still open; returns the queue after them."""
    states = run.states
    outcomes, sightings = states.table("task_outcomes"), states.table("sightings")
    targets = ops.coverage_gaps(ops.coverage_grid(ops.expand_keywords(terms)), outcomes)
    pages, searches = ops.latest_fetches(pages, searches, targets, landed)
    charts = run.write("chart_rows", ops.extract_chart_signals(pages))
    found = run.write("search_rows", ops.extract_search_signals(searches))
    seen = charts.withColumn("source", F.lit("chart_page")).unionByName(found.withColumn("source", F.lit("search")), allowMissingColumns=True)
    batch = run.write("sightings", ops.as_sightings(seen, None, _largest(sightings, "sighting_id")))
    recorded = ops.chart_fetch_outcomes(pages, charts).unionByName(ops.search_outcomes(searches, found))
    run.write("task_outcomes", ops.replace_task_outcomes(outcomes, recorded))
    return run.write("queue_after_discovery", ops.merge_discovery_counts(states.table("crawl_queue"), batch))


def _ingest(run: Run, payloads: DataFrame, queue: DataFrame, min_installs: int) -> None:
    """Applies the week's payloads of apps that the queue still waits for."""
    states = run.states
    waiting = queue.where(F.col("status").isin("pending", "failed")).select("app_id")
    # Stored before they meet the queue, so that payload text stays in the scan.
    admission = run.write("admission", ops.admit_by_installs(payloads, min_installs)).join(waiting, "app_id", "left_semi")
    parsed = run.write("parsed", ops.normalize_payloads(payloads, whole=True))
    run.write("store_listings", ops.upsert_listings(states.table("store_listings"), ops.listing_batch(payloads, admission, parsed)))
    stats = states.table("country_stats")
    run.write("country_stats", ops.new_country_stats(stats, ops.country_batch(payloads, admission, parsed), _largest(stats, "id")))
    run.write("crawl_queue", ops.apply_status_updates(queue, admission))


def weekly_collection(spark: SparkSession, data_dir: str, folder: str | None = None, min_installs: int = 100_000) -> DataFrame:
    """The app queue after all weekly collection runs over what has landed.

    A run takes one UTC week's chart pages, searches and detail payloads. It
    starts from the newest complete state: it uses fetches of targets that no
    earlier run has done, and payloads of apps that are still pending or failed.
    All its tables become visible together.

    The states are kept in ``folder``, by default a new one. Called again with the
    folder of an earlier call, the job goes on after the last complete run, so a
    stop loses no run and applies none twice. Rows that land later for a week
    already run are not looked at again.
    """
    states = collection_states(spark, data_dir, folder or table_path(spark, "weekly_collection"))
    pages, searches, payloads = (inputs.table(spark, data_dir, name) for name in LANDED)
    terms, last = inputs.table(spark, data_dir, "search_terms"), max(states.runs, default="")
    for week in landed_weeks(pages, searches, payloads):
        if week.isoformat() <= last:
            continue
        landed = _monday(F.col("fetched_at")) == F.lit(week)
        run = states.open_run(week.isoformat())
        _ingest(run, payloads.where(landed), _discover(run, pages, searches, terms, landed), min_installs)
        run.complete()
    return states.table("crawl_queue")


def collection_repair(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The app queue after bringing it in line with sightings, stored listings and country measures.

    For use after interrupted runs. ``repair`` says what happened to each row. The
    repaired queue becomes the newest state in ``folder`` (by default a new one), from
    which the next weekly run starts. Country measures of apps without a stored
    listing move to a table of their own beside it. A second repair changes nothing.
    """
    states = collection_states(spark, data_dir, folder or table_path(spark, "collection_repair"))
    queue, sightings, listings, stats = (states.table(name) for name in ("crawl_queue", "sightings", "store_listings", "country_stats"))
    # Sorts after the last weekly run and before the next.
    run = states.open_run(f"{max(states.runs, default='')[:10]}-repair-{new_version()}")
    repaired = run.write("queue_repairs", ops.repair_queue(queue, sightings, listings, stats))
    run.write("crawl_queue", repaired)
    orphans = run.write("country_stats_without_listing", stats.join(listings, "app_id", "left_anti"))
    if orphans.isEmpty():
        run.keep("country_stats")
    else:
        run.replace("country_stats", stats.join(listings, "app_id", "left_semi"))
    run.keep("sightings", "store_listings", "task_outcomes")
    run.complete()
    return repaired
