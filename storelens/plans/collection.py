"""Collection jobs: discovery from landed pages and searches, detail ingestion, crawl state.

Jobs that change collection tables write each next table state (or each
appended batch) as a new stored version and return the rows their report
needs. Inputs are never overwritten, so a stopped job is simply re-run:
every merge is a function of the inputs alone, so a re-run writes the same
state again and applies no outcome twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import task_key
from storelens.operators import ingest as ops
from storelens.operators.coverage import greedy_cover
from storelens.plans import inputs
from storelens.session import new_version, store
from storelens.sources.schemas import TASK_ATTEMPTS

SIGNAL_OUT = ["signal_key", "sighting_id", "app_id", "source", "country", "category", "keyword",
              "collection", "chart_rank", "discovered_at"]


def _max_id(df: DataFrame, col: str) -> int:
    value = df.agg(F.max(col)).first()[0]
    return int(value or 0)


def _attempt_rows(outcomes: DataFrame, id_base: int) -> DataFrame:
    rows = outcomes.withColumn("attempt_id", F.lit(id_base + 1) + F.monotonically_increasing_id())
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TASK_ATTEMPTS.fields])


# ---------------------------------------------------------------- discovery


def signal_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct discovery signals: one row per signal key, from its earliest sighting."""
    return ops.dedupe_signals(inputs.table(spark, data_dir, "sightings")).select(*SIGNAL_OUT)


def queue_discovery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app queue after applying every sighting: new apps pending, every sighting counted."""
    return ops.merge_discovery_counts(inputs.table(spark, data_dir, "crawl_queue"),
                                      inputs.table(spark, data_dir, "sightings"))


def task_outcome_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest outcome per crawl target from the task attempt log."""
    return ops.latest_task_outcomes(inputs.table(spark, data_dir, "task_attempts"))


def keyword_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's ordered search keyword list, built from the seed term lists."""
    return ops.expand_keywords(inputs.table(spark, data_dir, "search_terms"))


def crawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl targets in the order that finds the most apps soonest; targets that add none are left out."""
    found = inputs.table(spark, data_dir, "sightings").select(task_key().alias("task_key"), "app_id").distinct()
    sizes = found.groupBy("task_key").agg(F.count(F.lit(1)).alias("found_apps"))
    # One row per crawl target from here on, so a single window can order them.
    order = Window.orderBy(F.desc("gain"), "task_key")
    return greedy_cover(found, "task_key", "app_id").join(sizes, "task_key").select(
        F.row_number().over(order).alias("step"), "task_key", "found_apps", F.col("gain").alias("new_apps"),
        (F.sum("gain").over(order) / F.sum("gain").over(Window.partitionBy())).alias("covered_share"))


def open_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected crawl targets whose latest outcome is missing or not successful."""
    grid = ops.coverage_grid(ops.expand_keywords(inputs.table(spark, data_dir, "search_terms")))
    outcomes = ops.latest_task_outcomes(inputs.table(spark, data_dir, "task_attempts"))
    return ops.coverage_gaps(grid, outcomes)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart support: every expected crawl target still without a successful latest outcome."""
    return open_targets(spark, data_dir)


def pending_apps(spark: SparkSession, data_dir: str, limit: int = 0) -> DataFrame:
    """Restart support: queued apps still to fetch, numbered in fetch order (``limit`` 0 keeps all)."""
    return ops.pending_apps(inputs.table(spark, data_dir, "crawl_queue"), limit)


def _record_discovery(spark: SparkSession, data_dir: str, batch: DataFrame,
                      outcomes: DataFrame, name: str) -> None:
    """Append a sightings batch and its target outcomes; write the next queue state."""
    version = new_version()
    stored = store(batch, f"{name}/sightings_batch", version)
    queue = ops.merge_discovery_counts(inputs.table(spark, data_dir, "crawl_queue"), stored)
    store(queue, f"{name}/crawl_queue", version)
    attempts = _attempt_rows(outcomes, _max_id(inputs.table(spark, data_dir, "task_attempts"), "attempt_id"))
    store(attempts, f"{name}/task_attempts_batch", version)


def chart_page_discovery(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    """Ranked sightings per landed chart fetch; records sightings, queue counts and outcomes."""
    pages = inputs.table(spark, data_dir, "landed_pages")
    rows = store(ops.extract_chart_signals(pages, limit), "chart_page_discovery/rows")
    id_base = _max_id(inputs.table(spark, data_dir, "sightings"), "sighting_id")
    batch = ops.as_sightings(rows, "chart_page", id_base)
    outcomes = ops.chart_fetch_outcomes(pages, rows, limit)
    _record_discovery(spark, data_dir, batch, outcomes, "chart_page_discovery")
    return rows


def search_discovery(spark: SparkSession, data_dir: str, hits: int = 50) -> DataFrame:
    """Ranked sightings per landed search; records sightings, queue counts and outcomes."""
    searches = inputs.table(spark, data_dir, "landed_searches")
    rows = store(ops.extract_search_signals(searches, hits), "search_discovery/rows")
    id_base = _max_id(inputs.table(spark, data_dir, "sightings"), "sighting_id")
    batch = ops.as_sightings(rows, "search", id_base)
    outcomes = ops.search_outcomes(searches, rows)
    _record_discovery(spark, data_dir, batch, outcomes, "search_discovery")
    return rows


def discovery_run(spark: SparkSession, data_dir: str, limit: int = 200, hits: int = 50) -> DataFrame:
    """Whole discovery pass over landed fetches of still-open targets.

    Only the latest fetch per open target is used. New signals (keys no
    existing sighting has) are returned; the run's sightings, queue counts
    and target outcomes are written as new versions.
    """
    used_pages, used_searches = ops.latest_fetches(
        inputs.table(spark, data_dir, "landed_pages"), inputs.table(spark, data_dir, "landed_searches"),
        open_targets(spark, data_dir))
    version = new_version()
    # Extract once; the sightings batch and the target outcomes both read the stored rows.
    chart_rows = store(ops.extract_chart_signals(used_pages, limit), "discovery_run/chart_rows", version)
    search_rows = store(ops.extract_search_signals(used_searches, hits), "discovery_run/search_rows", version)
    id_base = _max_id(inputs.table(spark, data_dir, "sightings"), "sighting_id")
    run_rows = (chart_rows.withColumn("source", F.lit("chart_page"))
                .unionByName(search_rows.withColumn("source", F.lit("search")), allowMissingColumns=True))
    batch = store(ops.as_sightings(run_rows, None, id_base), "discovery_run/sightings_batch", version)
    fresh = ops.new_signals(inputs.table(spark, data_dir, "sightings"), batch)
    result = store(fresh.select("signal_key", "app_id", "source", "country", "category", "keyword",
                                "collection", "chart_rank", "discovered_at"),
                   "discovery_run/new_signals", version)
    queue = ops.merge_discovery_counts(inputs.table(spark, data_dir, "crawl_queue"), batch)
    store(queue, "discovery_run/crawl_queue", version)
    outcomes = (ops.chart_fetch_outcomes(used_pages, chart_rows, limit)
                .unionByName(ops.search_outcomes(used_searches, search_rows)))
    attempts = _attempt_rows(outcomes, _max_id(inputs.table(spark, data_dir, "task_attempts"), "attempt_id"))
    store(attempts, "discovery_run/task_attempts_batch", version)
    return result


# ---------------------------------------------------------------- detail ingestion


def payload_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed detail payloads as typed listing columns, one row per landing sequence number."""
    return ops.normalize_payloads(inputs.table(spark, data_dir, "detail_payloads"))


def install_admission(spark: SparkSession, data_dir: str, min_installs: int = 100_000) -> DataFrame:
    """Per app, from its latest primary fetch: stored, skipped for low installs, or failed."""
    return ops.admit_by_installs(inputs.table(spark, data_dir, "detail_payloads"), min_installs).drop("seq")


def listing_upsert(spark: SparkSession, data_dir: str, min_installs: int = 100_000) -> DataFrame:
    """Next stored listings: admitted new apps inserted whole, known apps refreshed in volatile fields only."""
    raw = inputs.table(spark, data_dir, "detail_payloads")
    admission = ops.admit_by_installs(raw, min_installs)
    return ops.upsert_listings(inputs.table(spark, data_dir, "store_listings"),
                               ops.listing_batch(raw, admission))


def country_stats_append(spark: SparkSession, data_dir: str, min_installs: int = 100_000) -> DataFrame:
    """Next per-country measures: admitted fetches appended where the (app, country, day) is new."""
    raw = inputs.table(spark, data_dir, "detail_payloads")
    stats = inputs.table(spark, data_dir, "country_stats")
    admission = ops.admit_by_installs(raw, min_installs)
    return ops.append_country_stats(stats, ops.country_batch(raw, admission), _max_id(stats, "id"))


def queue_status_update(spark: SparkSession, data_dir: str, min_installs: int = 100_000) -> DataFrame:
    """Next app queue: fetch outcomes written onto apps already queued."""
    raw = inputs.table(spark, data_dir, "detail_payloads")
    return ops.apply_status_updates(inputs.table(spark, data_dir, "crawl_queue"),
                                    ops.admit_by_installs(raw, min_installs))


def detail_ingest(spark: SparkSession, data_dir: str, min_installs: int = 100_000) -> DataFrame:
    """Whole detail job: admit, upsert listings, append country measures, update the queue.

    Failed and low-install fetches never reach the stored tables. The three
    next states are written under one version label; the returned rows are
    the stored next listings.
    """
    raw = inputs.table(spark, data_dir, "detail_payloads")
    version = new_version()
    admission = store(ops.admit_by_installs(raw, min_installs), "detail_ingest/admission", version)
    # Parse every payload once; listings and country measures both read the stored rows.
    parsed = store(ops.normalize_payloads(raw, whole=True), "detail_ingest/normalized", version)
    listings = store(ops.upsert_listings(inputs.table(spark, data_dir, "store_listings"),
                                         ops.listing_batch(raw, admission, parsed)),
                     "detail_ingest/store_listings", version)
    stats = inputs.table(spark, data_dir, "country_stats")
    store(ops.append_country_stats(stats, ops.country_batch(raw, admission, parsed),
                                   _max_id(stats, "id")),
          "detail_ingest/country_stats", version)
    store(ops.apply_status_updates(inputs.table(spark, data_dir, "crawl_queue"), admission),
          "detail_ingest/crawl_queue", version)
    return listings


# ---------------------------------------------------------------- crawl state reports

COLLECTION_TABLES = ["crawl_queue", "sightings", "store_listings", "country_stats", "task_attempts"]


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each collection table."""
    counts = [inputs.table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in COLLECTION_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per status in the app queue and in the latest crawl target outcomes."""
    queue = (inputs.table(spark, data_dir, "crawl_queue").groupBy("status").count()
             .select(F.lit("crawl_queue").alias("table_name"), "status", F.col("count").alias("n")))
    tasks = (ops.latest_task_outcomes(inputs.table(spark, data_dir, "task_attempts"))
             .groupBy("status").count()
             .select(F.lit("tasks").alias("table_name"), "status", F.col("count").alias("n")))
    return queue.unionByName(tasks)


def _dup_and_null(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Rows beyond the first per non-NULL key, and rows with a NULL key part, in one pass."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    both = df.agg(F.count_if(~any_null).alias("_rows"), F.count_if(any_null).alias("_nulls"),
                  F.countDistinct(*keys).alias("_distinct"))
    return both.select(F.lit(table).alias("table_name"), F.explode(F.array(
        F.struct(F.lit("duplicate_key").alias("check_name"), (F.col("_rows") - F.col("_distinct")).alias("violations")),
        F.struct(F.lit("null_key").alias("check_name"), F.col("_nulls").alias("violations")))).alias("_c")
    ).select("table_name", "_c.check_name", F.col("_c.violations").cast("bigint").alias("violations"))


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys, NULL keys and orphans across the collection tables."""
    listings = inputs.table(spark, data_dir, "store_listings")
    queue = inputs.table(spark, data_dir, "crawl_queue")
    stats = inputs.table(spark, data_dir, "country_stats")
    sightings = ops.with_signal_key(inputs.table(spark, data_dir, "sightings"))
    parts = [
        _dup_and_null(listings, "store_listings", ["app_id"]),
        _dup_and_null(queue, "crawl_queue", ["app_id"]),
        _dup_and_null(stats, "country_stats", ["app_id", "country", "scrape_date"]),
        _dup_and_null(sightings, "sightings", ["signal_key"]),
    ]
    orphan_sightings = (sightings.join(queue.select("app_id"), "app_id", "left_anti")
                        .agg(F.count(F.lit(1)).alias("violations"))
                        .select(F.lit("sightings").alias("table_name"), F.lit("orphan").alias("check_name"),
                                "violations"))
    orphan_stats = (stats.join(listings.select("app_id"), "app_id", "left_anti")
                    .agg(F.count(F.lit(1)).alias("violations"))
                    .select(F.lit("country_stats").alias("table_name"), F.lit("orphan").alias("check_name"),
                            "violations"))
    out = parts[0]
    for p in parts[1:] + [orphan_sightings, orphan_stats]:
        out = out.unionByName(p)
    return out
