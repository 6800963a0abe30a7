"""Collection merges over landed data: discovery signals, queue, tasks and listings.

Every merge is a pure function of the current table state and a batch: it
returns the next state and never mutates its inputs. Order-dependent rules
(first write wins, latest outcome wins) use explicit time and sequence
columns, never row order, and are computed with ``min_by`` / ``max_by``
aggregations, which combine map-side; a key holding a large share of rows
does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import signal_key, task_key, utc_date
from storelens.session import cut_lineage
from storelens.sources.schemas import (
    COUNTRY_STATS_COLUMNS, CRAWL_QUEUE_COLUMNS, SIGHTINGS, STORE_LISTING_COLUMNS,
)

SIGNAL_COLUMNS = ["sighting_id", "app_id", "source", "country", "category", "keyword",
                  "collection", "chart_rank", "discovered_at"]
TASK_TARGET = ["source", "country", "category", "keyword", "collection"]

# Crawl plan: markets, chart categories and chart collections.
COUNTRIES = ["us", "in", "br", "id", "mx", "gb", "de", "jp", "kr", "ph"]
CHART_CATEGORIES = ["SOCIAL", "FINANCE", "TOOLS", "GAME", "ENTERTAINMENT", "SHOPPING", "EDUCATION",
                    "HEALTH_AND_FITNESS", "TRAVEL_AND_LOCAL", "FOOD_AND_DRINK", "PRODUCTIVITY",
                    "COMMUNICATION", "MAPS_AND_NAVIGATION", "MUSIC_AND_AUDIO", "PHOTOGRAPHY"]
CHART_COLLECTIONS = ["topselling_free", "topselling_paid", "topgrossing"]

# A package id: two or more dot-separated segments, each an ASCII letter then letters, digits, '_'.
VALID_PACKAGE = r"^[A-Za-z][A-Za-z0-9_]*(\.[A-Za-z][A-Za-z0-9_]*)+\z"
# A dotted run that directly follows a store details link or an escaped '=' (backslash u003d).
PAGE_LINK = r"(?:/store/apps/details\?id=|\\u003d)([A-Za-z0-9_]+(?:\.[A-Za-z0-9_]+)+)"

ERROR_LIMIT = 1000


def _first_by(order: Column, cols: list[str]) -> Column:
    return F.min_by(F.struct(*[F.col(c) for c in cols]), order)


def _last_by(order: Column, cols: list[str]) -> Column:
    return F.max_by(F.struct(*[F.col(c) for c in cols]), order)


# ---------------------------------------------------------------- signals


def with_signal_key(sightings: DataFrame) -> DataFrame:
    return sightings.withColumn("signal_key", signal_key())


def dedupe_signals(sightings: DataFrame) -> DataFrame:
    """One row per signal key; the earliest discovered_at, then smallest sighting_id, wins."""
    keyed = with_signal_key(sightings)
    order = F.struct("discovered_at", "sighting_id")
    won = keyed.groupBy("signal_key").agg(_first_by(order, SIGNAL_COLUMNS).alias("_w"))
    return won.select("signal_key", *[F.col(f"_w.{c}").alias(c) for c in SIGNAL_COLUMNS])


def new_signals(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Signals of ``batch`` whose key no existing sighting has; first write wins inside the batch."""
    fresh = dedupe_signals(batch)
    known = with_signal_key(existing).select("signal_key")
    return fresh.join(known, "signal_key", "left_anti")


def page_links(pages: DataFrame) -> DataFrame:
    """Landed pages with the distinct valid app ids they link to, in text order, in place of their HTML.

    ``app_ids`` is NULL where the page is missing.
    """
    linked = F.filter(F.regexp_extract_all("html", F.lit(PAGE_LINK), 1), lambda a: a.rlike(VALID_PACKAGE))
    return pages.select("fetch_id", "page_no", "country", "category", "collection", "fetched_at",
                        F.array_distinct(linked).alias("app_ids"))


def extract_chart_signals(pages: DataFrame, limit: int = 200) -> DataFrame:
    """Ranked app sightings per chart fetch from landed HTML (collection page 1, then page 2).

    Columns: fetch_id, app_id, country, category, collection, chart_rank, discovered_at.
    """
    fetch = Window.partitionBy("fetch_id")
    # A window and not a join, which Spark would move below the extraction, where pages still have their HTML.
    usable = (page_links(pages.where(F.col("page_no").isin(1, 2)))
              .withColumn("_page1", F.max((F.col("page_no") == 1) & F.col("app_ids").isNotNull()).over(fetch)).where("_page1"))
    found = usable.select("fetch_id", "page_no", "country", "category", "collection", "fetched_at",
                          F.posexplode("app_ids").alias("pos", "app_id"))
    order = F.struct("page_no", "pos")
    first = found.groupBy("fetch_id", "app_id").agg(
        _first_by(order, ["page_no", "pos", "country", "category", "collection", "fetched_at"]).alias("_f"))
    w = fetch.orderBy("_f.page_no", "_f.pos")
    ranked = first.withColumn("chart_rank", F.row_number().over(w).cast("int")).where(F.col("chart_rank") <= limit)
    return ranked.select("fetch_id", "app_id", F.col("_f.country").alias("country"),
                         F.col("_f.category").alias("category"), F.col("_f.collection").alias("collection"),
                         "chart_rank", F.col("_f.fetched_at").alias("discovered_at"))


def chart_fetch_outcomes(pages: DataFrame, rows: DataFrame, limit: int = 200) -> DataFrame:
    """One outcome per chart fetch: 'done' with its row count, or 'failed' when a needed page is NULL.

    Page 2 is needed only when page 1 gave fewer than ``limit`` apps.
    """
    per_fetch = pages.groupBy("fetch_id").agg(
        F.first("country").alias("country"), F.first("category").alias("category"),
        F.first("collection").alias("collection"), F.max("fetched_at").alias("completed_at"),
        F.count_if((F.col("page_no") == 1) & F.col("html").isNotNull()).alias("_p1"),
        F.count_if((F.col("page_no") == 2) & F.col("html").isNotNull()).alias("_p2"))
    counts = rows.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("app_count"))
    out = per_fetch.join(counts, "fetch_id", "left").withColumn(
        "app_count", F.coalesce(F.col("app_count"), F.lit(0)).cast("int"))
    failed = (F.col("_p1") == 0) | ((F.col("_p2") == 0) & (F.col("app_count") < limit))
    return out.select(
        F.lit("chart_page").alias("source"), "country", "category",
        F.lit(None).cast("string").alias("keyword"), "collection",
        F.when(failed, F.lit("failed")).otherwise(F.lit("done")).alias("status"),
        "app_count",
        F.when(failed, F.lit("page missing")).alias("last_error"),
        "completed_at", F.col("fetch_id").alias("fetch_ref"))


def extract_search_signals(searches: DataFrame, hits: int = 50) -> DataFrame:
    """Ranked sightings from landed search results; the rank is the position before filtering.

    Columns: search_id, app_id, country, keyword, chart_rank, discovered_at.
    """
    exploded = searches.select("search_id", "country", "keyword", "fetched_at",
                               F.posexplode(F.slice("hits", 1, hits)).alias("pos", "app_id"))
    return (exploded.where(F.col("app_id").isNotNull() & F.col("app_id").rlike(VALID_PACKAGE))
                    .select("search_id", "app_id", "country", "keyword",
                            (F.col("pos") + 1).cast("int").alias("chart_rank"),
                            F.col("fetched_at").alias("discovered_at")))


def search_outcomes(searches: DataFrame, rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("search_id").agg(F.count(F.lit(1)).alias("app_count"))
    return (searches.join(counts, "search_id", "left")
            .select(F.lit("search").alias("source"), "country",
                    F.lit(None).cast("string").alias("category"), "keyword",
                    F.lit(None).cast("string").alias("collection"), F.lit("done").alias("status"),
                    F.coalesce(F.col("app_count"), F.lit(0)).cast("int").alias("app_count"),
                    F.lit(None).cast("string").alias("last_error"),
                    F.col("fetched_at").alias("completed_at"), F.col("search_id").alias("fetch_ref")))


def as_sightings(rows: DataFrame, source: str | None, id_base: int = 0) -> DataFrame:
    """Shape extracted rows as sighting rows with fresh ids above ``id_base``.

    ``source`` tags every row; ``None`` keeps the rows' own source column.
    """
    cols = {c: F.col(c) if c in rows.columns else F.lit(None).cast(SIGHTINGS[c].dataType)
            for c in SIGNAL_COLUMNS}
    if source is not None:
        cols["source"] = F.lit(source)
    cols["sighting_id"] = (F.lit(id_base + 1) + F.monotonically_increasing_id()).cast("bigint")
    return rows.select(*[cols[c].cast(SIGHTINGS[c].dataType).alias(c) for c in SIGNAL_COLUMNS])


def latest_fetches(pages: DataFrame, searches: DataFrame, targets: DataFrame,
                   landed: Column | bool = True) -> tuple[DataFrame, DataFrame]:
    """Pages and searches of the latest fetch of each target, among those for which ``landed`` holds.

    ``landed`` is a condition on ``fetched_at``; a chart fetch counts whole, by its latest page.
    """
    landed = F.lit(landed) if isinstance(landed, bool) else landed
    blank = F.lit(None).cast("string")
    charts = (pages.groupBy("fetch_id").agg(
        F.first("country").alias("country"), F.first("category").alias("category"),
        F.first("collection").alias("collection"), F.max("fetched_at").alias("fetched_at"))
        .where(landed).withColumn("source", F.lit("chart_page")).withColumn("keyword", blank)
        .withColumn("task_key", task_key()))
    asked = searches.where(landed).select(
        "search_id", "country", "keyword", "fetched_at", F.lit("search").alias("source"),
        blank.alias("category"), blank.alias("collection")).withColumn("task_key", task_key())
    used = []
    for rows, fetched, key in ((pages, charts, "fetch_id"), (searches, asked, "search_id")):
        latest = (fetched.join(targets.select("task_key"), "task_key", "left_semi").groupBy("task_key")
                  .agg(F.max_by(key, F.struct("fetched_at", key)).alias(key)))
        # One fetch for each target of the crawl plan, whose size doesn't depend on what has landed.
        used.append(rows.join(F.broadcast(latest.select(key)), key, "left_semi"))
    return used[0], used[1]


# ---------------------------------------------------------------- queue and tasks


def merge_discovery_counts(queue: DataFrame, sightings: DataFrame) -> DataFrame:
    """Apply a batch of sightings to the queue: new apps pending, every sighting counted."""
    batch = sightings.groupBy("app_id").agg(F.count(F.lit(1)).alias("_n"),
                                            F.min("discovered_at").alias("_first"),
                                            F.max("discovered_at").alias("_last"))
    q = queue.withColumn("_queued", F.lit(True))
    j = q.join(batch, "app_id", "full_outer")
    known = F.col("_queued").isNotNull()
    seen = F.col("_n").isNotNull()
    return j.select(
        "app_id",
        F.when(known, F.col("status")).otherwise(F.lit("pending")).alias("status"),
        F.when(known, F.col("min_installs")).alias("min_installs"),
        F.when(known & seen, F.col("source_count") + F.col("_n")).when(known, F.col("source_count"))
         .otherwise(F.col("_n")).cast("int").alias("source_count"),
        F.when(known, F.col("first_discovered_at")).otherwise(F.col("_first")).alias("first_discovered_at"),
        F.when(known & seen, F.greatest("last_discovered_at", "_last"))
         .when(known, F.col("last_discovered_at")).otherwise(F.col("_last")).alias("last_discovered_at"),
        F.when(known, F.col("processed_at")).alias("processed_at"),
        F.when(known, F.col("last_error")).alias("last_error"))


def repair_queue(queue: DataFrame, sightings: DataFrame, listings: DataFrame, stats: DataFrame) -> DataFrame:
    """The queue in line with what has been seen and stored, and how each row was repaired.

    Apps with sightings alone are ``added``. Done apps without a stored listing are
    ``reopened``; pending ones that have a listing and country measures are
    ``closed``. All others keep their row and get ``none``.
    """
    lost = sightings.join(queue, "app_id", "left_anti")
    rows = merge_discovery_counts(queue, lost).join(queue.select("app_id", F.lit(True).alias("_queued")), "app_id", "left")
    stored = listings.select("app_id", F.coalesce("min_installs", F.lit(0)).alias("_installs"), F.col("scraped_at").alias("_stored_at"), F.lit(True).alias("_stored"))
    measured = stats.select("app_id", F.lit(True).alias("_measured")).distinct()
    rows = rows.join(stored, "app_id", "left").join(measured, "app_id", "left")
    reopened = (F.col("status") == "done") & F.col("_stored").isNull()
    closed = (F.col("status") == "pending") & F.col("_stored").isNotNull() & F.col("_measured").isNotNull()
    new = {"status": F.when(reopened, "pending").otherwise("done"), "min_installs": F.when(closed, F.col("_installs")),
           "processed_at": F.when(closed, F.col("_stored_at")), "last_error": F.lit(None)}
    repair = F.when(F.col("_queued").isNull(), "added").when(reopened, "reopened").when(closed, "closed").otherwise("none")
    return rows.select(*[F.when(reopened | closed, new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in CRAWL_QUEUE_COLUMNS],
                       repair.alias("repair"))


def latest_task_outcomes(attempts: DataFrame) -> DataFrame:
    """Latest outcome per crawl target (latest completed_at, then larger attempt id)."""
    keyed = attempts.withColumn("task_key", task_key())
    order = F.struct("completed_at", "attempt_id")
    cols = TASK_TARGET + ["status", "app_count", "last_error", "completed_at"]
    won = keyed.groupBy("task_key").agg(_last_by(order, cols).alias("_w"))
    return won.select("task_key", *[F.col(f"_w.{c}").alias(c) for c in TASK_TARGET],
                      F.col("_w.status").alias("status"), F.col("_w.app_count").alias("app_count"),
                      F.substring("_w.last_error", 1, ERROR_LIMIT).alias("last_error"),
                      F.col("_w.completed_at").alias("completed_at"))


def replace_task_outcomes(outcomes: DataFrame, recorded: DataFrame) -> DataFrame:
    """The outcome per target after a run: what the run recorded replaces what was known, whatever its time."""
    new = recorded.withColumn("task_key", task_key()).select(*outcomes.columns)
    return outcomes.join(new.select("task_key"), "task_key", "left_anti").unionByName(new)


def expand_keywords(terms: DataFrame, countries: list[str] = COUNTRIES) -> DataFrame:
    """Ordered per-country keyword list: global, local, then each core with each modifier.

    The seed lists are multiplied out with generators over the country list;
    the only join pairs each country's cores with its modifiers.
    """
    every = F.explode(F.array(*[F.lit(c) for c in countries]))
    kind, country = F.col("kind"), F.col("country")
    glob = (terms.where((kind == "global") & country.isNull())
                 .select(every.alias("country"), F.col("term").alias("keyword"),
                         F.lit(1).alias("_part"), F.col("position").alias("_p1"),
                         F.lit(0).alias("_p2"), F.col("term_id").alias("_t1"), F.lit(0).alias("_t2")))
    local = (terms.where((kind == "local") & country.isin(*countries))
                  .select("country", F.col("term").alias("keyword"), F.lit(2).alias("_part"),
                          F.col("position").alias("_p1"), F.lit(0).alias("_p2"),
                          F.col("term_id").alias("_t1"), F.lit(0).alias("_t2")))
    core_cols = [F.col("term").alias("core"), F.col("position").alias("_p1"), F.col("term_id").alias("_t1")]
    cores = (terms.where((kind == "core") & country.isNull()).select(every.alias("country"), *core_cols)
             .unionByName(terms.where((kind == "core") & country.isin(*countries))
                          .select("country", *core_cols)))
    own = (terms.where((kind == "modifier") & country.isNotNull())
                .select("country", F.col("term").alias("modifier"), F.col("position").alias("_p2"),
                        F.col("term_id").alias("_t2")))
    fallback = (terms.where((kind == "modifier") & country.isNull())
                     .select(every.alias("country"), F.col("term").alias("modifier"),
                             F.col("position").alias("_p2"), F.col("term_id").alias("_t2"))
                     .join(own.select("country").distinct(), "country", "left_anti"))
    mods = own.unionByName(fallback)
    combos = cores.join(mods, "country").select(
        "country", F.concat(F.col("core"), F.lit(" "), F.col("modifier")).alias("keyword"),
        F.lit(3).alias("_part"), "_p1", "_p2", "_t1", "_t2")
    allk = glob.unionByName(local).unionByName(combos)
    order = F.struct("_part", "_p1", "_p2", "_t1", "_t2")
    first = allk.groupBy("country", "keyword").agg(F.min(order).alias("_o"))
    w = Window.partitionBy("country").orderBy("_o")
    return first.select("country", "keyword", F.row_number().over(w).cast("int").alias("position"))


def coverage_grid(keywords: DataFrame, countries: list[str] = COUNTRIES,
                  categories: list[str] = CHART_CATEGORIES,
                  collections: list[str] = CHART_COLLECTIONS) -> DataFrame:
    """Expected crawl targets: chart grid plus each country's search keywords."""
    spark = keywords.sparkSession
    chart = (spark.range(1)
             .select(F.explode(F.array(*[F.lit(c) for c in countries])).alias("country"))
             .select("country", F.explode(F.array(*[F.lit(c) for c in categories])).alias("category"))
             .select("country", "category",
                     F.explode(F.array(*[F.lit(c) for c in collections])).alias("collection"))
             .select(F.lit("chart_page").alias("source"), "country", "category",
                     F.lit(None).cast("string").alias("keyword"), "collection"))
    search = keywords.where(F.col("country").isin(*countries)).select(
        F.lit("search").alias("source"), "country", F.lit(None).cast("string").alias("category"),
        "keyword", F.lit(None).cast("string").alias("collection"))
    return chart.unionByName(search).withColumn("task_key", task_key())


def coverage_gaps(grid: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Expected targets whose latest outcome is missing or not 'done'."""
    done = outcomes.where(F.col("status") == "done").select("task_key")
    return grid.join(done, "task_key", "left_anti").select("task_key", *TASK_TARGET)


def ordered_positions(df: DataFrame, order: list[Column], name: str = "position",
                      partitions: int | None = None, within: list[str] | None = None) -> DataFrame:
    """1-based position of every row in ``order`` (per ``within`` group), without a single-task window.

    Rows are range-partitioned on the order and written once to the
    session's checkpoint folder, so the per-partition counts and the
    positions read the same partitioning. Each row's position is its
    partition's offset plus its rank inside the partition. Only the
    per-partition counts (and the per-group starts) meet in one place.
    With ``within``, the groups lead the order and each group's first
    global position is subtracted.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full_order = [F.col(c).asc_nulls_first() for c in (within or [])] + list(order)
    ranged = cut_lineage(df.repartitionByRange(n, *full_order)).withColumn("_pid", F.spark_partition_id())
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_pc"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_pc").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid").orderBy(*full_order)
    out = (ranged.join(F.broadcast(offsets), "_pid")
                 .withColumn(name, (F.col("_off") + F.row_number().over(inside)).cast("bigint"))
                 .drop("_pid", "_off"))
    if within:
        starts = out.groupBy(*within).agg(F.min(name).alias("_start"))
        out = out.join(starts, within, "left").withColumn(
            name, (F.col(name) - F.col("_start") + 1).cast("bigint")).drop("_start")
    return out


def pending_apps(queue: DataFrame, limit: int = 0) -> DataFrame:
    """Queued apps still to fetch, in fetch order; ``limit`` 0 means all."""
    todo = queue.where(F.col("status").isin("pending", "failed")).select(
        "app_id", "status", "source_count", "first_discovered_at")
    order = [F.col("source_count").desc(), F.col("first_discovered_at").asc_nulls_last(), F.col("app_id")]
    if limit and limit > 0:
        top = todo.orderBy(*order).limit(limit)
        return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ordered_positions(todo, order)


# ---------------------------------------------------------------- detail payloads

# Payload keys and the JSON type each must have; json_field has the types.
PAYLOAD_FIELDS = [
    ("title", "title", "string"), ("installs", "installs", "string"),
    ("min_installs", "minInstalls", "integer"), ("max_installs", "maxInstalls", "integer"),
    ("score", "score", "number"), ("ratings", "ratings", "integer"), ("reviews", "reviews", "integer"),
    ("price", "price", "number"), ("free", "free", "boolean"), ("currency", "currency", "string"),
    ("developer", "developer", "string"), ("developer_id", "developerId", "string"),
    ("genre", "genre", "string"), ("genre_id", "genreId", "string"),
    ("content_rating", "contentRating", "string"), ("ad_supported", "adSupported", "boolean"),
    ("contains_ads", "containsAds", "boolean"), ("in_app_purchases", "inAppPurchases", "boolean"),
    ("updated", "updated", "integer"), ("version", "version", "string"),
    ("histogram", "histogram", "int_array"),
]
# Further columns of a listing that is stored for the first time.
LISTING_FIELDS = [
    ("description", "description", "string"), ("summary", "summary", "string"),
    ("original_price", "originalPrice", "number"), ("developer_email", "developerEmail", "string"),
    ("developer_website", "developerWebsite", "string"), ("categories", "categories", "category_list"),
    ("screenshots", "screenshots", "text_list"), ("size", "size", "string"),
    ("android_version", "androidVersion", "string"), ("recent_changes", "recentChanges", "string"),
    ("sale", "sale", "boolean"),
]

NORMALIZED_COLUMNS = ["seq", "app_id", "country", "fetched_at", "title", "installs", "min_installs",
                      "max_installs", "score", "ratings", "reviews", "price", "free", "currency",
                      "developer", "developer_id", "genre", "genre_id", "content_rating",
                      "ad_supported", "contains_ads", "in_app_purchases", "updated", "version",
                      "histogram"]

_INTEGER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,0\))$"
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\([0-9]+,[0-9]+\))$"


def json_field(doc: Column, key: str, kind: str) -> Column:
    """Typed value of ``key`` in a parsed JSON document; NULL when absent, null or of another type."""
    path = f"$.{key}"
    kind_of = F.schema_of_variant(F.variant_get(doc, path, "variant"))
    if kind == "string":
        return F.when(kind_of == "STRING", F.try_variant_get(doc, path, "string"))
    if kind == "integer":
        return F.when(kind_of.rlike(_INTEGER_TYPES), F.try_variant_get(doc, path, "bigint"))
    if kind == "number":
        return F.when(kind_of.rlike(_NUMBER_TYPES), F.try_variant_get(doc, path, "double"))
    if kind == "boolean":
        return F.when(kind_of == "BOOLEAN", F.try_variant_get(doc, path, "boolean"))
    if kind == "int_array":
        return F.when(kind_of.rlike(r"^ARRAY<(BIGINT|INT|SMALLINT|TINYINT|VOID)>$"),
                      F.try_variant_get(doc, path, "array<bigint>"))
    if kind == "text_list":
        return F.when(kind_of.rlike(r"^ARRAY<(STRING|VOID)>$"),
                      _spaced(F.to_json(F.try_variant_get(doc, path, "array<string>"))))
    if kind == "category_list":
        objects = F.try_variant_get(doc, path, "array<struct<name: string, id: string>>")
        return F.when(kind_of.rlike(r"^ARRAY<(OBJECT<.*>|VOID)>$"), _spaced(F.to_json(objects, {"ignoreNullFields": "false"})))
    raise ValueError(f"unknown JSON kind {kind!r}")


def _spaced(json: Column) -> Column:
    """JSON text with a space after each comma and colon that is not inside a string."""
    rest_is_whole = r"""(?=[^"\\]*+(?:"(?:[^"\\]++|\\.)*+"[^"\\]*+)*+$)"""
    return F.regexp_replace(json, "([,:])" + rest_is_whole, "$1 ")


def json_has(doc: Column, key: str) -> Column:
    """True when ``key`` is present in the document, even with an explicit null."""
    return F.variant_get(doc, f"$.{key}", "variant").isNotNull()


def _document(landed: DataFrame, column: str) -> Column:
    """Parsed JSON text. Of a repeated key the last value counts, which Spark has to be told."""
    landed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(column)


def normalize_payloads(raw: DataFrame, whole: bool = False) -> DataFrame:
    """Typed listing columns from landed JSON payloads; one row per distinct seq with a payload.

    Each value must have its field's JSON type, else it is NULL. An absent
    key and an explicit null are told apart: an absent ``maxInstalls``
    takes ``realInstalls``, an absent ``inAppPurchases`` takes ``offersIAP``,
    an absent ``containsAds`` is false. ``whole`` adds the columns that only
    new listings take from their payload; there an absent ``sale`` is false.
    """
    landed = raw.where(F.col("payload").isNotNull())
    parsed = landed.select("seq", "app_id", "country", "fetched_at", _document(raw, "payload").alias("_doc"))
    doc = F.col("_doc")
    typed = {name: json_field(doc, key, kind) for name, key, kind in PAYLOAD_FIELDS + (LISTING_FIELDS if whole else [])}
    typed["max_installs"] = F.when(json_has(doc, "maxInstalls"), typed["max_installs"]) \
        .otherwise(json_field(doc, "realInstalls", "integer"))
    typed["contains_ads"] = F.when(json_has(doc, "containsAds"), typed["contains_ads"]).otherwise(F.lit(False))
    typed["in_app_purchases"] = F.when(json_has(doc, "inAppPurchases"), typed["in_app_purchases"]) \
        .otherwise(json_field(doc, "offersIAP", "boolean"))
    if whole:
        typed["sale"] = F.when(json_has(doc, "sale"), typed["sale"]).otherwise(F.lit(False))
    names = NORMALIZED_COLUMNS[4:] + ([name for name, _, _ in LISTING_FIELDS] if whole else [])
    rows = parsed.select("seq", "app_id", "country", "fetched_at", *[typed[n].alias(n) for n in names])
    return rows.dropDuplicates(["seq"])


def admit_by_installs(raw: DataFrame, min_installs: int = 100_000) -> DataFrame:
    """Per app, from its latest primary ('us') fetch: 'done', 'skipped_low_installs' or 'failed'."""
    installs = F.coalesce(json_field(_document(raw, "payload"), "minInstalls", "integer"), F.lit(0))
    us = raw.where(F.col("country") == "us").select(
        "app_id", "seq", "fetched_at", F.col("payload").isNotNull().alias("ok"), installs.alias("installs"),
        F.substring("error", 1, ERROR_LIMIT).alias("error"))
    latest = us.groupBy("app_id").agg(
        _last_by(F.col("seq"), ["seq", "ok", "installs", "error", "fetched_at"]).alias("_r")).select("app_id", "_r.*")
    status = (F.when(~F.col("ok"), F.lit("failed")).when(F.col("installs") < min_installs, F.lit("skipped_low_installs"))
              .otherwise(F.lit("done")))
    return latest.select(
        "app_id", status.alias("status"), F.when(F.col("ok"), F.col("installs")).alias("min_installs"),
        F.when(~F.col("ok"), F.col("error")).alias("error"), F.col("fetched_at").alias("processed_at"), "seq")


def _histogram_text(c: Column) -> Column:
    return F.when(c.isNotNull(), F.concat(F.lit("["), F.array_join(c.cast("array<string>"), ", ", "null"), F.lit("]")))


def listing_batch(raw: DataFrame, admission: DataFrame, normalized: DataFrame | None = None) -> DataFrame:
    """Normalized rows of the primary fetch used for each admitted ('done') app.

    ``normalized`` may pass already parsed whole payloads to avoid a second parse.
    """
    norm = normalized if normalized is not None else normalize_payloads(raw, whole=True)
    done = admission.where(F.col("status") == "done").select("app_id", "seq")
    return norm.join(done, ["app_id", "seq"], "inner")


VOLATILE = ["title", "installs", "min_installs", "max_installs", "score", "ratings", "reviews"]


def upsert_listings(listings: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert new apps whole; for known apps refresh only volatile fields and scraped_at."""
    own = {"histogram": _histogram_text(F.col("histogram")), "scraped_at": F.col("fetched_at")}
    b = batch.select("app_id", *[own.get(c, F.col(c)).alias(f"_b_{c}") for c in STORE_LISTING_COLUMNS if c != "app_id"],
                     F.lit(True).alias("_in_batch"))
    s = listings.withColumn("_stored", F.lit(True))
    j = s.join(b, "app_id", "full_outer")
    stored, fresh = F.col("_stored").isNotNull(), F.col("_in_batch").isNotNull()
    out = []
    for c in STORE_LISTING_COLUMNS[1:]:
        given = F.col(f"_b_{c}")
        if c in VOLATILE or c == "scraped_at":
            val = F.when(fresh, given).otherwise(F.col(c))
        else:
            val = F.when(stored, F.col(c)).otherwise(given)
        out.append(val.cast(listings.schema[c].dataType).alias(c))
    return j.select("app_id", *out)


def country_batch(raw: DataFrame, admission: DataFrame, normalized: DataFrame | None = None) -> DataFrame:
    """Normalized rows of every country for admitted apps (failed fetches have no payload)."""
    norm = normalized if normalized is not None else normalize_payloads(raw)
    done = admission.where(F.col("status") == "done").select("app_id")
    return norm.join(done, "app_id", "left_semi")


def new_country_stats(stats: DataFrame, batch: DataFrame, id_base: int) -> DataFrame:
    """One row per new (app, country, day) of a batch, with an id above ``id_base``.

    The day's first write (smallest seq) wins.
    """
    day = batch.withColumn("scrape_date", utc_date("fetched_at"))
    measures = ["installs", "min_installs", "score", "ratings", "reviews", "price", "free", "fetched_at"]
    first = day.groupBy("app_id", "country", "scrape_date").agg(
        _first_by(F.col("seq"), measures).alias("_f"))
    keys = ["app_id", "country", "scrape_date"]
    new_rows = first.join(stats.select(*keys), keys, "left_anti").select(
        (F.lit(id_base + 1) + F.monotonically_increasing_id()).alias("id"), "app_id", "country",
        *[F.col(f"_f.{c}").alias(c) for c in measures[:-1]],
        "scrape_date", F.col("_f.fetched_at").alias("scraped_at"))
    return new_rows.select(*[F.col(c).cast(stats.schema[c].dataType).alias(c) for c in COUNTRY_STATS_COLUMNS])


def append_country_stats(stats: DataFrame, batch: DataFrame, id_base: int) -> DataFrame:
    """The measures after a batch: existing rows unchanged, and one more per new (app, country, day)."""
    return stats.select(*COUNTRY_STATS_COLUMNS).unionByName(new_country_stats(stats, batch, id_base))


def apply_status_updates(queue: DataFrame, admission: DataFrame) -> DataFrame:
    """Write fetch outcomes onto queued apps; outcomes of unqueued apps are ignored."""
    a = admission.select("app_id", F.col("status").alias("_status"),
                         F.col("min_installs").alias("_min"), F.col("processed_at").alias("_at"),
                         F.col("error").alias("_err"), F.lit(True).alias("_hit"))
    j = queue.join(a, "app_id", "left")
    hit = F.col("_hit").isNotNull()
    upd = {
        "status": F.col("_status"),
        "min_installs": F.when(F.col("_status") == "failed", F.lit(None)).otherwise(F.col("_min")),
        "processed_at": F.col("_at"),
        "last_error": F.when(F.col("_status") == "failed", F.col("_err")),
    }
    return j.select(*[(F.when(hit, upd[c]).otherwise(F.col(c)) if c in upd else F.col(c))
                      .cast(queue.schema[c].dataType).alias(c) for c in CRAWL_QUEUE_COLUMNS])
