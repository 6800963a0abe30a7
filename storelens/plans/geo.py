"""Geography, discovery-signal and audience jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import utc_date
from storelens.operators import ingest
from storelens.plans import inputs

# Display names of the market countries; other codes are shown as the code itself.
COUNTRY_NAMES = {"us": "United States", "in": "India", "br": "Brazil", "id": "Indonesia",
                 "mx": "Mexico", "gb": "United Kingdom", "de": "Germany", "jp": "Japan",
                 "kr": "South Korea", "ph": "Philippines"}


def country_name(code: str | Column) -> Column:
    """Display name of a market country code; other codes are shown as they are."""
    c = F.col(code) if isinstance(code, str) else code
    mapping = F.create_map(*[x for k, v in COUNTRY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(mapping[c], c)


def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.signals(spark, data_dir)


def _search_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _signals(spark, data_dir).where((F.col("source") == "search") & F.col("keyword").isNotNull())


def score_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per market from the per-country measures, best first, with display names."""
    cs = inputs.table(spark, data_dir, "country_stats").where(F.col("score").isNotNull())
    per = cs.groupBy("country").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("avg_score"))
    w = Window.orderBy(F.col("avg_score").desc(), F.col("country"))
    return per.select("country", country_name("country").alias("name"), "n", "avg_score",
                      F.row_number().over(w).cast("int").alias("rank"))


def country_summary(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Rows, mean score and total installs per market, largest markets first."""
    cs = inputs.table(spark, data_dir, "country_stats")
    per = cs.groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("score").alias("avg_score"),
                                    F.sum("min_installs").alias("total_installs"))
    w = Window.orderBy(F.col("total_installs").desc_nulls_last(), F.col("country"))
    return per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def regional_demand(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Median installs per (genre, country) for the leading genres; gaps are 0.

    Every leading genre gets a row for each country present; the country
    codes are few, so their list is one value inside the plan.
    """
    cs = inputs.table(spark, data_dir, "country_stats").select("app_id", "country", "min_installs")
    genres = inputs.table(spark, data_dir, "store_listings").where(F.col("genre").isNotNull()) \
        .select("app_id", "genre")
    joined = cs.join(genres, "app_id", "inner")
    top = (joined.groupBy("genre").agg(F.countDistinct("app_id").alias("_apps"))
           .orderBy(F.col("_apps").desc(), F.col("genre")).limit(k).select("genre"))
    countries = joined.agg(F.collect_set("country")).scalar()
    grid = top.select("genre", F.explode(countries).alias("country"))
    medians = joined.join(F.broadcast(top), "genre", "left_semi").groupBy("genre", "country").agg(
        F.median("min_installs").alias("median_installs"))
    med = F.coalesce(F.col("median_installs").cast("double"), F.lit(0.0))
    return grid.join(medians, ["genre", "country"], "left").select("genre", "country", med.alias("median_installs"),
                       F.log10(med + 1.0).alias("heat"))


def chart_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart signals per store category."""
    return (_signals(spark, data_dir).where(F.col("source") == "chart_page")
            .groupBy("category").agg(F.count(F.lit(1)).alias("n")))


def keyword_competition(spark: SparkSession, data_dir: str, k: int = 25, quiet: int = 5) -> DataFrame:
    """Keywords with the most distinct apps in search results, their mean rank and the quietest of them."""
    per = _search_signals(spark, data_dir).groupBy("keyword").agg(
        F.countDistinct("app_id").alias("n_apps"), F.avg("chart_rank").alias("avg_rank"))
    top = per.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_apps").desc(), F.col("keyword"))).cast("int")).where(F.col("rank") <= k)
    q = F.row_number().over(Window.orderBy(F.col("n_apps").asc(), F.col("keyword"))) <= quiet
    return top.select("keyword", "n_apps", "avg_rank", "rank", q.alias("quiet"))


def keyword_discovery(spark: SparkSession, data_dir: str, min_rows: int = 5, k: int = 20) -> DataFrame:
    """Apps found per search keyword, weighting repeat sightings.

    Sightings are first counted per (keyword, app), so the join to the
    listings carries one row per pair however often a popular app is seen;
    the median and mean then weight each app by its sighting count.
    """
    listings = inputs.table(spark, data_dir, "store_listings").select("app_id", "min_installs", "score")
    pairs = _search_signals(spark, data_dir).groupBy("keyword", "app_id").agg(F.count(F.lit(1)).alias("_c"))
    joined = pairs.join(listings, "app_id", "inner")
    scored = F.col("score").isNotNull()
    per = joined.groupBy("keyword").agg(
        F.sum("_c").alias("n_rows"),
        F.percentile(F.col("min_installs"), 0.5, F.col("_c")).alias("median_installs"),
        F.try_divide(F.sum(F.when(scored, F.col("score") * F.col("_c"))),
                     F.sum(F.when(scored, F.col("_c")))).alias("avg_score"))
    per = per.where(F.col("n_rows") >= min_rows)
    w = Window.orderBy(F.col("median_installs").desc_nulls_last(), F.col("keyword"))
    return per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


SIGNAL_DIMENSIONS = {"keyword": 30, "source": None, "category": 20, "country": 20}


def signal_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent keywords, sources, categories and countries among discovery signals."""
    sig = _signals(spark, data_dir)
    long = sig.select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in SIGNAL_DIMENSIONS])))
    counts = long.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("dimension").orderBy(F.col("n").desc(), F.col("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    keep = F.lit(False)
    for d, k in SIGNAL_DIMENSIONS.items():
        keep = keep | ((F.col("dimension") == d) & (F.lit(True) if k is None else (F.col("rank") <= k)))
    return ranked.where(keep)


def country_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the per-country measures."""
    cs = inputs.table(spark, data_dir, "country_stats")
    return cs.agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("country").alias("n_countries"),
                  F.countDistinct("app_id").alias("n_apps"), F.mode("country", True).alias("top_country"))


def signal_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the discovery signals."""
    sig = _signals(spark, data_dir)
    # Counted per keyword first, so that no task holds every keyword.
    used = sig.where(F.col("keyword").isNotNull()).groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
    top = used.agg(F.min_by("keyword", F.struct(-F.col("n"), "keyword"))).scalar()
    return sig.agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("app_id").alias("n_apps"),
                   F.countDistinct("keyword").alias("n_keywords"),
                   F.countDistinct("country").alias("n_countries"),
                   F.countDistinct("source").alias("n_sources"),
                   F.coalesce(top, F.lit("N/A")).alias("top_keyword"))


def country_genre_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres over-represented in a country's signals relative to their global share.

    Signals are counted per (app, country) before the join to the listings,
    so an app seen very often adds one joined row per country, not one per
    sighting.
    """
    listings = inputs.table(spark, data_dir, "store_listings").where(F.col("genre").isNotNull()) \
        .select("app_id", "genre")
    per_app = _signals(spark, data_dir).groupBy("app_id", "country").agg(F.count(F.lit(1)).alias("_c"))
    joined = per_app.join(listings, "app_id", "inner")
    per = joined.groupBy("country", "genre").agg(F.sum("_c").alias("n"))
    country_rows = F.sum("n").over(Window.partitionBy("country"))
    genre_rows = F.sum("n").over(Window.partitionBy("genre"))
    all_rows = F.sum("n").over(Window.partitionBy())
    out = per.select("country", "genre", "n", (F.col("n") / country_rows).alias("country_share"),
                     (genre_rows / all_rows).alias("global_share"))
    return out.withColumn("lift", F.col("country_share") / F.col("global_share")) \
              .withColumn("over_index", F.col("lift") > 1)


def keyword_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search keywords ranked by the strength of the distinct apps they surface."""
    pairs = _search_signals(spark, data_dir).select("keyword", "app_id").distinct()
    listings = inputs.table(spark, data_dir, "store_listings").select("app_id", "min_installs", "score")
    per = pairs.join(listings, "app_id", "inner").groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n_apps"), F.median("min_installs").alias("median_installs"),
        F.avg("score").alias("avg_score"))
    quality = F.log10(F.col("median_installs") + 1.0) * F.col("avg_score")
    ranked = ingest.ordered_positions(per.withColumn("quality", quality),
                                      [F.col("quality").desc_nulls_last(), F.col("keyword")], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def content_rating_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup of content rating and genre: the rating level and the rating-genre level."""
    s = inputs.snapshot(spark, data_dir).where(F.col("content_rating").isNotNull())
    agg = s.rollup("content_rating", "genre").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("avg_score"),
        F.avg("min_installs").alias("mean_installs"),
        F.grouping("content_rating").alias("_gc"), F.grouping("genre").alias("_gg"))
    agg = agg.where((F.col("_gc") == 0) & ((F.col("_gg") == 1) | F.col("genre").isNotNull()))
    level = F.when(F.col("_gg") == 1, F.lit("rating")).otherwise(F.lit("rating_genre"))
    rating_rows = F.max(F.when(F.col("_gg") == 1, F.col("n"))).over(Window.partitionBy("content_rating"))
    return agg.select(level.alias("level"), "content_rating",
                      F.when(F.col("_gg") == 1, F.lit(None).cast("string")).otherwise(F.col("genre")).alias("genre"),
                      "n", "avg_score", "mean_installs", (100.0 * F.col("n") / rating_rows).alias("pct_of_rating"))


def discovery_trend(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Distinct signals per UTC discovery day and source, with a trailing calendar-day mean.

    rolling_mean is the sum over the ``days`` calendar days ending on the row's
    day divided by ``days`` (days without signals count as 0). The window runs
    over aggregated day rows, partitioned by source.
    """
    per_day = (_signals(spark, data_dir)
               .groupBy("source", utc_date("discovered_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("n")))
    day_number = F.unix_date("day")
    w = Window.partitionBy("source").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return per_day.select("source", "day", "n", (F.sum("n").over(w) / float(days)).alias("rolling_mean"))
