"""Market-structure jobs over both catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.publishers import is_major
from storelens.operators import market as ops
from storelens.plans import inputs
from storelens.session import store

GENRE_STATS_COLUMNS = ["snapshot", "scope", "genre", "app_count", "median_installs",
                       "total_installs", "avg_score", "pct_free", "pct_ads", "pct_iap",
                       "avg_paid_price", "cr3_share"]


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-genre statistics with top-3 concentration, all and independent, both catalogs."""
    patterns = inputs.publisher_patterns(spark, data_dir)
    return ops.genre_stats(inputs.catalog(spark, data_dir), patterns).select(*GENRE_STATS_COLUMNS)


def snapshot_independent_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre statistics of independent snapshot publishers."""
    patterns = inputs.publisher_patterns(spark, data_dir)
    stats = ops.genre_stats(inputs.snapshot(spark, data_dir), patterns)
    return stats.where((F.col("snapshot") == "snapshot") & (F.col("scope") == "independent"))


def opportunity_score(spark: SparkSession, data_dir: str, min_apps: int = 20,
                      k: int = 10) -> DataFrame:
    """Flagship: rank independent snapshot genres as openings for a new developer.

    Conform the snapshot, flag major publishers, aggregate per genre, score
    and keep the top ``k``; the ranked genres are written as a stored table.
    """
    ranked = ops.opportunity_score(snapshot_independent_genres(spark, data_dir), min_apps, k)
    result = ranked.select(
        "genre", "rank", "app_count", "median_installs", "cr3_share", "avg_score",
        "low_competition", "demand", "low_monopoly", "quality_bar", "opportunity_score")
    return store(result, "opportunity_score")


def headline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of each catalog: size, developers, genres, monetization, score, installs, years."""
    return ops.headline_stats(inputs.catalog(spark, data_dir))


def major_share_by_genre(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Percent of apps and installs held by major publishers per genre; the highest install shares."""
    patterns = inputs.publisher_patterns(spark, data_dir)
    return ops.major_share_by_genre(inputs.catalog(spark, data_dir), patterns, k)


def major_share_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall app and install share of major publishers per catalog."""
    patterns = inputs.publisher_patterns(spark, data_dir)
    return ops.major_share_total(inputs.catalog(spark, data_dir), patterns)


def opportunity_matrix(spark: SparkSession, data_dir: str, min_apps: int = 3000,
                       top: int | None = None) -> DataFrame:
    """Large independent archive genres: size, median installs and CR3 percent."""
    patterns = inputs.publisher_patterns(spark, data_dir)
    stats = ops.genre_stats(inputs.archive(spark, data_dir), patterns)
    rows = (stats.where((F.col("scope") == "independent") & (F.col("app_count") >= min_apps))
                 .select("genre", "app_count", "median_installs",
                         F.bround(F.col("cr3_share") * 100.0, 1).alias("cr3_pct")))
    if top is not None:
        rows = ops.top_rows(rows, top, F.col("app_count").desc(), F.col("genre")).drop("rank")
    return rows


def category_supply_demand(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Leading genres by number of apps and by total installs in each catalog."""
    return ops.category_supply_demand(inputs.catalog(spark, data_dir), k)


def category_share_shift(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Genres that gained or lost share of independent apps between the two catalogs."""
    patterns = inputs.publisher_patterns(spark, data_dir)
    return ops.category_share_shift(inputs.catalog(spark, data_dir), patterns, k)


def business_model_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monetization mix and mean score of the archive against the snapshot."""
    return ops.business_model_shift(inputs.catalog(spark, data_dir))


def category_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean installs per app against number of apps for each archive genre."""
    return ops.category_efficiency(inputs.archive(spark, data_dir))


def category_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply-demand quadrant of each archive genre, with Opportunity genres ranked by demand."""
    eff = ops.category_efficiency(inputs.archive(spark, data_dir))
    return ops.category_quadrants(eff).select(
        "genre", "app_count", "mean_installs", "quadrant", "opportunity_rank")


def category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive genre overview: size, installs in display units, score, free and in-app purchase shares."""
    return ops.category_overview(inputs.archive(spark, data_dir))


def top_apps(spark: SparkSession, data_dir: str, k: int = 25, k_major: int = 15,
             major_installs: int = 50_000_000) -> DataFrame:
    """Most-installed stored apps, and the most-installed major-publisher apps."""
    patterns = inputs.publisher_patterns(spark, data_dir)
    cols = ["app_id", "title", "genre", "developer", "min_installs", "ratings", "score"]
    order = [F.col("min_installs").desc_nulls_last(), F.col("ratings").desc_nulls_last(),
             F.col("app_id")]
    stored = inputs.table(spark, data_dir, "store_listings").select(*cols)
    majors = (inputs.snapshot(spark, data_dir)
              .where(is_major("developer", patterns, "substring")
                     & (F.col("min_installs") >= major_installs)).select(*cols))
    all_list = ops.top_rows(stored, k, *order).withColumn("list", F.lit("all"))
    major_list = ops.top_rows(majors, k_major, *order).withColumn("list", F.lit("major"))
    return all_list.unionByName(major_list).select("list", "rank", *cols)


def catalog_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row dashboard figures of the stored listings, in a single aggregation."""
    s = inputs.table(spark, data_dir, "store_listings")
    n_free = F.count_if(F.col("free"))
    biggest = F.when(F.col("min_installs").isNotNull(),
                     F.struct((-F.col("min_installs")).alias("i"), F.col("app_id").alias("a")))
    return s.agg(
        F.count(F.lit(1)).alias("n_apps"),
        F.countDistinct("genre").alias("n_genres"),
        F.countDistinct("developer").alias("n_developers"),
        F.avg("score").alias("avg_score"),
        n_free.alias("n_free"),
        F.try_divide(n_free * 100.0, F.count("free")).alias("pct_free"),
        F.count_if(F.col("ad_supported")).alias("n_ad_supported"),
        F.count_if(F.col("in_app_purchases")).alias("n_iap"),
        F.mode("genre", True).alias("top_genre"),
        F.min_by(F.substring("title", 1, 40), biggest).alias("top_title"),
    )
