"""Correlation, trend, outlier and success-chance jobs over the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import log10p1, pearson
from storelens.operators.estimates import fine_band, with_chance
from storelens.plans import inputs


def log_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely review and rating counts track installs on log scales (Pearson r)."""
    a = inputs.archive(spark, data_dir)
    inst = log10p1("min_installs")
    parts = []
    for feature in ("reviews", "ratings"):
        x = log10p1(feature)
        both = x.isNotNull() & inst.isNotNull()
        parts.append(F.struct(F.lit(feature).alias("feature"), F.count_if(both).alias("n"),
                              pearson(x, inst).alias("r")))
    return a.agg(F.array(*parts).alias("_p")).select(F.inline("_p")).select(
        "feature", F.col("n").cast("bigint").alias("n"), "r")


CORRELATION_FEATURES = ["ratings", "reviews", "score", "price", "iap_min_price", "iap_max_price",
                        "n_screenshots", "released_year"]
FLAG_FEATURES = ["free", "offers_iap", "ad_supported", "contains_ads"]


def install_correlation_ranking(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Features most correlated with installs, all pairs in one aggregation pass."""
    a = inputs.archive(spark, data_dir)
    feats = {f: F.col(f) for f in CORRELATION_FEATURES}
    feats.update({f: F.col(f).cast("int") for f in FLAG_FEATURES})
    rs = a.agg(F.array(*[F.struct(F.lit(name).alias("feature"), pearson(x, "min_installs").alias("r"))
                         for name, x in feats.items()]).alias("_r"))
    long = rs.select(F.inline("_r")).where(F.col("r").isNotNull())
    w = Window.orderBy(F.abs(F.col("r")).desc(), F.col("feature"))
    return long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def screenshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean installs per screenshot count, with a least-squares line over those group means."""
    a = inputs.archive(spark, data_dir).where(
        F.col("n_screenshots").isNotNull() & F.col("min_installs").isNotNull())
    per = a.groupBy("n_screenshots").agg(F.count(F.lit(1)).alias("n"),
                                         F.avg("min_installs").alias("mean_installs"))
    w = Window.partitionBy()
    x, y = F.col("n_screenshots").cast("double"), F.col("mean_installs")
    sx, sy = F.stddev_samp(x).over(w), F.stddev_samp(y).over(w)
    groups = F.count(F.lit(1)).over(w)
    defined = (groups >= 2) & (sx > 0) & (sy > 0)
    slope = F.covar_samp(x, y).over(w) / F.var_samp(x).over(w)
    intercept = F.avg(y).over(w) - slope * F.avg(x).over(w)
    r = F.covar_samp(x, y).over(w) / (sx * sy)
    return per.select("n_screenshots", "n", "mean_installs",
                      F.when(defined, slope).alias("slope"), F.when(defined, intercept).alias("intercept"),
                      F.when(defined, r).alias("r"))


def installs_by_age(spark: SparkSession, data_dir: str, as_of_year: int = 2024) -> DataFrame:
    """Mean installs and app count per app age in years."""
    a = inputs.archive(spark, data_dir).where(F.col("released_year").isNotNull())
    return a.groupBy((F.lit(as_of_year) - F.col("released_year")).cast("int").alias("age")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("min_installs").alias("mean_installs"))


def viral_but_poor(spark: SparkSession, data_dir: str, installs: int = 1_000_000,
                   max_score: float = 3.5) -> DataFrame:
    """Heavily installed archive apps with poor ratings."""
    a = inputs.archive(spark, data_dir)
    return a.where((F.col("min_installs") >= installs) & (F.col("score") > 0)
                   & (F.col("score") < max_score)).select(
        "app_id", "title", "developer", "genre", "min_installs", "score", "ratings")


def inflated_ratings(spark: SparkSession, data_dir: str, min_score: float = 4.9,
                     max_ratings: int = 50) -> DataFrame:
    """Archive apps with near-perfect scores resting on very few ratings."""
    a = inputs.archive(spark, data_dir)
    return a.where((F.col("score") >= min_score) & (F.col("ratings") <= max_ratings)).select(
        "app_id", "title", "developer", "genre", "score", "ratings", "min_installs")


def overpriced_apps(spark: SparkSession, data_dir: str, price_limit: float = 20,
                    installs: int = 1000) -> DataFrame:
    """Expensive paid archive apps with weak demand."""
    a = inputs.archive(spark, data_dir)
    return a.where((F.col("free") == F.lit(False)) & (F.col("price") > price_limit)
                   & (F.col("min_installs") < installs)).select(
        "app_id", "title", "developer", "genre", "price", "min_installs", "score")


def success_profile(spark: SparkSession, data_dir: str, installs: int = 10_000_000,
                    as_of_year: int = 2024) -> DataFrame:
    """Profile of the most installed archive apps: free share and median score, reviews, age, screenshots."""
    a = inputs.archive(spark, data_dir).where(F.col("min_installs") >= installs)
    return a.agg(
        F.count(F.lit(1)).alias("n"),
        (100.0 * F.avg(F.col("free").cast("double"))).alias("pct_free"),
        F.median(F.when(F.col("score") > 0, F.col("score"))).alias("median_score"),
        F.median("reviews").alias("median_reviews"),
        F.median(F.lit(as_of_year) - F.col("released_year")).alias("median_age"),
        F.median("n_screenshots").alias("median_screenshots"))


def success_model(spark: SparkSession, data_dir: str, installs: int = 1_000_000) -> DataFrame:
    """Each archive app's chance of ``installs`` or more, from what its developer decides.

    The chance is the share of comparable apps of other developers that got there.
    """
    bands = {"price": fine_band("price"), "n_screenshots": fine_band("n_screenshots")}
    features = ["genre", "price", "free", "contains_ads", "offers_iap", "n_screenshots", "released_year"]
    known = inputs.archive(spark, data_dir).where("min_installs IS NOT NULL")
    # Of several rows of an app, the one with the most installs.
    apps = known.groupBy("app_id").agg(F.max(F.struct(
        "min_installs", "developer_id", *(bands.get(c, F.col(c)).alias(c) for c in features))).alias("app")).select("app_id", "app.*")
    rows = apps.withColumn("reached", F.col("min_installs") >= installs)
    # An app without a developer is its own.
    developer = F.struct(F.col("developer_id"), F.when(F.col("developer_id").isNull(), F.col("app_id")))
    return with_chance(rows, "reached", developer, features).select("app_id", "reached", "chance")
