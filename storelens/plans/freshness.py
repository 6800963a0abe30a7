"""Release cohorts and update freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import band, frac_true
from storelens.operators import distributions as dist
from storelens.plans import inputs


def release_cohorts(spark: SparkSession, data_dir: str, lo: int = 2009, hi: int = 2022) -> DataFrame:
    """Archive apps per release year: size, score, monetization fractions, installs and the peak year."""
    a = inputs.archive(spark, data_dir).where(F.col("released_year").between(lo, hi))
    per = a.groupBy("released_year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("avg_score"),
        frac_true("free").alias("pct_free"), frac_true("contains_ads").alias("pct_ads"),
        frac_true("offers_iap").alias("pct_iap"), F.median("min_installs").alias("median_installs"),
        F.avg("min_installs").alias("mean_installs"))
    peak = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("released_year"))) == 1
    return per.withColumn("is_peak", peak)


def days_before_newest(cat: DataFrame) -> DataFrame:
    """Whole days between each update and the newest update of the catalog.

    The newest update is one scalar, aggregated first and passed as a literal.
    """
    rows = cat.where(F.col("updated_at").isNotNull())
    newest = rows.agg(F.max(F.unix_micros("updated_at"))).first()[0]
    if newest is None:
        return rows.withColumn("days", F.lit(None).cast("bigint"))
    days = F.floor((F.lit(newest) - F.unix_micros("updated_at")) / F.lit(86_400_000_000)).cast("bigint")
    return rows.withColumn("days", days)


RECENCY_EDGES = [0, 30, 90, 180, 365, 730, 100000]
RECENCY_LABELS = ["<1 month", "1-3 months", "3-6 months", "6-12 months", "1-2 years", "2+ years"]


def update_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of snapshot apps per band of days before the newest update, with fresh and stale groups."""
    rows = days_before_newest(inputs.snapshot(spark, data_dir))
    counts = dist.banded_counts(rows, "days", RECENCY_EDGES, RECENCY_LABELS, "right")
    grp = (F.when(F.col("band_order") <= 2, F.lit("fresh"))
           .when(F.col("band_order") >= 5, F.lit("stale")))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("band", "band_order", "n",
                         F.coalesce(F.try_divide(100.0 * F.col("n"), total), F.lit(0.0)).alias("pct"),
                         grp.alias("grp"))


TIER_EDGES = [None, 90, 180, 365, 730, None]
TIER_LABELS = ["<=90", "91-180", "181-365", "366-730", ">730"]


def freshness_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, ratings, installs and discovery presence of snapshot apps per update-age tier."""
    rows = days_before_newest(inputs.snapshot(spark, data_dir))
    rows = rows.withColumn("tier", band("days", TIER_EDGES, TIER_LABELS, "right"))
    seen = inputs.table(spark, data_dir, "sightings").select("app_id").distinct() \
        .withColumn("_seen", F.lit(True))
    rows = rows.join(seen, "app_id", "left")
    per = rows.groupBy("tier").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("avg_score"),
        F.avg("ratings").alias("avg_ratings"), F.median("min_installs").alias("median_installs"),
        F.count_if(F.col("_seen").isNotNull()).alias("_disc"))
    grid = spark.range(1).select(F.inline(dist.label_grid(TIER_LABELS, "tier")))
    out = grid.join(per, "tier", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select("tier", "tier_order", n.alias("n"), "avg_score", "avg_ratings", "median_installs",
                      F.when(n > 0, 100.0 * F.col("_disc") / n).alias("pct_discovered"))


CADENCE_WINDOWS = (30, 90, 365)


def genre_update_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How actively each snapshot genre is maintained.

    Per genre (non-NULL), over apps with a known update time: n, the median
    days since the update (relative to the newest update of the catalog)
    and the percent of apps updated within 30, 90 and 365 days of it.
    """
    rows = days_before_newest(inputs.snapshot(spark, data_dir)).where(F.col("genre").isNotNull())
    within = [(100.0 * F.avg((F.col("days") <= d).cast("double"))).alias(f"pct_within_{d}")
              for d in CADENCE_WINDOWS]
    return rows.groupBy("genre").agg(F.count(F.lit(1)).alias("n"),
                                     F.median("days").alias("median_days"), *within)
