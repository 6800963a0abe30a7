"""Monetization jobs: models, free against paid, in-app prices and price brackets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import (
    INSTALL_BAND_LABELS, MODEL_LABELS, band, band_order, install_band, log10p1,
    monetization_model,
)
from storelens.operators import distributions as dist
from storelens.plans import inputs
from storelens.plans.ratings import largest_genres


def _model_grid(groups: DataFrame, by: str) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(m).alias("model")) for m in MODEL_LABELS])
    return groups.select(by, F.inline(arr))


def monetization_mix(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Row-percent mix of the five models within each of the ``k`` largest snapshot genres."""
    s = inputs.snapshot(spark, data_dir)
    top = largest_genres(s, k)
    rows = (s.join(F.broadcast(top), "genre", "left_semi")
             .withColumn("model", monetization_model("free", "contains_ads", "offers_iap"))
             .where(F.col("model").isNotNull()))
    counts = rows.groupBy("genre", "model").agg(F.count(F.lit(1)).alias("n"))
    grid = _model_grid(top, "genre")
    full = grid.join(counts, ["genre", "model"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy("genre"))
    return full.select("genre", "model", "n",
                       F.coalesce(F.try_divide(100.0 * F.col("n"), total), F.lit(0.0)).alias("pct"))


def free_vs_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free against paid archive apps: count, share, mean installs and mean score."""
    a = inputs.archive(spark, data_dir).where(F.col("free").isNotNull())
    seg = F.when(F.col("free"), F.lit("Free")).otherwise(F.lit("Paid"))
    per = a.groupBy(seg.alias("segment")).agg(F.count(F.lit(1)).alias("n"),
                                              F.avg("min_installs").alias("mean_installs"),
                                              F.avg("score").alias("mean_score"))
    return per.select("segment", "n", dist.share_within(per, "n").alias("share"),
                      "mean_installs", "mean_score")


def segment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of log installs by free and by ads, and of score (rated) by IAP."""
    a = inputs.archive(spark, data_dir)
    inst = log10p1("min_installs")
    score = F.when(F.col("score") > 0, F.col("score"))
    splits = F.array(
        F.struct(F.lit("free").alias("split"), F.col("free").alias("flag"), inst.alias("x")),
        F.struct(F.lit("ads").alias("split"), F.col("ad_supported").alias("flag"), inst.alias("x")),
        F.struct(F.lit("iap").alias("split"), F.col("offers_iap").alias("flag"), score.alias("x")))
    long = (a.select(F.inline(splits))
             .where(F.col("flag").isNotNull() & F.col("x").isNotNull())
             .withColumn("segment", F.when(F.col("flag"), F.lit("true")).otherwise(F.lit("false"))))
    return dist.quartiles(long, "x", ["split", "segment"])


def _archive_models(spark: SparkSession, data_dir: str) -> DataFrame:
    a = inputs.archive(spark, data_dir)
    return (a.withColumn("model", monetization_model("free", "ad_supported", "offers_iap"))
             .where(F.col("model").isNotNull()))


def monetization_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean installs and mean score per monetization model of the archive."""
    per = _archive_models(spark, data_dir).groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg("min_installs").alias("mean_installs"),
        F.avg("score").alias("mean_score"))
    w = Window.orderBy(F.col("mean_installs").desc_nulls_last(), F.col("model"))
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def monetization_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monetization model percentages within each install band of the archive."""
    rows = _archive_models(spark, data_dir).withColumn("band", install_band("min_installs")) \
        .where(F.col("band").isNotNull())
    counts = rows.groupBy("band", "model").agg(F.count(F.lit(1)).alias("n"))
    grid = _model_grid(counts.select("band").distinct(), "band")
    full = grid.join(counts, ["band", "model"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy("band"))
    return full.select("band", band_order("band", INSTALL_BAND_LABELS).alias("band_order"), "model",
                       "n", F.coalesce(F.try_divide(100.0 * F.col("n"), total), F.lit(0.0)).alias("pct"))


def iap_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-app purchase price levels: quartiles, whiskers and the share above 99.99."""
    a = inputs.archive(spark, data_dir).where(F.col("offers_iap") == F.lit(True))
    long = a.unpivot([], ["iap_min_price", "iap_max_price"], "measure", "v").where(F.col("v") > 0)
    box = dist.box_stats(long, "v", ["measure"])
    above = long.groupBy("measure").agg(
        (100.0 * F.avg((F.col("v") > 99.99).cast("double"))).alias("pct_above_9999"))
    return box.join(above, "measure").select("measure", "n", "q1", "median", "q3", "whisker_lo",
                                             "whisker_hi", "pct_above_9999")


PRICE_BRACKET_EDGES = [0, 1, 2, 5, 10, 20, 50, None]
PRICE_BRACKET_LABELS = ["0-1", "1-2", "2-5", "5-10", "10-20", "20-50", "50+"]


def price_sweet_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median installs and app count per price bracket of paid archive apps."""
    a = inputs.archive(spark, data_dir).where((F.col("free") == F.lit(False)) & (F.col("price") > 0))
    rows = a.withColumn("bracket", band("price", PRICE_BRACKET_EDGES, PRICE_BRACKET_LABELS, "right"))
    per = rows.where(F.col("bracket").isNotNull()).groupBy("bracket").agg(
        F.count(F.lit(1)).alias("n"), F.median("min_installs").alias("median_installs"))
    grid = spark.range(1).select(F.inline(dist.label_grid(PRICE_BRACKET_LABELS, "bracket")))
    return grid.join(per, "bracket", "left").select(
        "bracket", "bracket_order", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "median_installs")


def monetization_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monetization model of each snapshot app."""
    s = inputs.snapshot(spark, data_dir)
    return s.select("app_id", monetization_model("free", "contains_ads", "offers_iap").alias("model"))
