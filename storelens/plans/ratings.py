"""Rating, install and price distribution jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import (
    INSTALL_BAND_EDGES, INSTALL_BAND_LABELS, band_order, install_band,
)
from storelens.operators import distributions as dist
from storelens.operators import market
from storelens.plans import inputs
from storelens.sources.schemas import ARCHIVE_LISTINGS


def content_rating_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and percent of stored apps per content rating."""
    s = inputs.table(spark, data_dir, "store_listings").where(F.col("content_rating").isNotNull())
    per = s.groupBy("content_rating").agg(F.count(F.lit(1)).alias("n"))
    return per.withColumn("pct", F.bround(dist.share_within(per, "n"), 1))


def install_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percent per install floor, the commonest floor, and the share at >= 1M."""
    a = inputs.archive(spark, data_dir).where(F.col("min_installs").isNotNull())
    per = a.groupBy("min_installs").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    total = F.sum("n").over(w)
    top = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("min_installs")))
    big = F.sum(F.when(F.col("min_installs") >= 1_000_000, F.col("n")).otherwise(0)).over(w)
    return per.select("min_installs", "n", (100.0 * F.col("n") / total).alias("pct"),
                      (top == 1).alias("is_commonest"), (100.0 * big / total).alias("pct_1m_plus"))


ADMISSION_LABELS = [">=100K", "<100K", "missing"]


def install_bands(spark: SparkSession, data_dir: str, admission_at: int = 100_000) -> DataFrame:
    """Stored apps per install band (seven bands, empty kept) and the admission split."""
    s = inputs.table(spark, data_dir, "store_listings")
    seven = (dist.banded_counts(s, "min_installs", INSTALL_BAND_EDGES, INSTALL_BAND_LABELS, "left")
             .select(F.lit("seven").alias("scheme"), "band", "band_order", "n"))
    inst = F.col("min_installs")
    adm = F.when(inst.isNull(), F.lit("missing")).when(inst >= admission_at, F.lit(">=100K")) \
        .otherwise(F.lit("<100K"))
    counts = s.groupBy(adm.alias("band")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1).select(F.inline(dist.label_grid(ADMISSION_LABELS, "band")))
    admission = (grid.join(counts, "band", "left")
                 .select(F.lit("admission").alias("scheme"), "band", "band_order",
                         F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
    return seven.unionByName(admission)


def review_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-count percentiles of archive apps on a log scale, plus raw upper percentiles."""
    a = inputs.archive(spark, data_dir).where(F.col("reviews") > 0)
    lg = F.log10(F.col("reviews").cast("double"))
    agg = a.agg(F.count(F.lit(1)).alias("n"),
                F.percentile(lg, [0.5, 0.75, 0.9, 0.99]).alias("_l"),
                F.percentile(F.col("reviews").cast("double"), [0.75, 0.99]).alias("_r"))
    return agg.select("n", *[F.pow(F.lit(10.0), F.col("_l")[i]).alias(nm)
                             for i, nm in enumerate(["p50", "p75", "p90", "p99"])],
                      F.col("_r")[0].alias("raw_p75"), F.col("_r")[1].alias("raw_p99"))


def _paid_sane(cat: DataFrame) -> DataFrame:
    return cat.where((F.col("free") == F.lit(False)) & (F.col("price") > 0) & (F.col("price") < 100))


def paid_price_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram of sane paid prices per catalog, with the median price."""
    paid = _paid_sane(inputs.catalog(spark, data_dir))
    hist = dist.equal_width_histogram(paid, "price", bins, by=["snapshot"])
    med = paid.groupBy("snapshot").agg(F.median("price").alias("median_price"))
    return hist.join(med, "snapshot").select("snapshot", "bin", "bin_lo", "bin_hi", "n",
                                             "median_price")


def paid_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, median and mean of sane paid prices per catalog."""
    paid = _paid_sane(inputs.catalog(spark, data_dir))
    return paid.groupBy("snapshot").agg(F.count(F.lit(1)).alias("n"),
                                        F.median("price").alias("median_price"),
                                        F.avg("price").alias("mean_price"))


def largest_genres(cat: DataFrame, k: int) -> DataFrame:
    """The ``k`` genres with most rows (ties by genre); at most ``k`` rows."""
    per = cat.where(F.col("genre").isNotNull()).groupBy("genre").agg(F.count(F.lit(1)).alias("_rows"))
    return per.orderBy(F.col("_rows").desc(), F.col("genre")).limit(k).select("genre")


def score_density(spark: SparkSession, data_dir: str, k: int = 8, points: int = 200) -> DataFrame:
    """Gaussian density curves of score for the largest snapshot genres."""
    s = inputs.snapshot(spark, data_dir)
    top = largest_genres(s, k)
    rows = s.join(F.broadcast(top), "genre", "left_semi")
    return dist.gaussian_density(rows, "score", "genre", points)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of rated scores per archive genre."""
    a = inputs.archive(spark, data_dir).where(F.col("genre").isNotNull() & (F.col("score") > 0))
    return dist.box_stats(a, "score", ["genre"])


def star_mix_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of star votes per star level within each install band of the archive."""
    a = inputs.archive(spark, data_dir).withColumn("band", install_band("min_installs"))
    a = a.where(F.col("band").isNotNull())
    has = F.col("histogram").isNotNull()
    sums = [F.sum(F.when(has, F.coalesce(F.col("histogram")[i], F.lit(0))).otherwise(0)).alias(f"_s{i}")
            for i in range(5)]
    per = a.groupBy("band").agg(*sums)
    total = sum((F.col(f"_s{i}") for i in range(5)), F.lit(0))
    stars = [F.when(total > 0, 100.0 * F.col(f"_s{i}") / total).alias(f"star{i + 1}") for i in range(5)]
    return per.select("band", band_order("band", INSTALL_BAND_LABELS).alias("band_order"), *stars)


def review_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate review quartiles per genre: memory per genre bounded by ``accuracy``."""
    a = inputs.archive(spark, data_dir).where(F.col("genre").isNotNull())
    return dist.approx_quantiles(a, "reviews", ["genre"], [0.25, 0.5, 0.75, 0.9],
                                 ["q25", "q50", "q75", "q90"], accuracy)


def developer_count_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of developers and apps per genre."""
    a = inputs.archive(spark, data_dir).where(F.col("genre").isNotNull())
    return a.groupBy("genre").agg(F.count(F.lit(1)).alias("n_rows"),
                                  F.approx_count_distinct("developer_id", rsd).alias("n_developers"),
                                  F.approx_count_distinct("app_id", rsd).alias("n_apps"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated archive apps per 0.1 score bin (halves rounded up)."""
    a = inputs.archive(spark, data_dir).where(F.col("score") > 0)
    return a.groupBy((F.round(F.col("score") * 10, 0) / 10).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))


def rating_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive (rated, half-up tenths >= 10) against snapshot (zeros kept, half-even tenths)."""
    a = (inputs.archive(spark, data_dir).where(F.col("score") > 0)
         .select(F.round(F.col("score") * 10, 0).cast("int").alias("bin")).where(F.col("bin") >= 10))
    s = (inputs.snapshot(spark, data_dir).where(F.col("score").isNotNull())
         .select(F.bround(F.col("score") * 10, 0).cast("int").alias("bin")))
    pa = a.groupBy("bin").count()
    pa = pa.select("bin", dist.share_within(pa, "count").alias("share_archive"))
    ps = s.groupBy("bin").count()
    ps = ps.select("bin", dist.share_within(ps, "count").alias("share_snapshot"))
    return pa.join(ps, "bin", "full_outer").select(
        "bin", F.coalesce("share_archive", F.lit(0.0)).alias("share_archive"),
        F.coalesce("share_snapshot", F.lit(0.0)).alias("share_snapshot"))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and shares of high and low scores among rated archive apps."""
    a = inputs.archive(spark, data_dir).where(F.col("score") > 0)
    return a.agg(F.count(F.lit(1)).alias("n_rated"), F.avg("score").alias("mean_score"),
                 F.median("score").alias("median_score"),
                 (100.0 * F.avg((F.col("score") >= 4.0).cast("double"))).alias("pct_4_plus"),
                 (100.0 * F.avg((F.col("score") < 3.0).cast("double"))).alias("pct_below_3"))


RATING_BAND_EDGES = [0, 1, 2, 3, 3.5, 4, 4.5, 5]
RATING_BAND_LABELS = ["0-1", "1-2", "2-3", "3-3.5", "3.5-4", "4-4.5", "4.5-5"]


def rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored apps per right-closed score band; unrated apps fall out."""
    s = inputs.table(spark, data_dir, "store_listings")
    return dist.banded_counts(s, "score", RATING_BAND_EDGES, RATING_BAND_LABELS, "right").select(
        "band", "band_order", "n")


def best_worst_categories(spark: SparkSession, data_dir: str, min_apps: int = 15,
                          k: int = 8) -> DataFrame:
    """Best and worst rated snapshot genres, flagged against their joint median."""
    patterns = inputs.publisher_patterns(spark, data_dir)
    stats = market.genre_stats(inputs.snapshot(spark, data_dir), patterns)
    rows = stats.where((F.col("scope") == "all") & (F.col("app_count") >= min_apps)) \
        .select("genre", "app_count", "avg_score")
    best = rows.withColumn("_r", F.row_number().over(
        Window.orderBy(F.col("avg_score").desc_nulls_last(), F.col("genre"))))
    worst = rows.withColumn("_r", F.row_number().over(
        Window.orderBy(F.col("avg_score").asc_nulls_last(), F.col("genre"))))
    listed = (best.where(F.col("_r") <= k).withColumn("list", F.lit("best"))
              .unionByName(worst.where(F.col("_r") <= k).withColumn("list", F.lit("worst"))))
    m = F.percentile(F.col("avg_score"), 0.5).over(Window.partitionBy())
    return listed.select("list", "genre", "app_count", "avg_score",
                         (F.col("avg_score") > m).alias("above_median"))


def category_avg_rating(spark: SparkSession, data_dir: str, min_apps: int = 100) -> DataFrame:
    """Mean rated score per large archive genre, with the unweighted mean of those means."""
    a = inputs.archive(spark, data_dir).where(F.col("genre").isNotNull() & (F.col("score") > 0))
    per = a.groupBy("genre").agg(F.count(F.lit(1)).alias("n_rated"), F.avg("score").alias("avg_score"))
    per = per.where(F.col("n_rated") >= min_apps)
    return per.withColumn("overall", F.avg("avg_score").over(Window.partitionBy()))


def log_review_histogram(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    """Equal-width histogram of log review counts of reviewed archive apps."""
    a = inputs.archive(spark, data_dir).where(F.col("reviews") > 0)
    return dist.equal_width_histogram(a, F.log10(F.col("reviews").cast("double")), bins)


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of rated archive scores."""
    a = inputs.archive(spark, data_dir).where(F.col("score") > 0)
    return dist.equal_width_histogram(a, "score", bins)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent NULL (or NaN for floating columns) per raw archive column, banded."""
    raw = inputs.table(spark, data_dir, "archive_listings")
    missing = []
    for f in ARCHIVE_LISTINGS.fields:
        c = F.col(f.name)
        miss = c.isNull() | F.isnan(c) if f.dataType.typeName() == "double" else c.isNull()
        missing.append(F.count_if(miss).alias(f.name))
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"), *missing)
    long = counts.unpivot(["_rows"], [f.name for f in ARCHIVE_LISTINGS.fields], "column_name", "_miss")
    pct = F.try_divide(100.0 * F.col("_miss"), F.col("_rows"))
    band_col = (F.when(F.col("pct_missing") == 0, F.lit("0")).when(F.col("pct_missing") < 10, F.lit("<10"))
                .when(F.col("pct_missing") < 50, F.lit("<50")).otherwise(F.lit(">=50")))
    return long.select("column_name", pct.alias("pct_missing")).withColumn("band", band_col)

