"""Publisher concentration jobs over developer portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import band, folded, log10p1, pearson
from storelens.functions.publishers import is_major
from storelens.operators import distributions as dist
from storelens.operators import publishers as ops
from storelens.operators.components import connected_components
from storelens.operators.ingest import ordered_positions
from storelens.plans import inputs

GROUP = ["snapshot", "scope"]


def portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Developer portfolios of both catalogs and both scopes."""
    return inputs.ready_or(data_dir, "portfolios", lambda: ops.developer_portfolio(
        inputs.catalog(spark, data_dir), inputs.publisher_patterns(spark, data_dir)))


def developer_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per developer: stable name, app count, total installs and mean score."""
    return portfolios(spark, data_dir).select(
        "snapshot", "scope", "developer_id", "developer", "app_count", "total_installs", "avg_score")


def _groups(dev: DataFrame) -> DataFrame:
    return dev.select(*GROUP).distinct()


def developer_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini coefficient of developer install totals per catalog and scope."""
    dev = portfolios(spark, data_dir)
    g = ops.gini(ops.value_offsets(dev, "total_installs", GROUP), GROUP)
    return _groups(dev).join(g, GROUP, "left").select(
        *GROUP, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("gini", F.lit(0.0)).alias("gini"))


def lorenz_curve(spark: SparkSession, data_dir: str, points: int = 2000) -> DataFrame:
    """Lorenz curve of developer install totals, sampled per catalog and scope."""
    dev = portfolios(spark, data_dir)
    return ops.lorenz_points(ops.value_offsets(dev, "total_installs", GROUP), GROUP, points)


def top_percent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of installs held by the top one percent of developers per catalog and scope."""
    dev = portfolios(spark, data_dir)
    share = ops.top_share(ops.value_offsets(dev, "total_installs", GROUP), GROUP)
    return _groups(dev).join(share, GROUP, "left").select(
        *GROUP, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("m", F.lit(1)).cast("bigint").alias("m"),
        F.coalesce("pct_top", F.lit(0.0)).alias("pct_top"))


def portfolio_measures() -> list[tuple[str, object]]:
    """Portfolio-size conditions: exactly one app, ten or more, and above each threshold."""
    app_count = F.col("app_count")
    return [("eq1", app_count == 1), ("ge10", app_count >= 10)] + [
        (f"gt{t}", app_count > t) for t in (1, 2, 5, 10, 20, 50, 100)]


def portfolio_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of developers per portfolio-size threshold."""
    dev = portfolios(spark, data_dir)
    measures = portfolio_measures()
    agg = dev.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_developers"),
                                  *[F.count_if(cond).alias(name) for name, cond in measures])
    long = agg.unpivot([*GROUP, "n_developers"], [m for m, _ in measures], "measure", "_k")
    return long.select(*GROUP, "measure", "n_developers",
                       (100.0 * F.col("_k") / F.col("n_developers")).alias("pct"))


def top_developers(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Leading developers by total installs (all and independent) and by apps under one name."""
    dev = portfolios(spark, data_dir)
    by_installs = (dev.withColumn("list", F.concat(F.lit("installs_"), F.col("scope")))
                      .select("snapshot", "list", F.col("developer").alias("name"), "developer_id",
                              "app_count", "total_installs", "avg_score"))
    by_name = (inputs.catalog(spark, data_dir).where(F.col("developer").isNotNull())
               .groupBy("snapshot", F.col("developer").alias("name"))
               .agg(F.count(F.lit(1)).alias("app_count"), F.sum("min_installs").alias("total_installs"),
                    F.avg("score").alias("avg_score"))
               .select("snapshot", F.lit("apps_by_name").alias("list"), "name",
                       F.lit(None).cast("string").alias("developer_id"), "app_count",
                       "total_installs", "avg_score"))
    w_inst = Window.partitionBy("snapshot", "list").orderBy(
        F.col("total_installs").desc_nulls_last(), F.col("developer_id"))
    w_name = Window.partitionBy("snapshot", "list").orderBy(F.col("app_count").desc(), F.col("name"))
    top_inst = by_installs.withColumn("rank", F.row_number().over(w_inst).cast("int")).where(F.col("rank") <= k)
    top_name = by_name.withColumn("rank", F.row_number().over(w_name).cast("int")).where(F.col("rank") <= k)
    return top_inst.unionByName(top_name).select(
        "snapshot", "list", "rank", "name", "developer_id", "app_count", "total_installs", "avg_score")


def prolific_developers(spark: SparkSession, data_dir: str, min_apps: int = 50) -> DataFrame:
    """Developer names with very large archive portfolios: quality, reach and reviews."""
    a = inputs.archive(spark, data_dir).where(F.col("developer").isNotNull())
    per = a.groupBy("developer").agg(
        F.count(F.lit(1)).alias("app_count"), F.avg("score").alias("avg_score"),
        F.avg("min_installs").alias("mean_installs"), F.sum("reviews").alias("total_reviews"))
    per = per.where(F.col("app_count") >= min_apps)
    ranked = ordered_positions(per, [F.col("app_count").desc(), F.col("developer")], "rank")
    return ranked.select("developer", "app_count", "avg_score", "mean_installs", "total_reviews",
                         (F.col("avg_score") < 3.0).alias("below_3"), F.col("rank").cast("int").alias("rank"))


SIZE_CLASS_EDGES = [1, 2, 6, 21, None]
SIZE_CLASS_LABELS = ["1", "2-5", "6-20", "20+"]


def developer_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and log-install quartiles of apps by the size class of their developer's portfolio.

    Portfolio sizes are aggregated first (map-side combined, so a developer
    holding a large share of rows is no hot spot), then joined back.
    """
    a = inputs.archive(spark, data_dir).where(F.col("developer_id").isNotNull())
    sizes = a.groupBy("developer_id").agg(F.count(F.lit(1)).alias("_size"))
    rows = a.join(sizes, "developer_id").withColumn(
        "size_class", band("_size", SIZE_CLASS_EDGES, SIZE_CLASS_LABELS, "left"))
    measures = F.array(
        F.struct(F.lit("score").alias("measure"), F.when(F.col("score") > 0, F.col("score")).alias("x")),
        F.struct(F.lit("log_installs").alias("measure"), log10p1("min_installs").alias("x")))
    long = rows.select("size_class", F.inline(measures))
    return dist.quartiles(long, "x", ["size_class", "measure"])


def portfolio_quality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether developers with more apps score better or worse (Pearson r)."""
    dev = portfolios(spark, data_dir).where(
        (F.col("snapshot") == "archive") & (F.col("scope") == "all") & F.col("avg_score").isNotNull())
    return dev.agg(F.count(F.lit(1)).alias("n"), pearson("app_count", "avg_score").alias("r"))


def publisher_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated developers with installs split into giants, multi-app and solo publishers.

    Segments are few and can each hold most developers, so ranks within a
    segment come from a range-partitioned ordering, not one window task per
    segment.
    """
    patterns = inputs.publisher_patterns(spark, data_dir)
    dev = portfolios(spark, data_dir).where(
        (F.col("snapshot") == "snapshot") & (F.col("scope") == "all")
        & (F.col("avg_score") > 0) & (F.col("total_installs") > 0))
    seg = (F.when(is_major("developer", patterns, "word"), F.lit("giant"))
           .when(F.col("app_count") > 1, F.lit("multi_app")).otherwise(F.lit("solo")))
    dev = dev.withColumn("segment", seg)
    ranked = ordered_positions(dev, [F.col("total_installs").desc(), F.col("developer_id")], "seg_rank",
                               within=["segment"])
    return ranked.select("developer_id", "developer", "segment", "app_count", "total_installs",
                         "avg_score", F.col("seg_rank").cast("int").alias("seg_rank"))


def portfolio_size_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of log portfolio sizes of archive developers."""
    dev = portfolios(spark, data_dir).where((F.col("snapshot") == "archive") & (F.col("scope") == "all"))
    return dist.equal_width_histogram(dev, F.log10(F.col("app_count").cast("double")), bins)


def publisher_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Developer accounts with the group of accounts that shared contacts join into one publisher.

    Two accounts are linked if apps of theirs have the same email or the same website.
    """
    listings = inputs.table(spark, data_dir, "store_listings").where(folded("developer_id").isNotNull())
    accounts = listings.groupBy("developer_id").agg(
        F.count(F.lit(1)).alias("apps"), F.sum(F.coalesce("min_installs", F.lit(0))).alias("installs"))
    named = [F.struct(F.lit(c).alias("kind"), folded(c).alias("contact")) for c in ("developer_email", "developer_website")]
    contacts = listings.select("developer_id", F.inline(F.array(*named))).where("contact IS NOT NULL").distinct()
    # Each account of a contact is linked to the contact's first one, not to all others.
    first = contacts.groupBy("kind", "contact").agg(F.min("developer_id").alias("b"))
    links = contacts.join(first, ["kind", "contact"]).select(F.col("developer_id").alias("a"), "b")
    grouped = accounts.join(connected_components(links).withColumnRenamed("node", "developer_id"), "developer_id", "left").select(
        "developer_id", F.coalesce("component", "developer_id").alias("group_id"), "apps", "installs")
    totals = grouped.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_accounts"), F.sum("apps").alias("group_apps"), F.sum("installs").alias("group_installs"))
    return grouped.join(totals, "group_id").select("developer_id", "group_id", "group_accounts", "group_apps", "group_installs")
