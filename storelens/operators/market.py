"""Market-structure aggregations over the conformed catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import frac_true, pct_true, scaled_by_group
from storelens.functions.publishers import is_major
from storelens.operators.catalog import independent_word, with_scopes


def top_n_sum(df: DataFrame, by: Sequence[str], value: str, n: int = 3,
              name: str = "top_sum") -> DataFrame:
    """Sum of the ``n`` largest non-NULL ``value`` per group.

    The rank filter becomes a window group limit: each map partition keeps
    at most ``n`` rows per group before the shuffle, so the exchange carries
    ``n`` rows per group and partition, whatever the group size.
    """
    w = Window.partitionBy(*by).orderBy(F.col(value).desc())
    return (df.where(F.col(value).isNotNull())
              .withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") <= n)
              .groupBy(*by).agg(F.sum(value).alias(name)))


def top_n_share(df: DataFrame, by: Sequence[str], value: str, n: int = 3,
                name: str = "cr_share") -> DataFrame:
    """Concentration ratio per group: n largest values over the group total, 0 if no total."""
    totals = df.groupBy(*by).agg(F.sum(value).alias("_total"))
    top = top_n_sum(df, by, value, n, "_top")
    return (totals.join(top, list(by), "left")
                  .select(*by, F.coalesce(F.try_divide(F.col("_top").cast("double"), F.col("_total")),
                                          F.lit(0.0)).alias(name)))


def genre_stats(cat: DataFrame, patterns: Column) -> DataFrame:
    """Per (snapshot, scope, genre): size, installs centre and total, score, flags, CR3."""
    rows = with_scopes(cat.where(F.col("genre").isNotNull()), patterns)
    keys = ["snapshot", "scope", "genre"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("app_count"),
        F.median("min_installs").alias("median_installs"),
        F.sum("min_installs").alias("total_installs"),
        F.avg("score").alias("avg_score"),
        frac_true("free").alias("pct_free"),
        frac_true("contains_ads").alias("pct_ads"),
        frac_true("offers_iap").alias("pct_iap"),
        F.avg(F.when(F.col("free") == F.lit(False), F.col("price"))).alias("avg_paid_price"),
    )
    top = top_n_sum(rows, keys, "min_installs", 3, "_top3")
    return (stats.join(top, keys, "left")
                 .withColumn("cr3_share", F.coalesce(
                     F.try_divide(F.col("_top3").cast("double"), F.col("total_installs")), F.lit(0.0)))
                 .drop("_top3"))


def headline_stats(cat: DataFrame) -> DataFrame:
    """Headline figures per snapshot; distinct values are counted apart, so that medians see few groups."""
    stats = cat.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("n_apps"),
        frac_true("free").alias("pct_free"),
        frac_true("contains_ads").alias("pct_ads"),
        frac_true("offers_iap").alias("pct_iap"),
        F.avg("score").alias("avg_score"),
        F.median("score").alias("median_score"),
        F.median("min_installs").alias("median_installs"),
        F.sum("min_installs").alias("total_installs"),
        F.min("released_year").alias("min_year"),
        F.max("released_year").alias("max_year"),
    )
    for value, name in (("developer_id", "n_developers"), ("genre", "n_genres")):
        distinct = cat.groupBy("snapshot").agg(F.countDistinct(value).alias(name))
        stats = stats.join(distinct, "snapshot")
    return stats.select("snapshot", "n_apps", "n_developers", "n_genres", "pct_free", "pct_ads", "pct_iap",
                        "avg_score", "median_score", "median_installs", "total_installs", "min_year", "max_year")


def major_share_by_genre(cat: DataFrame, patterns: Column, k: int = 15) -> DataFrame:
    major = is_major("developer", patterns, "word")
    per = (cat.where(F.col("genre").isNotNull())
              .groupBy("snapshot", "genre").agg(
                  (F.avg(major.cast("double")) * 100.0).alias("pct_major_apps"),
                  F.sum(F.when(major, F.col("min_installs"))).alias("_major_inst"),
                  F.sum("min_installs").alias("_all_inst")))
    per = per.withColumn("pct_major_installs", F.coalesce(
        F.try_divide(F.col("_major_inst").cast("double") * 100.0, F.col("_all_inst")), F.lit(0.0)))
    w = Window.partitionBy("snapshot").orderBy(F.col("pct_major_installs").desc(), F.col("genre"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
               .select("snapshot", "genre", "pct_major_apps", "pct_major_installs", "rank"))


def major_share_total(cat: DataFrame, patterns: Column) -> DataFrame:
    major = is_major("developer", patterns, "word")
    indep = ~major & ((F.col("snapshot") != "archive") | F.col("developer").isNotNull())
    scored = F.col("score").isNotNull() & F.col("min_installs").isNotNull()
    has_dev = F.col("developer_id").isNotNull()
    agg = cat.groupBy("snapshot").agg(
        F.count_if(scored).alias("n_apps"),
        F.count_if(scored & major).alias("n_major"),
        F.sum(F.when(scored & major, F.col("min_installs"))).alias("_major_inst"),
        F.sum(F.when(scored, F.col("min_installs"))).alias("_scored_inst"),
        F.sum(F.when(has_dev, F.col("min_installs"))).alias("_dev_all"),
        F.sum(F.when(has_dev & indep, F.col("min_installs"))).alias("_dev_indep"),
    )
    return agg.select(
        "snapshot", F.col("n_apps").cast("bigint").alias("n_apps"),
        F.col("n_major").cast("bigint").alias("n_major"),
        F.try_divide(F.col("n_major") * 100.0, F.col("n_apps")).alias("pct_major_apps"),
        F.coalesce(F.try_divide(F.col("_major_inst").cast("double") * 100.0, F.col("_scored_inst")),
                   F.lit(0.0)).alias("pct_major_installs"),
        F.try_divide((F.col("_dev_all") - F.coalesce(F.col("_dev_indep"), F.lit(0))).cast("double") * 100.0,
                     F.col("_dev_all")).alias("portfolio_install_share"),
    )


def opportunity_score(stats: DataFrame, min_apps: int = 20, k: int | None = 10,
                      concentration: str = "cr3_share") -> DataFrame:
    """Flagship score of independent snapshot genres.

    100 x [0.35 (1 - mm(log10 count)) + 0.30 mm(log10 max(median installs, 1))
    + 0.20 (1 - mm(concentration)) + 0.15 (1 - mm(mean score))], where mm is
    min-max scaling over the qualifying genres (0 when constant). The window
    runs over genre rows only, a few dozen per catalog.
    """
    rows = stats.where(F.col("app_count") >= min_apps)
    scaled = (rows
              .withColumn("low_competition", 1.0 - scaled_by_group(F.log10(F.col("app_count").cast("double"))))
              .withColumn("demand", scaled_by_group(
                  F.when(F.col("median_installs").isNotNull(), F.log10(F.greatest(F.col("median_installs"), F.lit(1.0))))))
              .withColumn("low_monopoly", 1.0 - scaled_by_group(F.col(concentration)))
              .withColumn("quality_bar", scaled_by_group(F.col("avg_score"))))
    scored = scaled.withColumn("opportunity_score", 100.0 * (
        0.35 * F.col("low_competition") + 0.30 * F.col("demand")
        + 0.20 * F.col("low_monopoly") + 0.15 * (1.0 - F.col("quality_bar"))))
    w = Window.orderBy(F.col("opportunity_score").desc_nulls_last(), F.col("genre"))
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def category_supply_demand(cat: DataFrame, k: int = 20) -> DataFrame:
    per = (cat.where(F.col("genre").isNotNull()).groupBy("snapshot", "genre").agg(
        F.count(F.lit(1)).cast("double").alias("app_count"),
        F.sum("min_installs").cast("double").alias("total_installs"),
        F.avg("score").alias("avg_score")))
    long = per.unpivot(["snapshot", "genre", "avg_score"], ["app_count", "total_installs"],
                       "measure", "value")
    w = Window.partitionBy("snapshot", "measure").orderBy(F.col("value").desc_nulls_last(), F.col("genre"))
    return (long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
                .select("snapshot", "measure", "genre", "value", "rank", "avg_score"))


def category_share_shift(cat: DataFrame, patterns: Column, k: int = 6) -> DataFrame:
    rows = independent_word(cat.where(F.col("genre").isNotNull()), patterns)
    per = rows.groupBy("snapshot", "genre").agg(F.count(F.lit(1)).alias("n"))
    per = per.withColumn("share", 100.0 * F.col("n") / F.sum("n").over(Window.partitionBy("snapshot")))
    old = per.where(F.col("snapshot") == "archive").select("genre", F.col("share").alias("share_old"))
    new = per.where(F.col("snapshot") == "snapshot").select("genre", F.col("share").alias("share_new"))
    both = old.join(new, "genre", "inner").withColumn("delta", F.col("share_new") - F.col("share_old"))
    gain = both.withColumn("_r", F.row_number().over(Window.orderBy(F.col("delta").desc(), "genre")))
    loss = both.withColumn("_r", F.row_number().over(Window.orderBy(F.col("delta").asc(), "genre")))
    return (gain.where(F.col("_r") <= k).withColumn("direction", F.lit("gain"))
                .unionByName(loss.where(F.col("_r") <= k).withColumn("direction", F.lit("loss")))
                .select("direction", "genre", "share_old", "share_new", "delta"))


def business_model_shift(cat: DataFrame) -> DataFrame:
    free, ads, iap = F.col("free"), F.col("contains_ads"), F.col("offers_iap")
    agg = cat.groupBy("snapshot").agg(
        pct_true(free).alias("free"),
        pct_true(~free).alias("paid"),
        pct_true(ads).alias("ads"),
        pct_true(iap).alias("iap"),
        pct_true(F.when(ads.isNotNull() & iap.isNotNull(), ads & iap)).alias("hybrid"),
        F.avg("score").alias("avg_score"))
    long = agg.unpivot(["snapshot"], ["free", "paid", "ads", "iap", "hybrid", "avg_score"],
                       "metric", "value")
    w = Window.partitionBy("metric")
    old = F.max(F.when(F.col("snapshot") == "archive", F.col("value"))).over(w)
    new = F.max(F.when(F.col("snapshot") == "snapshot", F.col("value"))).over(w)
    direction = (F.when(F.col("metric") != "avg_score", F.lit(None).cast("string"))
                 .when(new > old, F.lit("up")).when(new < old, F.lit("down"))
                 .when(new == old, F.lit("flat")))
    return long.withColumn("direction", direction)


def category_efficiency(cat: DataFrame) -> DataFrame:
    return (cat.where(F.col("genre").isNotNull()).groupBy("genre")
               .agg(F.count(F.lit(1)).alias("app_count"), F.avg("min_installs").alias("mean_installs")))


def category_quadrants(eff: DataFrame) -> DataFrame:
    w = Window.partitionBy()
    mc = F.percentile(F.col("app_count"), 0.5).over(w)
    md = F.percentile(F.col("mean_installs"), 0.5).over(w)
    hc, hd = F.col("app_count") >= mc, F.col("mean_installs") >= md
    quad = (F.when(~hc & hd, F.lit("Opportunity")).when(hc & hd, F.lit("Saturated"))
            .when(~hc & ~hd, F.lit("Niche")).when(hc & ~hd, F.lit("Crowded & Weak")))
    with_q = eff.withColumn("quadrant", quad)
    wr = Window.partitionBy("quadrant").orderBy(F.col("mean_installs").desc(), F.col("genre"))
    return with_q.withColumn("opportunity_rank", F.when(
        F.col("quadrant") == "Opportunity", F.row_number().over(wr)).cast("int"))


def category_overview(cat: DataFrame) -> DataFrame:
    return (cat.where(F.col("genre").isNotNull()).groupBy("genre").agg(
        F.count(F.lit(1)).alias("app_count"),
        (F.avg("min_installs") / 1e6).alias("mean_installs_m"),
        (F.sum("min_installs") / 1e9).alias("total_installs_b"),
        F.avg("score").alias("avg_score"),
        pct_true("free").alias("pct_free"),
        pct_true("offers_iap").alias("pct_iap")))


def top_rows(df: DataFrame, k: int, *order) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``rank`` (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
