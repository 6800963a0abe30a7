"""Opportunity studies: genre openings, clone-and-improve targets, direct-clone candidates.

Genre-level rankings run windows over aggregated genre rows (a few dozen).
App-level rankings are top-k (per-partition top-n, then a merge); the
app-level blend in ``master_opportunity`` scales with aggregated bounds and
numbers its rows with a range-partitioned ranking, never a single-task
window over all apps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import EFFORT_LEVELS, build_effort, log10p1
from storelens.operators import catalog as cat_ops
from storelens.operators import ingest
from storelens.operators import market
from storelens.operators.distributions import label_grid
from storelens.plans import inputs
from storelens.session import store

BIG = 9_223_372_036_854_775_807


def _trimmed(name: str) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")


def _rank_top(df: DataFrame, k: int | None, *order: Column) -> DataFrame:
    """Ranks 1..k by ``order`` over aggregated rows (genres)."""
    ranked = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def _top_apps(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """Top ``k`` app rows with ranks; only ``k`` rows per partition reach the final merge."""
    return market.top_rows(df, k, *order)


# ---------------------------------------------------------------- original ideas


def _independent_clean(spark: SparkSession, data_dir: str, catalog: DataFrame, profile: str) -> DataFrame:
    patterns = inputs.publisher_patterns(spark, data_dir)
    return cat_ops.independent_substring(cat_ops.clean_catalog(catalog, profile), patterns)


def _category_quality(spark: SparkSession, data_dir: str, min_apps: int = 200) -> DataFrame:
    base = _independent_clean(spark, data_dir, inputs.archive(spark, data_dir), "category")
    per = base.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
        F.median("score").alias("median_score"), F.sum("min_installs").alias("total_installs"),
        F.avg("min_installs").alias("mean_installs"),
        (100.0 * F.avg((F.col("score") < 3).cast("double"))).alias("pct_below_3"))
    return per.where(F.col("n") >= min_apps)


def category_quality(spark: SparkSession, data_dir: str, min_apps: int = 200) -> DataFrame:
    """Quality and demand of each independent archive genre after cleaning."""
    return _category_quality(spark, data_dir, min_apps)


def _underserved(spark: SparkSession, data_dir: str) -> DataFrame:
    cq = _category_quality(spark, data_dir)
    m = F.percentile(F.col("mean_installs"), 0.5).over(Window.partitionBy())
    return cq.withColumn("_m", m).where((F.col("mean_installs") >= F.col("_m")) & (F.col("mean_score") < 3.8)) \
        .select("genre", "n", "mean_installs", "mean_score")


def underserved_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres with demand at or above the median and mediocre scores."""
    return _underserved(spark, data_dir)


def niche_ratio(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Genres with high installs per app relative to their size."""
    cq = _category_quality(spark, data_dir).withColumn(
        "niche_ratio", F.col("mean_installs") / F.sqrt(F.col("n").cast("double")))
    return _rank_top(cq, k, F.col("niche_ratio").desc_nulls_last(), F.col("genre")).select(
        "genre", "n", "mean_installs", "niche_ratio", "rank")


def _hot(spark: SparkSession, data_dir: str, min_apps: int = 5) -> DataFrame:
    base = _independent_clean(spark, data_dir, inputs.snapshot(spark, data_dir), "category")
    per = base.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
        F.avg("min_installs").alias("mean_installs"), F.sum("min_installs").alias("total_installs"),
        F.avg("reviews").alias("mean_reviews")).where(F.col("n") >= min_apps)
    return _rank_top(per, None, F.col("mean_installs").desc_nulls_last(), F.col("genre"))


def hot_categories(spark: SparkSession, data_dir: str, min_apps: int = 5) -> DataFrame:
    """Independent snapshot genres ranked by installs per app."""
    return _hot(spark, data_dir, min_apps)


def double_signal(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Genres both hot in the snapshot and underserved in the archive."""
    hot = _hot(spark, data_dir).where(F.col("rank") <= top).select(
        _trimmed("genre").alias("genre"), F.col("rank").alias("hot_rank"),
        F.col("mean_installs").alias("mean_installs_snapshot"))
    under = _underserved(spark, data_dir).select(_trimmed("genre").alias("genre"),
                                                 F.col("mean_score").alias("mean_score_archive"))
    joined = hot.join(under, "genre", "inner")
    return joined.groupBy("genre").agg(
        F.min_by(F.struct("hot_rank", "mean_installs_snapshot", "mean_score_archive"), "hot_rank").alias("_b")
    ).select("genre", "_b.hot_rank", "_b.mean_installs_snapshot", "_b.mean_score_archive")


def no_clear_winner(spark: SparkSession, data_dir: str, min_apps: int = 100, k: int = 20) -> DataFrame:
    """Genres with high demand where no app has locked in top quality."""
    base = _independent_clean(spark, data_dir, inputs.archive(spark, data_dir), "category")
    per = base.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
        F.stddev_samp("score").alias("sd_score"), F.max("score").alias("max_score"),
        F.percentile("score", 0.75).alias("p75_score"),
        F.avg("min_installs").alias("mean_installs")).where(F.col("n") >= min_apps)
    top = F.max("mean_installs").over(Window.partitionBy())
    per = per.withColumn("value", 0.5 * F.try_divide(F.col("mean_installs"), top)
                         + 0.5 * (4.5 - F.col("p75_score")) / 4.5)
    return _rank_top(per, k, F.col("value").desc_nulls_last(), F.col("genre"))


def build_recommendation(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Blend archive demand, weak incumbent scores and snapshot momentum; stored."""
    cq = _category_quality(spark, data_dir)
    hot = _hot(spark, data_dir)
    hot = hot.select("genre", F.col("mean_installs").alias("_hot"),
                     F.max("mean_installs").over(Window.partitionBy()).alias("_hot_max"))
    w = Window.partitionBy()
    lo, hi = F.min("mean_installs").over(w), F.max("mean_installs").over(w)
    rows = cq.join(hot, "genre", "left").select(
        "genre",
        F.when(hi == lo, F.lit(0.0)).otherwise((F.col("mean_installs") - lo) / (hi - lo)).alias("demand"),
        (1.0 - (F.col("mean_score") - 1.0) / 4.0).alias("weakness"),
        F.coalesce(F.when(F.col("_hot_max") != 0, F.col("_hot") / F.col("_hot_max")), F.lit(0.0)).alias("momentum"))
    rows = rows.withColumn("value", 0.35 * F.col("demand") + 0.40 * F.col("weakness") + 0.25 * F.col("momentum"))
    ranked = _rank_top(rows, k, F.col("value").desc_nulls_last(), F.col("genre"))
    return store(ranked.select("genre", "demand", "weakness", "momentum", "value", "rank"),
                 "build_recommendation")


# ---------------------------------------------------------------- clone and improve


def _app_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return _independent_clean(spark, data_dir, inputs.archive(spark, data_dir), "app")


def _improvement_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _app_base(spark, data_dir)
    cands = base.where((F.col("min_installs") >= 100_000) & (F.col("score") > 1) & (F.col("score") < 3.5))
    return cands.withColumn("value", log10p1("min_installs") * (4.0 - F.col("score")))


def app_order() -> list[Column]:
    """Candidate order: value descending, ties by app_id then title."""
    return [F.col("value").desc(), F.col("app_id"), F.col("title")]


def improvement_targets(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Popular independent archive apps with poor scores, ranked as clone-and-improve targets."""
    top = _top_apps(_improvement_candidates(spark, data_dir), k, *app_order())
    return top.select("rank", "app_id", "title", "genre", "min_installs", "score", "reviews", "value")


def _genre_summary(cands: DataFrame, k: int | None, extra: list[Column]) -> DataFrame:
    per = cands.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), *extra)
    return _rank_top(per, k, F.col("n").desc(), F.col("genre"))


def improvement_by_genre(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Where clone-and-improve candidates concentrate, per genre."""
    return _genre_summary(_improvement_candidates(spark, data_dir), k,
                          [F.avg("min_installs").alias("mean_installs"), F.avg("score").alias("mean_score")])


def _stale_candidates(spark: SparkSession, data_dir: str, as_of: str = "2024-01-01") -> DataFrame:
    aged = cat_ops.update_age(_app_base(spark, data_dir), as_of)
    cands = aged.where((F.col("min_installs") >= 500_000) & (F.col("months") >= 24) & (F.col("score") >= 3))
    return cands.withColumn("value", log10p1("min_installs") * F.col("months"))


def stale_apps(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Popular, decently rated independent apps without updates for two years or more."""
    top = _top_apps(_stale_candidates(spark, data_dir), k, *app_order())
    return top.select("rank", "app_id", "title", "genre", "min_installs", "score", "months", "value")


def stale_by_genre(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Genres with the most abandoned popular apps."""
    return _genre_summary(_stale_candidates(spark, data_dir), k,
                          [F.avg("min_installs").alias("mean_installs"), F.avg("months").alias("mean_months")])


def category_leaders(spark: SparkSession, data_dir: str, min_installs: int = 10_000) -> DataFrame:
    """Most-installed independent snapshot app per genre (the real leading row)."""
    base = _independent_clean(spark, data_dir, inputs.snapshot(spark, data_dir), "app")
    order = F.struct((-F.col("min_installs")).alias("i"),
                     F.coalesce(-F.col("ratings"), F.lit(BIG)).alias("r"), F.col("app_id").alias("a"))
    cols = ["app_id", "title", "min_installs", "score", "reviews"]
    lead = base.groupBy("genre").agg(F.min_by(F.struct(*cols), order).alias("_l"))
    return (lead.select("genre", *[F.col(f"_l.{c}").alias(c) for c in cols])
                .where(F.col("min_installs") >= min_installs)
                .withColumn("weak", F.col("score") < 4.0))


def improvement_shortlist(spark: SparkSession, data_dir: str, targets: int = 40, stale: int = 20,
                          k: int = 30) -> DataFrame:
    """Poorly rated hits, then abandoned hits; first entry per title; stored."""
    t = (_top_apps(_improvement_candidates(spark, data_dir), targets, *app_order())
         .select(F.lit(1).alias("_list"), "rank", "title", "app_id", "genre", "min_installs", "score",
                 "reviews", F.lit("High installs + poor rating").alias("reason")))
    s = (_top_apps(_stale_candidates(spark, data_dir), stale, *app_order())
         .select(F.lit(2).alias("_list"), "rank", "title", "app_id", "genre", "min_installs", "score",
                 F.lit(None).cast("bigint").alias("reviews"),
                 F.lit("Abandoned (2+ years no update)").alias("reason")))
    both = t.unionByName(s)
    first = both.withColumn("_f", F.row_number().over(Window.partitionBy("title").orderBy("_list", "rank")))
    kept = first.where(F.col("_f") == 1)
    pos = kept.withColumn("position", F.row_number().over(Window.orderBy("_list", "rank")).cast("int"))
    out = pos.where(F.col("position") <= k).select(
        "position", "title", "app_id", "genre", "min_installs", "score", "reviews", "reason")
    return store(out, "improvement_shortlist")


def unhappy_installs(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Genres where many users sit on poorly rated popular apps, all publishers."""
    base = cat_ops.clean_catalog(inputs.archive(spark, data_dir), "app")
    cands = base.where((F.col("min_installs") >= 100_000) & (F.col("score") < 3.5))
    return _genre_summary(cands, k, [F.avg("score").alias("mean_score"),
                                     F.sum("min_installs").alias("total_installs")])


# ---------------------------------------------------------------- direct clone

# Simple genres considered for direct clones.
SIMPLE_GENRES = ["Tools", "Utilities", "Productivity", "Personalization", "Finance", "Health & Fitness",
                 "Lifestyle", "Weather", "Travel & Local", "Food & Drink", "Shopping", "Photography"]
# Genres whose proven titles are mined for keywords.
KEYWORD_GENRES = ["Tools", "Productivity", "Finance", "Health & Fitness", "Photography", "Shopping"]
# Title words too generic to name a product.
TITLE_STOP_WORDS = ["free", "with", "best", "your", "from", "easy", "lite"]


def _proven_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _app_base(spark, data_dir)
    cands = base.where((F.col("free") == F.lit(True)) & (F.col("min_installs") >= 1_000_000)
                       & (F.col("score") >= 4.2) & F.col("genre").isin(*SIMPLE_GENRES))
    return cands.withColumn("value", log10p1("min_installs") * F.col("score"))


def proven_apps(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Free, highly installed, highly rated independent apps in simple genres, as direct-clone candidates."""
    top = _top_apps(_proven_candidates(spark, data_dir), k, *app_order())
    return top.select("rank", "app_id", "title", "genre", "min_installs", "score", "value")


def proven_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct-clone candidates per simple genre."""
    return _proven_candidates(spark, data_dir).groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
        F.avg("min_installs").alias("mean_installs"))


def validated_niches(spark: SparkSession, data_dir: str, min_winners: int = 5) -> DataFrame:
    """Genres with several proven independent winners."""
    winners = _app_base(spark, data_dir).where((F.col("min_installs") >= 1_000_000) & (F.col("score") >= 4))
    per = winners.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_winners"), F.avg("score").alias("mean_score"),
        F.avg("min_installs").alias("mean_installs"), F.sum("min_installs").alias("total_installs"))
    return per.where(F.col("n_winners") >= min_winners)


def title_keywords(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Most common title words of proven apps in the key genres."""
    proven = _proven_candidates(spark, data_dir).where(F.col("genre").isin(*KEYWORD_GENRES)).select("genre", "title")
    covered = proven.select("genre").distinct()
    fallback = (cat_ops.clean_catalog(inputs.archive(spark, data_dir), "app")
                .where(F.col("genre").isin(*KEYWORD_GENRES) & (F.col("min_installs") >= 500_000)
                       & (F.col("score") >= 4))
                .join(covered, "genre", "left_anti").select("genre", "title"))
    titles = proven.unionByName(fallback).where(F.col("title").isNotNull())
    words = titles.select("genre", F.explode(F.regexp_extract_all(F.lower("title"), F.lit("([a-z]+)"), 1)).alias("word"))
    words = words.where((F.length("word") > 3) & ~F.col("word").isin(*TITLE_STOP_WORDS))
    counts = words.groupBy("genre", "word").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("genre").orderBy(F.col("n").desc(), F.col("word"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def effort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct-clone candidates per estimated build effort, empty levels kept."""
    cands = _proven_candidates(spark, data_dir).withColumn("level", build_effort("genre"))
    per = cands.groupBy("level").agg(F.count(F.lit(1)).alias("n"), F.avg("min_installs").alias("mean_installs"),
                                     F.avg("score").alias("mean_score"))
    grid = spark.range(1).select(F.inline(label_grid(EFFORT_LEVELS, "level")))
    return grid.join(per, "level", "left").select(
        "level", "level_order", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "mean_installs", "mean_score")


# ---------------------------------------------------------------- described blends


def _low_install_promise(spark: SparkSession, data_dir: str) -> DataFrame:
    s = inputs.snapshot(spark, data_dir)
    rows = s.where((F.col("min_installs") < 100_000) & (F.col("score") >= 4.2) & (F.col("ratings") >= 50))
    return rows.select("app_id", "title", "genre", "min_installs", "score", "ratings",
                       (F.col("score") * log10p1("ratings")).alias("promise"))


def low_install_promise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-rated apps under 100K installs; promise = score x log10(ratings + 1)."""
    return _low_install_promise(spark, data_dir)


def _demand_adjusted(spark: SparkSession, data_dir: str, min_apps: int = 20) -> DataFrame:
    patterns = inputs.publisher_patterns(spark, data_dir)
    s = cat_ops.independent_word(inputs.snapshot(spark, data_dir).where(F.col("genre").isNotNull()), patterns)
    stats = s.groupBy("genre").agg(F.count(F.lit(1)).alias("app_count"),
                                   F.median("min_installs").alias("median_installs"),
                                   F.sum("min_installs").alias("_total"), F.avg("score").alias("avg_score"))
    per_dev = s.groupBy("genre", "developer_id").agg(F.sum("min_installs").alias("_dev_total"))
    top3 = market.top_n_sum(per_dev, ["genre"], "_dev_total", 3, "_top3")
    stats = stats.join(top3, "genre", "left").withColumn(
        "dev_cr3", F.coalesce(F.try_divide(F.col("_top3").cast("double"), F.col("_total")), F.lit(0.0)))
    scored = market.opportunity_score(stats, min_apps, None, concentration="dev_cr3")
    return scored.select("genre", "app_count", "median_installs", "dev_cr3", "avg_score",
                         F.col("opportunity_score").alias("score"), "rank")


def demand_adjusted_genres(spark: SparkSession, data_dir: str, min_apps: int = 20) -> DataFrame:
    """Flagship formula with concentration over developer totals instead of single apps."""
    return _demand_adjusted(spark, data_dir, min_apps)


def _scale_by_bounds(df: DataFrame, cols: list[str]) -> DataFrame:
    """Min-max scale ``cols`` over all rows; the bounds are one aggregated row."""
    bounds = df.agg(*[F.min(c).alias(f"{c}_lo") for c in cols],
                    *[F.max(c).alias(f"{c}_hi") for c in cols]).first()
    out = df
    for c in cols:
        lo, hi = bounds[f"{c}_lo"], bounds[f"{c}_hi"]
        if lo is None or hi == lo:
            out = out.withColumn(f"_{c}_mm", F.when(F.col(c).isNotNull(), F.lit(0.0)))
        else:
            out = out.withColumn(f"_{c}_mm", (F.col(c) - F.lit(float(lo))) / F.lit(float(hi - lo)))
    return out


def master_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-app blend of promise, genre opportunity, keyword reach and country breadth; stored."""
    apps = _low_install_promise(spark, data_dir).select("app_id", "genre", "promise")
    genre = _demand_adjusted(spark, data_dir).select("genre", F.col("score").alias("genre_score"))
    sig = ingest.dedupe_signals(inputs.table(spark, data_dir, "sightings"))
    reach = sig.groupBy("app_id").agg(
        F.countDistinct(F.when(F.col("source") == "search", F.col("keyword"))).alias("keyword_reach"),
        F.countDistinct("country").alias("country_reach"))
    rows = (apps.join(genre, "genre", "left").join(reach, "app_id", "left")
                .select("app_id", "promise", F.coalesce("genre_score", F.lit(0.0)).alias("genre_score"),
                        F.coalesce("keyword_reach", F.lit(0)).cast("bigint").alias("keyword_reach"),
                        F.coalesce("country_reach", F.lit(0)).cast("bigint").alias("country_reach")))
    comps = ["promise", "genre_score", "keyword_reach", "country_reach"]
    scaled = _scale_by_bounds(rows, comps)
    master = 25.0 * sum((F.col(f"_{c}_mm") for c in comps[1:]), F.col(f"_{comps[0]}_mm"))
    scored = scaled.withColumn("master", master)
    ranked = ingest.ordered_positions(scored, [F.col("master").desc_nulls_last(), F.col("app_id")], "rank")
    out = ranked.select("app_id", "promise", "genre_score", "keyword_reach", "country_reach", "master",
                        F.col("rank").cast("int").alias("rank"))
    return store(out, "master_opportunity")

