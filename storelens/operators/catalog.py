"""Row-level catalog operators: cleaning profiles, publisher flags, ages, models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import monetization_model, utc_date
from storelens.functions.publishers import is_major
from storelens.sources.conform import ARCHIVE, SNAPSHOT


def category_profile() -> Column:
    """Category-level cleaning: genre, score and installs present, rated, >= 1,000 installs."""
    return (F.col("genre").isNotNull() & F.col("score").isNotNull()
            & F.col("min_installs").isNotNull() & (F.col("score") > 0)
            & (F.col("min_installs") >= 1000))


def app_profile() -> Column:
    """App-level cleaning: genre, score, installs and title present, rated, installs > 0."""
    return (F.col("genre").isNotNull() & F.col("score").isNotNull()
            & F.col("min_installs").isNotNull() & F.col("title").isNotNull()
            & (F.col("score") > 0) & (F.col("min_installs") > 0))


def clean_flags(cat: DataFrame) -> DataFrame:
    return cat.select("snapshot", "app_id",
                      F.coalesce(category_profile(), F.lit(False)).alias("category_profile"),
                      F.coalesce(app_profile(), F.lit(False)).alias("app_profile"))


def clean_catalog(cat: DataFrame, profile: str) -> DataFrame:
    """Rows passing the named cleaning profile ('category' or 'app')."""
    cond = {"category": category_profile, "app": app_profile}[profile]()
    return cat.where(cond)


def with_major_flags(cat: DataFrame, patterns: Column) -> DataFrame:
    """Adds ``major_word`` (whole-word match) and ``major_substring`` (anywhere)."""
    return (cat.withColumn("major_word", is_major("developer", patterns, "word"))
               .withColumn("major_substring", is_major("developer", patterns, "substring")))


def independent_word(cat: DataFrame, patterns: Column) -> DataFrame:
    """Independent rows for market statistics: not a whole-word major.

    The archive also drops NULL developers; the snapshot keeps them.
    """
    major = is_major("developer", patterns, "word")
    keep = ~major & ((F.col("snapshot") != ARCHIVE) | F.col("developer").isNotNull())
    return cat.where(keep)


def independent_substring(cat: DataFrame, patterns: Column) -> DataFrame:
    """Independent rows for the opportunity studies: no pattern anywhere; NULL developers kept."""
    return cat.where(~is_major("developer", patterns, "substring"))


def with_scopes(cat: DataFrame, patterns: Column) -> DataFrame:
    """One row per (row, scope): every row in scope 'all', independents also in 'independent'.

    A single scan feeds both scopes; the generator doubles only independent rows.
    """
    major = is_major("developer", patterns, "word")
    indep = ~major & ((F.col("snapshot") != ARCHIVE) | F.col("developer").isNotNull())
    scopes = F.when(indep, F.array(F.lit("all"), F.lit("independent"))).otherwise(F.array(F.lit("all")))
    return cat.withColumn("scope", F.explode(scopes))


def update_age(cat: DataFrame, as_of: str = "2024-01-01") -> DataFrame:
    """Whole days and clipped months (days / 30 within [0, 60]) since the last update."""
    as_of_ts = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    as_of_us = int(as_of_ts.timestamp()) * 1_000_000
    days = F.floor((F.lit(as_of_us) - F.unix_micros("updated_at")) / F.lit(86_400_000_000))
    months = F.when(days.isNotNull(), F.least(F.greatest(days / F.lit(30.0), F.lit(0.0)), F.lit(60.0)))
    return (cat.withColumn("update_year", F.year(utc_date("updated_at")))
               .withColumn("days", days.cast("bigint"))
               .withColumn("months", months))


def monetization_labels(cat: DataFrame, ads_col: str = "contains_ads") -> DataFrame:
    return cat.withColumn("model", monetization_model("free", ads_col, "offers_iap"))


def catalog_points(cat: DataFrame, patterns: Column) -> DataFrame:
    """Scatter points: score against log10(max(installs, 1)); rating counts above 0."""
    return (cat.where(F.col("score").isNotNull() & F.col("min_installs").isNotNull())
               .select("app_id", "score",
                       F.log10(F.greatest(F.col("min_installs"), F.lit(1)).cast("double")).alias("log_installs"),
                       is_major("developer", patterns, "word").alias("major"),
                       F.when(F.col("ratings") > 0, F.col("ratings")).alias("ratings")))


def sample_catalog(cat: DataFrame, n: int = 10000, seed: int = 42) -> DataFrame:
    """Repeatable sample of ``min(n, rows)`` rows, each row equally likely.

    Rows are ordered by a seeded hash of their content and the first ``n``
    kept; Spark runs this as a per-partition top-n, so only ``n`` rows per
    partition are shuffled. Whole repeated rows are interchangeable.
    """
    cols = cat.columns
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return cat.withColumn("_draw", order).orderBy("_draw", *cols).limit(n).drop("_draw")


__all__ = ["ARCHIVE", "SNAPSHOT", "category_profile", "app_profile", "clean_flags",
           "clean_catalog", "with_major_flags", "independent_word", "independent_substring",
           "with_scopes", "update_age", "monetization_labels", "catalog_points",
           "sample_catalog"]
