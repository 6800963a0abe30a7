"""Conformance of the two listing sources into one catalog schema.

The archive export and the stored snapshot name and type their columns
differently; both are mapped once to ``CATALOG`` and tagged by ``snapshot``
('archive' or 'snapshot'), so every market operator is written once.
Columns a source lacks are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import flag01
from storelens.sources.schemas import CATALOG, CATALOG_COLUMNS
from storelens.sources.tables import read_table

ARCHIVE = "archive"
SNAPSHOT = "snapshot"

# A plain decimal number such as '5000' or '5000.0'; '1,000+' and '' are not.
_PLAIN_NUMBER = r"^[0-9]+(\.[0-9]*)?\z"


def _typed_null(name: str) -> Column:
    return F.lit(None).cast(CATALOG[name].dataType).alias(name)


def install_floor(text: str | Column) -> Column:
    """Install floor from its text form: plain decimal numbers only, else NULL."""
    t = F.col(text) if isinstance(text, str) else text
    whole = F.regexp_extract(t, r"^([0-9]+)", 1)
    return F.when(t.rlike(_PLAIN_NUMBER), whole.try_cast("bigint"))


def parse_update_time(text: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' or 'Mon DD, YYYY' (midnight) as a UTC timestamp, else NULL."""
    t = F.col(text) if isinstance(text, str) else text
    utc = F.concat(t, F.lit(" +0000"))
    return F.coalesce(F.try_to_timestamp(utc, F.lit("yyyy-MM-dd HH:mm:ss Z")),
                      F.try_to_timestamp(F.concat(t, F.lit(" 00:00:00 +0000")), F.lit("MMM d, yyyy HH:mm:ss Z")))


def conform_archive(raw: DataFrame) -> DataFrame:
    """Archive export rows in the catalog schema; one row per input row."""
    score = F.col("score")
    out = raw.select(
        F.lit(ARCHIVE).alias("snapshot"),
        "app_id", "title", "genre", "developer", "developer_id",
        _typed_null("content_rating"),
        install_floor("min_installs").alias("min_installs"),
        "ratings", "reviews",
        F.when(F.isnan(score), F.lit(None).cast("double")).otherwise(score).alias("score"),
        "price",
        F.col("min_price").alias("iap_min_price"),
        F.col("max_price").alias("iap_max_price"),
        flag01("free").alias("free"),
        flag01("contains_ads").alias("contains_ads"),
        flag01("ad_supported").alias("ad_supported"),
        flag01("offers_iap").alias("offers_iap"),
        F.array(*[F.col(f"histogram{i}") for i in range(1, 6)]).alias("histogram"),
        "released_year",
        F.col("screenshot_count").alias("n_screenshots"),
        parse_update_time("date_updated").alias("updated_at"),
    )
    return _cast_catalog(out)


# A JSON array of integers, as stored in the snapshot's histogram column.
_INT_ARRAY = r"^\s*\[\s*(-?[0-9]+\s*(,\s*-?[0-9]+\s*)*)?\]\s*$"


def conform_snapshot(raw: DataFrame) -> DataFrame:
    """Stored snapshot listings in the catalog schema; one row per input row."""
    hist = F.col("histogram")
    out = raw.select(
        F.lit(SNAPSHOT).alias("snapshot"),
        "app_id", "title", "genre", "developer", "developer_id", "content_rating",
        "min_installs", "ratings", "reviews", "score", "price",
        _typed_null("iap_min_price"), _typed_null("iap_max_price"),
        "free", "contains_ads", "ad_supported",
        F.col("in_app_purchases").alias("offers_iap"),
        F.when(hist.rlike(_INT_ARRAY), F.from_json(hist, "array<bigint>")).alias("histogram"),
        _typed_null("released_year"),
        F.json_array_length("screenshots").alias("n_screenshots"),
        F.timestamp_seconds("updated").alias("updated_at"),
    )
    return _cast_catalog(out)


def _cast_catalog(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CATALOG.fields])


def archive_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_archive(read_table(spark, data_dir, "archive_listings"))


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_snapshot(read_table(spark, data_dir, "store_listings"))


__all__ = ["ARCHIVE", "SNAPSHOT", "CATALOG_COLUMNS", "conform_archive", "conform_snapshot",
           "archive_catalog", "snapshot_catalog", "install_floor",
           "parse_update_time"]
