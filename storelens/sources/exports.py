"""Readers for the original CSV exports, typed into the landed table schemas.

The archive export names its columns in camelCase (one of them,
``len screenshots``, contains a space); the snapshot exports use the stored
snake_case names. Both may quote values that hold separators, quotes or
line breaks, so they are read with ``multiLine``. A multi-line CSV cannot be
split inside a file, so read each export once and store it as Parquet
(``storelens.session.materialize``) before running jobs on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.schemas import ARCHIVE_LISTINGS, TABLES

# Archive export column -> landed archive column.
ARCHIVE_EXPORT_COLUMNS = {
    "appId": "app_id", "title": "title", "developer": "developer", "developerId": "developer_id",
    "genre": "genre", "genreId": "genre_id", "free": "free", "price": "price",
    "minprice": "min_price", "maxprice": "max_price", "offersIAP": "offers_iap",
    "adSupported": "ad_supported", "containsAds": "contains_ads", "score": "score",
    "ratings": "ratings", "reviews": "reviews", "minInstalls": "min_installs",
    "histogram1": "histogram1", "histogram2": "histogram2", "histogram3": "histogram3",
    "histogram4": "histogram4", "histogram5": "histogram5", "releasedYear": "released_year",
    "releasedMonth": "released_month", "releasedDay": "released_day",
    "ParseReleasedDayYear": "released_text", "dateUpdated": "date_updated",
    "len screenshots": "screenshot_count",
}

CSV_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "inferSchema": "false"}


def _typed(raw: DataFrame, names: dict[str, str], schema) -> DataFrame:
    cols = []
    for field in schema.fields:
        source = next((src for src, dst in names.items() if dst == field.name), None)
        if source is None or source not in raw.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.dataType.typeName() == "string":
            cols.append(F.col(f"`{source}`").alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_archive_export(spark: SparkSession, path: str) -> DataFrame:
    """The archive CSV export as ``archive_listings`` rows; extra export columns are ignored.

    Text stays exactly as exported, except that an empty field reads as NULL
    (CSV cannot tell the two apart); numbers that do not parse become NULL.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    return _typed(raw, ARCHIVE_EXPORT_COLUMNS, ARCHIVE_LISTINGS)


def read_snapshot_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A snapshot CSV export (stored listings, per-country measures, sightings) as typed rows."""
    schema = TABLES[table]
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    return _typed(raw, {f.name: f.name for f in schema.fields}, schema)
