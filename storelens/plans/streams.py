"""The collection merges as streams over the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.plans import inputs
from storelens.sources.tables import read_stream
from storelens.streaming import listings, signals


def signals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct discovery signals, admitted while sightings arrive; no key is ever admitted twice."""
    return signals.signals_stream(read_stream(spark, data_dir, "sightings"))


def discovery_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings of each app with the first and last time, kept up while they arrive."""
    return signals.discovery_counts_stream(read_stream(spark, data_dir, "sightings"))


def listings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored listings, kept up while detail payloads arrive."""
    stored = (inputs.table(spark, data_dir, name) for name in ("store_listings", "country_stats", "crawl_queue"))
    state = listings.listings_stream(read_stream(spark, data_dir, "detail_payloads"), *stored)
    return state.current_listings(spark).select(*listings.STREAM_COLUMNS)
