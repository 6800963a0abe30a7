"""Shared inputs of the jobs: catalogs, signals and the publisher list of a data folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from storelens.functions.publishers import pattern_list
from storelens.operators.ingest import dedupe_signals
from storelens.sources.conform import archive_catalog, snapshot_catalog
from storelens.sources.tables import read_table

_READY: ContextVar[dict[tuple[str, str], DataFrame]] = ContextVar("ready", default={})


@contextmanager
def ready(data_dir: str, **tables: DataFrame) -> Iterator[None]:
    """Jobs over ``data_dir`` take these rows instead of deriving them again, until the block ends."""
    token = _READY.set(_READY.get() | {(data_dir, name): df for name, df in tables.items()})
    try:
        yield
    finally:
        _READY.reset(token)


def ready_or(data_dir: str, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
    """The rows given to ``ready`` under this name, else those that ``derive`` makes."""
    found = _READY.get().get((data_dir, name))
    return derive() if found is None else found


def publisher_patterns(spark: SparkSession, data_dir: str) -> Column:
    """The publisher patterns of a data folder, read when the job runs."""
    return pattern_list(read_table(spark, data_dir, "major_publishers"))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive export in the catalog schema."""
    return ready_or(data_dir, "archive", lambda: archive_catalog(spark, data_dir))


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored snapshot listings in the catalog schema."""
    return ready_or(data_dir, "snapshot", lambda: snapshot_catalog(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and snapshot rows in one catalog."""
    return archive(spark, data_dir).unionByName(snapshot(spark, data_dir))


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct discovery signals, each from its earliest sighting."""
    return ready_or(data_dir, "signals", lambda: dedupe_signals(table(spark, data_dir, "sightings")))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of the data folder, with its declared schema."""
    return read_table(spark, data_dir, name)
