"""Parallel reads of the collector's relational tables over JDBC.

Each table is read in ``slices`` parallel queries. Tables with a numeric
surrogate key are cut into key ranges; tables keyed by text are cut by a
hash of the key evaluated in the database, so every slice is an index-free
filter that returns a disjoint share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Key of each collection table: (column, numeric).
TABLE_KEYS = {
    "app_queue": ("app_id", False),
    "apps": ("app_id", False),
    "discovery_signals": ("id", True),
    "discovery_tasks": ("task_key", False),
    "app_country_stats": ("id", True),
}


def hash_slices(key: str, slices: int) -> list[str]:
    """Disjoint predicates covering every row: one per hash bucket of ``key`` (PostgreSQL)."""
    return [f"mod(abs(hashtext({key})::bigint), {slices}) = {i}" for i in range(slices)]


def read_store_table(spark: SparkSession, url: str, table: str, slices: int = 8,
                     properties: dict[str, str] | None = None,
                     bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read one collection table in ``slices`` parallel JDBC queries.

    Numeric keys need ``bounds`` (lowest and highest key) for range slices;
    text keys are sliced by hash.
    """
    key, numeric = TABLE_KEYS.get(table, (None, False))
    props = dict(properties or {})
    if key and numeric and bounds:
        return spark.read.jdbc(url, table, column=key, lowerBound=bounds[0], upperBound=bounds[1],
                               numPartitions=slices, properties=props)
    if key and not numeric:
        return spark.read.jdbc(url, table, predicates=hash_slices(key, slices), properties=props)
    return spark.read.jdbc(url, table, properties=props)
