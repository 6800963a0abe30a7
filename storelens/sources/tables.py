"""Readers for the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.schemas import TABLES


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``data_dir`` with its declared schema.

    An explicit schema avoids a footer-inference pass over every file and
    fixes the column types whatever the writer chose.
    """
    return spark.read.schema(TABLES[name]).parquet(table_location(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Open table ``name`` as a file stream (new files become micro-batches).

    The table may be a folder or a single file. Spark streams a single file only if a
    pattern finds it, so the last letter of the name is written as one.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = table_location(data_dir, name)
    return reader.parquet(f"{location[:-1]}[{location[-1]}]")
