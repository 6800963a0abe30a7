"""Small input tables that tests make up, written as a data folder."""

import tempfile

from storelens.sources.schemas import TABLES


def write_tables(spark, tables):
    """A new folder with the given rows (dicts; what they leave out is NULL) of each table."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        values = [tuple(row.get(f.name) for f in TABLES[name].fields) for row in rows]
        spark.createDataFrame(values, TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
