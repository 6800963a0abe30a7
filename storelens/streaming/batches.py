"""Micro-batch output folders that survive restarts.

Each micro-batch writes its rows to ``<root>/<name>/batch_id=<n>/attempt=<uuid>``.
A finished write is then listed in ``<root>/<name>_finished``. A batch replayed
after a failure writes a second attempt with identical rows (batch content and
prior state are the same). Readers keep one finished attempt per batch, so
nothing is lost or applied twice and no folder is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


_ATTEMPT = StructType().add("batch_id", "long").add("attempt", "string")


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{root}/{name}/batch_id={batch_id}/attempt={attempt}")
    finished = df.sparkSession.createDataFrame([(batch_id, attempt)], _ATTEMPT)
    finished.coalesce(1).write.mode("append").parquet(f"{root}/{name}_finished")


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows at ``path``; none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, root: str, name: str, schema: StructType,
                 before: int | None = None) -> DataFrame:
    """All rows of ``name`` (one finished attempt per batch), optionally of batches < ``before``."""
    df = _read(spark, f"{root}/{name}", StructType([*schema.fields, *_ATTEMPT.fields]))
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    finished = _read(spark, f"{root}/{name}_finished", _ATTEMPT)
    first_attempt = finished.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return df.join(first_attempt, ["batch_id", "attempt"], "left_semi")
