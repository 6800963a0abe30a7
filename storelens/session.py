"""Session construction and the shared storage locations of a job.

Stored result tables go under ``storelens.output.dir`` when it is set, else
under the session's ``spark.sql.warehouse.dir``. Lineage cuts and streaming
checkpoints go under the cluster's ``spark.checkpoint.dir``; when a session has
none, a folder below the output root is used. Every write lands in a new
versioned folder, so no job ever overwrites or deletes a path it may be
reading.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "storelens.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keeps the state of streams on disk and not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "storelens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The jobs need a UTC session time zone: store timestamps are UTC and day
    boundaries (scrape dates, update ages) are UTC days.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def output_root(spark: SparkSession) -> str:
    """Folder under which stored result tables are written."""
    root = _conf(spark, OUTPUT_DIR_KEY) or _conf(spark, "spark.sql.warehouse.dir")
    return root.rstrip("/") + "/storelens"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, taken from the session."""
    root = _conf(spark, CHECKPOINT_DIR_KEY) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = output_root(spark) + "/_checkpoints"
    return root.rstrip("/")


def new_version() -> str:
    """A fresh version label for one write; labels sort by creation time (microseconds)."""
    now = datetime.datetime.now(datetime.timezone.utc)
    return f"v{now.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:10]}"


def table_path(spark: SparkSession, name: str, version: str | None = None) -> str:
    return f"{output_root(spark)}/{name}/{version or new_version()}"


def store(df: DataFrame, name: str, version: str | None = None,
          partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of stored table ``name``; return the stored rows.

    Reading the written files back cuts the lineage, so later consumers scan
    the stored Parquet instead of recomputing the plan.
    """
    spark = df.sparkSession
    path = table_path(spark, name, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def materialize(df: DataFrame, path: str, refresh: bool = False) -> DataFrame:
    """Reuse the stored result at ``path``, or compute ``df`` and store it there.

    Results live in version folders (``path/version=<label>``). Without
    ``refresh`` the newest stored version is returned when one exists;
    otherwise ``df`` is written as a new version and read back. Older
    versions are left in place, so a reader of an earlier version is never
    disturbed.
    """
    spark = df.sparkSession
    if not refresh:
        try:
            stored = spark.read.parquet(path)
        except AnalysisException:
            stored = None
        if stored is not None and "version" in stored.columns:
            newest = stored.agg(F.max("version")).first()[0]
            if newest is not None:
                return stored.where(F.col("version") == newest).drop("version")
    label = new_version()
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={label}")
    return spark.read.parquet(f"{path.rstrip('/')}/version={label}")


def fingerprint(*tables: DataFrame) -> str:
    """Identifies the files that scans read: another text once a file is added, gone or written anew."""
    parts = []
    for table in tables:
        file = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
        files = table.select(F.xxhash64(*file).alias("file")).distinct()
        parts.append("-".join(str(v or 0) for v in files.agg(F.count("*"), F.bit_xor("file")).first()))
    return "_".join(parts)


def checkpoint_path(spark: SparkSession, name: str) -> str:
    """A new checkpoint folder for a run of ``name`` (for example a stream)."""
    return f"{checkpoint_root(spark)}/storelens/{name}/{new_version()}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the session's checkpoint folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/storelens/rdd")
    return df.checkpoint(eager=True)
