"""Streaming discovery: signal admission and running per-app sighting counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType, StringType

from storelens.operators.ingest import with_signal_key
from storelens.session import checkpoint_path, new_version, output_root
from storelens.sources.schemas import SIGHTINGS
from storelens.streaming.batches import read_batches, write_batch

SIGNAL_SCHEMA = StructType([StructField("signal_key", StringType())] + list(SIGHTINGS.fields))

COUNTS_SCHEMA = StructType([StructField("app_id", StringType()), StructField("sightings", LongType()),
                            StructField("first_seen", TimestampType()),
                            StructField("last_seen", TimestampType())])


def first_signals(sightings: DataFrame) -> DataFrame:
    """Each signal key of a stream once, in the micro-batch that first has it.

    The state store keeps a row per key: its signal, and the times of the first and
    the latest micro-batch with it. An update where these differ is a repeat. Within
    a micro-batch the earliest discovered_at, then smallest sighting_id, supplies
    the signal; later ones never replace it, however late they arrive.
    """
    arrived = with_signal_key(sightings).withColumn("_batch", F.current_timestamp())
    signal = F.struct(*SIGHTINGS.names)
    seen = arrived.groupBy("signal_key").agg(
        F.min_by(signal, F.struct("_batch", "discovered_at", "sighting_id")).alias("_signal"),
        F.min("_batch").alias("_first"), F.max("_batch").alias("_last"))
    return seen.where("_first = _last").select("signal_key", "_signal.*")


def admitted_signals(spark: SparkSession, root: str) -> DataFrame:
    """The signals admitted so far, one row per key."""
    return read_batches(spark, root, "admitted", SIGNAL_SCHEMA).select(*SIGNAL_SCHEMA.names)


def start_signals_stream(sightings: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start signal admission over a stream of sightings."""
    writer = (first_signals(sightings).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_batch(df, root, "admitted", bid)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def write_count_updates(batch: DataFrame, batch_id: int, root: str) -> None:
    write_batch(batch, root, "count_updates", batch_id)


def start_discovery_counts_stream(sightings: DataFrame, root: str, checkpoint: str,
                                  available_now: bool = True) -> StreamingQuery:
    """Running sighting count, first and last sighting time per app.

    A stateful aggregation in update mode: the state store (checkpointed)
    holds one row per app; each micro-batch emits the new totals of the apps
    it touched. Late rows are counted and may move first_seen back.
    """
    counts = sightings.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("sightings"), F.min("discovered_at").alias("first_seen"),
        F.max("discovered_at").alias("last_seen"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_count_updates(df, bid, root)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def discovery_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current per-app counts: each app's row from the latest batch that updated it."""
    rows = read_batches(spark, root, "count_updates", COUNTS_SCHEMA)
    cols = [f.name for f in COUNTS_SCHEMA.fields]
    latest = rows.groupBy("app_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("_l"))
    return latest.select(*[F.col(f"_l.{c}").alias(c) for c in cols])


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def signals_stream(sightings: DataFrame, name: str = "signals_stream") -> DataFrame:
    """Admit signals from a sightings stream until it is drained; return the admitted signals."""
    spark = sightings.sparkSession
    root = f"{output_root(spark)}/{name}/{new_version()}"
    run_to_end(start_signals_stream(sightings, root, checkpoint_path(spark, name)))
    return admitted_signals(spark, root)


def discovery_counts_stream(sightings: DataFrame, name: str = "discovery_counts_stream") -> DataFrame:
    spark = sightings.sparkSession
    root = f"{output_root(spark)}/{name}/{new_version()}"
    run_to_end(start_discovery_counts_stream(sightings, root, checkpoint_path(spark, name)))
    return discovery_counts(spark, root)
