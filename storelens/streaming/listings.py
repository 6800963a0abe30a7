"""The detail job as a stream: landed payloads arrive in micro-batches.

The stored tables a run starts from (listings, country measures, queue) stay
untouched. Each micro-batch writes, under its batch id, the latest primary
fetch of the apps it touched, their next listing rows (or a removal marker
when an app no longer qualifies), newly admitted country rows and the next
queue rows. The state after any batch is the start state with the newest
update per key applied, which equals the batch job over all rows seen so
far when each app's rows arrive in seq order. A country row whose
(app, country, day) was already stored by an earlier batch is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from storelens.operators import ingest
from storelens.session import checkpoint_path
from storelens.sources.schemas import COUNTRY_STATS, CRAWL_QUEUE, DETAIL_PAYLOADS, STORE_LISTINGS
from storelens.streaming.batches import read_batches, write_batch
from storelens.streaming.signals import run_to_end

LISTING_UPDATE = StructType(list(STORE_LISTINGS.fields) + [StructField("_removed", BooleanType())])

STREAM_COLUMNS = ["app_id", "title", "min_installs", "max_installs", "score", "ratings", "reviews",
                  "genre", "scraped_at"]


class ListingsState:
    """Start tables of a detail stream plus the folder its batches write to."""

    def __init__(self, listings: DataFrame, country_stats: DataFrame, queue: DataFrame, root: str,
                 min_installs: int = 100_000):
        self.listings = listings
        self.country_stats = country_stats
        self.queue = queue
        self.root = root
        self.min_installs = min_installs

    def _prior(self, spark: SparkSession, name: str, schema: StructType, batch_id: int) -> DataFrame:
        return read_batches(spark, self.root, name, schema, before=batch_id).drop("batch_id", "attempt")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        raw = batch.dropDuplicates(["seq"])
        us_now = raw.where(F.col("country") == "us")
        touched = us_now.select("app_id").distinct()
        prior_us = self._prior(spark, "latest_us", DETAIL_PAYLOADS, batch_id)
        prior_latest = _latest_per_app(prior_us)
        latest = _latest_per_app(prior_latest.unionByName(us_now)).join(touched, "app_id", "left_semi")
        write_batch(latest, self.root, "latest_us", batch_id)
        latest = self._prior(spark, "latest_us", DETAIL_PAYLOADS, batch_id + 1)
        latest = _latest_per_app(latest)

        admission_now = ingest.admit_by_installs(latest.join(touched, "app_id", "left_semi"), self.min_installs)
        base_rows = self.listings.join(touched, "app_id", "left_semi")
        next_rows = ingest.upsert_listings(base_rows, ingest.listing_batch(latest, admission_now))
        removed = (touched.join(next_rows.select("app_id"), "app_id", "left_anti")
                   .select("app_id", F.lit(True).alias("_removed")))
        updates = next_rows.withColumn("_removed", F.lit(False)).unionByName(removed, allowMissingColumns=True)
        write_batch(updates.select(*[f.name for f in LISTING_UPDATE.fields]), self.root, "listing_updates", batch_id)

        status_all = ingest.admit_by_installs(latest, self.min_installs).select("app_id", "status")
        status_before = ingest.admit_by_installs(prior_latest, self.min_installs).select(
            "app_id", F.col("status").alias("_before"))
        newly_done = (status_all.where(F.col("status") == "done").join(touched, "app_id", "left_semi")
                      .join(status_before.where(F.col("_before") == "done"), "app_id", "left_anti"))
        landed_prior = self._prior(spark, "landed", DETAIL_PAYLOADS, batch_id)
        done = status_all.where(F.col("status") == "done").select("app_id", "status")
        candidates = (raw.join(done, "app_id", "left_semi")
                      .unionByName(landed_prior.join(newly_done, "app_id", "left_semi")))
        stored = self.country_stats.unionByName(self._prior(spark, "country_appends", COUNTRY_STATS, batch_id))
        id_base = int(stored.agg(F.max("id")).first()[0] or 0)
        rows = ingest.country_batch(candidates, done.withColumn("status", F.lit("done")))
        appended = ingest.append_country_stats(stored, rows, id_base).join(
            stored.select("app_id", "country", "scrape_date"), ["app_id", "country", "scrape_date"], "left_anti")
        write_batch(appended, self.root, "country_appends", batch_id)

        queue_rows = ingest.apply_status_updates(self.queue.join(touched, "app_id", "left_semi"), admission_now)
        write_batch(queue_rows, self.root, "queue_updates", batch_id)
        write_batch(raw, self.root, "landed", batch_id)

    def current_listings(self, spark: SparkSession) -> DataFrame:
        """Start listings with the newest update per app applied."""
        upd = read_batches(spark, self.root, "listing_updates", LISTING_UPDATE)
        cols = [f.name for f in LISTING_UPDATE.fields]
        latest = upd.groupBy("app_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("_u")) \
            .select(*[F.col(f"_u.{c}").alias(c) for c in cols])
        kept = self.listings.join(latest.select("app_id"), "app_id", "left_anti")
        fresh = latest.where(~F.col("_removed")).drop("_removed")
        return kept.unionByName(fresh)

    def current_country_stats(self, spark: SparkSession) -> DataFrame:
        appended = read_batches(spark, self.root, "country_appends", COUNTRY_STATS).drop("batch_id", "attempt")
        return self.country_stats.unionByName(appended)

    def current_queue(self, spark: SparkSession) -> DataFrame:
        upd = read_batches(spark, self.root, "queue_updates", CRAWL_QUEUE)
        cols = [f.name for f in CRAWL_QUEUE.fields]
        latest = upd.groupBy("app_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("_q")) \
            .select(*[F.col(f"_q.{c}").alias(c) for c in cols])
        return self.queue.join(latest.select("app_id"), "app_id", "left_anti").unionByName(latest)


def _latest_per_app(rows: DataFrame) -> DataFrame:
    cols = [f.name for f in DETAIL_PAYLOADS.fields]
    won = rows.groupBy("app_id").agg(F.max_by(F.struct(*cols), "seq").alias("_r"))
    return won.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def listings_stream(payloads: DataFrame, listings: DataFrame, country_stats: DataFrame,
                    queue: DataFrame, name: str = "listings_stream",
                    min_installs: int = 100_000, checkpoint: str | None = None) -> ListingsState:
    """Run the detail job over a payload stream until drained; return its state handle.

    The tables it writes lie beside the stream's checkpoint. A run that is
    started again with the same ``checkpoint`` therefore finds the batches
    that earlier runs applied.
    """
    checkpoint = checkpoint or checkpoint_path(payloads.sparkSession, name)
    state = ListingsState(listings, country_stats, queue, f"{checkpoint.rstrip('/')}-tables", min_installs)
    query = (payloads.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(state.apply).trigger(availableNow=True).start())
    run_to_end(query)
    return state
