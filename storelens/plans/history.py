"""Every version of an app's listing that was ever seen, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.ingest import normalize_payloads
from storelens.plans import inputs
from storelens.session import new_version, table_path
from storelens.sources.states import TableStates

#: Fields whose change makes a new version, with their types.
FIELDS = {"title": "string", "developer_id": "string", "genre": "string", "price": "double", "version": "string"}
_COLUMNS = ", ".join(f"{name} {kind}" for name, kind in FIELDS.items())
OBSERVATIONS = f"app_id string, observed_at timestamp, seq long, {_COLUMNS}"
HISTORY = f"app_id string, version_no int, {_COLUMNS}, valid_from timestamp, valid_to timestamp, changed array<string>"


def observations(listings: DataFrame, payloads: DataFrame) -> DataFrame:
    """What was seen of each app and when: its stored listing, and its primary fetches that gave a payload."""
    stored = listings.select("app_id", F.col("scraped_at").alias("observed_at"), F.lit(None).cast("long").alias("seq"), *FIELDS)
    fetched = normalize_payloads(payloads.where("country = 'us'"))
    return stored.unionAll(fetched.select("app_id", F.col("fetched_at").alias("observed_at"), "seq", *FIELDS))


def versions(observed: DataFrame) -> DataFrame:
    """One row per app and stretch of time in which all its observations agree.

    Of several observations at one time the payload with the largest seq counts, or
    else the stored listing.
    """
    times = observed.groupBy("app_id", "observed_at").agg(F.max_by(F.struct(*FIELDS), F.struct("seq")).alias("now"))
    app = Window.partitionBy("app_id").orderBy("observed_at")
    rows = times.withColumn("before", F.lag("now").over(app))
    differs = [F.when(~F.col(f"now.{name}").eqNullSafe(F.col(f"before.{name}")), F.lit(name)) for name in FIELDS]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    begun = rows.withColumn("changed", changed).where(F.col("before").isNull() | (F.size("changed") > 0))
    return begun.select(
        "app_id", F.row_number().over(app).alias("version_no"), "now.*", F.col("observed_at").alias("valid_from"),
        F.lead("observed_at").over(app).alias("valid_to"), "changed")


def listing_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All versions of each app's listing: title, developer, genre, price and app version over time.

    The history is kept in ``folder``, by default a new one. Called again with the
    same folder, the job adds what it has not seen yet, late fetches in their place,
    and works out anew only the apps concerned.
    """
    start = {"observations": spark.createDataFrame([], OBSERVATIONS), "versions": spark.createDataFrame([], HISTORY)}
    states = TableStates(spark, folder or table_path(spark, "listing_history"), start, growing=("observations",))
    known, history = states.table("observations"), states.table("versions")
    found = observations(inputs.table(spark, data_dir, "store_listings"), inputs.table(spark, data_dir, "detail_payloads"))
    seen = known.select(*(F.col(c).alias(f"known_{c}") for c in ("app_id", "observed_at", "seq")))
    same = (F.col("app_id") == F.col("known_app_id")) & (F.col("observed_at") == F.col("known_observed_at")) & F.col("seq").eqNullSafe(F.col("known_seq"))
    run = states.open_run(new_version())
    new = run.write("observations", found.join(seen, same, "left_anti"))
    apps = new.select("app_id").distinct()
    again = versions(known.join(apps, "app_id", "left_semi").unionByName(new))
    written = run.write("versions", history.join(apps, "app_id", "left_anti").unionByName(again))
    run.complete()
    return written
