"""What moves: chart ranks by week, ratings gained in charts and genres, developers who come and go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import folded, utc_date
from storelens.plans import inputs

CHART = ["country", "category", "collection"]


def chart_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's best rank per chart and calendar week, against the week before.

    Weeks run Monday to Sunday in UTC. An app is ``new`` in a chart in its first week
    there and ``back`` if it wasn't there the week before; otherwise it went ``up``
    or ``down`` or kept the ``same`` rank.
    """
    seen = inputs.table(spark, data_dir, "sightings").where((F.col("source") == "chart_page") & (F.col("chart_rank") >= 1))
    week = F.date_trunc("week", "discovered_at").cast("date").alias("week")
    best = seen.groupBy(*CHART, week, "app_id").agg(F.min("chart_rank").alias("best_rank"))
    # One app in one chart has a row per week, so these windows stay small.
    history = Window.partitionBy(*CHART, "app_id").orderBy("week")
    last = F.lag(F.struct("week", "best_rank")).over(history)
    rows = best.withColumn("_last", last).withColumn(
        "previous_rank", F.when(F.col("_last.week") == F.date_sub("week", 7), F.col("_last.best_rank")))
    movement = (F.when(F.col("_last").isNull(), "new").when(F.col("previous_rank").isNull(), "back")
                .when(F.col("best_rank") < F.col("previous_rank"), "up")
                .when(F.col("best_rank") > F.col("previous_rank"), "down").otherwise("same"))
    return rows.select(*CHART, "week", "app_id", "best_rank", "previous_rank", movement.alias("movement"))


def genre_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings that apps gain per day, by genre and country, between their first and last measured day.

    Of several measures on one day the latest counts. Apps measured on a single day
    in a country, or absent from the stored listings, are left out there.
    """
    stats = inputs.table(spark, data_dir, "country_stats").where(F.col("ratings").isNotNull())
    latest_of_first_day = F.struct("scrape_date", -F.unix_micros("scraped_at"), -F.col("id"))
    ends = stats.groupBy("app_id", "country").agg(
        F.min_by("ratings", latest_of_first_day).alias("first"), F.min("scrape_date").alias("since"),
        F.max_by("ratings", F.struct("scrape_date", "scraped_at", "id")).alias("last"), F.max("scrape_date").alias("until"))
    gains = ends.where("until > since").select(
        "app_id", "country", ((F.col("last") - F.col("first")) / F.date_diff("until", "since")).alias("daily_gain"))
    genres = inputs.table(spark, data_dir, "store_listings").where(F.col("genre").isNotNull()).select("app_id", "genre")
    return gains.join(genres, "app_id").groupBy("genre", "country").agg(
        F.count(F.lit(1)).alias("apps"), F.sum("daily_gain").alias("total_daily_gain"),
        F.median("daily_gain").alias("median_daily_gain"), F.avg((F.col("daily_gain") > 0).cast("double")).alias("growing_share"))


def chart_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether apps gain ratings faster while a country's charts show them than at other times.

    Two successive measured days of an app in a country form a span, charted if the
    app was in a chart there after its first day and up to its last. Only apps with
    both kinds of span count; each compares its own mean daily gains.
    """
    measured = inputs.table(spark, data_dir, "country_stats").where(F.col("ratings").isNotNull()).groupBy(
        "app_id", "country", F.col("scrape_date").alias("day")).agg(F.max_by("ratings", F.struct("scraped_at", "id")).alias("ratings"))
    charted = inputs.table(spark, data_dir, "sightings").where("source = 'chart_page'").select(
        "app_id", "country", utc_date("discovered_at").alias("day"), F.lit(None).cast("bigint").alias("ratings")).distinct()
    # Chart days and measured days on one time line, so that no span has to be joined with the days inside it.
    # An app has at most two rows a day in a country.
    line = Window.partitionBy("app_id", "country", F.col("ratings").isNotNull()).orderBy("day")
    until_now = Window.partitionBy("app_id", "country").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = measured.unionAll(charted).withColumn(
        "chart_day", F.max(F.when(F.col("ratings").isNull(), F.col("day"))).over(until_now)).withColumn(
        "before", F.lag(F.struct("day", "ratings")).over(line))
    spans = days.where("ratings IS NOT NULL AND before IS NOT NULL").select(
        "app_id", "country", F.coalesce(F.col("chart_day") > F.col("before.day"), F.lit(False)).alias("charted"),
        ((F.col("ratings") - F.col("before.ratings")) / F.date_diff("day", "before.day")).alias("daily_gain"))
    gain = lambda kind: F.avg(F.when(kind, F.col("daily_gain")))
    apps = spans.groupBy("app_id", "country").agg((gain(F.col("charted")) - gain(~F.col("charted"))).alias("uplift")).where("uplift IS NOT NULL")
    return apps.groupBy("country").agg(
        F.count(F.lit(1)).alias("apps"), F.median("uplift").alias("median_uplift"), F.avg((F.col("uplift") > 0).cast("double")).alias("faster_share"))


def developer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Developers per genre in the archive and in the snapshot, and how many of them are in only one of the two.

    A developer is a name. One that only changed its genre is neither lost nor new.
    """
    both = [inputs.table(spark, data_dir, table).select(
        folded("developer").alias("name"), "genre", F.lit(table == "archive_listings").alias("archived"))
        for table in ("archive_listings", "store_listings")]
    active = both[0].unionAll(both[1]).where("name IS NOT NULL").groupBy("name", "genre").agg(
        F.max("archived").alias("before"), F.max(~F.col("archived")).alias("now"))
    anywhere = Window.partitionBy("name")  # at most a row per genre
    rows = active.withColumn("ever_before", F.max("before").over(anywhere)).withColumn("ever_now", F.max("now").over(anywhere))
    return rows.where(F.col("genre").isNotNull()).groupBy("genre").agg(
        F.count_if("before").alias("archive_developers"), F.count_if("now").alias("snapshot_developers"),
        F.count_if(F.col("before") & ~F.col("ever_now")).alias("lost_developers"),
        F.count_if(F.col("now") & ~F.col("ever_before")).alias("new_developers"))
