"""Publisher concentration: developer portfolios, Gini, Lorenz curve, top-share.

Rank-based measures (Gini, Lorenz, top 1 percent) normally need one global
sort of the developer totals. Here they run on a frequency table of
distinct totals with, for each distinct value, the count and sum of smaller
values. Those offsets come from a two-level prefix sum: distinct values are
range-partitioned into buckets and written once to the session's checkpoint
folder, prefix sums run over the bucket totals, and a running window runs
only within each bucket. No task sees more than one
bucket of values, however many developers there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.catalog import with_scopes
from storelens.session import cut_lineage

PORTFOLIO_KEYS = ["snapshot", "scope", "developer_id"]


def developer_portfolio(cat: DataFrame, patterns: Column) -> DataFrame:
    """One row per (snapshot, scope, developer_id): stable name, apps, installs, score.

    ``developer`` is the smallest non-NULL name (code-point order).
    ``total_installs`` is NULL in the archive and 0 in the snapshot when every
    install value is NULL.
    """
    # The scope depends on the name alone, so rows are added up by name before names are matched.
    names = cat.where(F.col("developer_id").isNotNull()).groupBy("snapshot", "developer_id", "developer").agg(
        F.count(F.lit(1)).alias("_apps"), F.sum("min_installs").alias("_installs"),
        F.sum("score").alias("_score"), F.count("score").alias("_scored"))
    agg = with_scopes(names, patterns).groupBy(*PORTFOLIO_KEYS).agg(
        F.min("developer").alias("developer"),
        F.sum("_apps").alias("app_count"),
        F.sum("_installs").alias("total_installs"),
        F.try_divide(F.sum("_score"), F.sum("_scored")).alias("avg_score"))
    total = F.when((F.col("snapshot") == "snapshot") & F.col("total_installs").isNull(), F.lit(0)) \
        .otherwise(F.col("total_installs")).cast("bigint")
    return agg.withColumn("total_installs", total)


def value_offsets(df: DataFrame, value: str, by: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Frequency table of non-NULL ``value`` per group with rank offsets.

    Columns: *by, v, c (rows with value v), b (rows with a smaller value),
    s (sum of smaller values), n (group rows) and t (group sum).

    ``buckets`` is the number of value ranges, the session's shuffle partitions if
    not given. It changes how the work is cut, never the offsets.
    """
    by = list(by)
    freq = (df.where(F.col(value).isNotNull())
              .groupBy(*by, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c")))
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = cut_lineage(freq.repartitionByRange(buckets, *by, "v")).withColumn("_bucket", F.spark_partition_id())
    keys = by + ["_bucket"]
    per_bucket = keyed.groupBy(*keys).agg(F.sum("c").alias("_bc"),
                                          F.sum(F.col("v") * F.col("c")).alias("_bs"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    per_bucket = per_bucket.select(
        *keys,
        F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_off_c"),
        F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_off_s"),
        F.sum("_bc").over(whole).alias("n"),
        F.sum("_bs").over(whole).alias("t"))
    inside = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``buckets`` offset rows per group: bounded, so broadcast.
    out = keyed.join(F.broadcast(per_bucket), keys).select(
        *by, "v", "c",
        (F.col("_off_c") + F.coalesce(F.sum("c").over(inside), F.lit(0))).alias("b"),
        (F.col("_off_s") + F.coalesce(F.sum(F.col("v") * F.col("c")).over(inside), F.lit(0))).alias("s"),
        "n", "t")
    return out


def gini(offsets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Gini of the values behind ``offsets``: (n + 1 - 2 sum of running sums / T) / n.

    With b smaller values and c copies of v, the running sums contribute
    (n + 1) T - sum v (c b + c (c + 1) / 2); 0 when n = 0 or T = 0.
    """
    term = F.col("v").cast("double") * (F.col("c") * F.col("b") + F.col("c") * (F.col("c") + 1) / 2.0)
    agg = offsets.groupBy(*by).agg(F.sum(term).alias("_a"), F.first("n").alias("n"),
                                   F.first("t").alias("t"))
    g = F.when((F.col("n") == 0) | (F.col("t") == 0), F.lit(0.0)).otherwise(
        2.0 * F.col("_a") / (F.col("n").cast("double") * F.col("t")) - (F.col("n") + 1.0) / F.col("n"))
    return agg.select(*by, F.col("n").cast("bigint").alias("n"), g.alias("gini"))


def lorenz_points(offsets: DataFrame, by: Sequence[str], points: int = 2000) -> DataFrame:
    """Lorenz curve sampled at ``points`` positions i = floor(j (n - 1) / (points - 1)).

    Each distinct value covers 0-based positions b .. b + c - 1; the sample
    indices j landing there are generated directly from that range, so no
    join between samples and values is needed.
    """
    p1 = points - 1
    rows = offsets.where((F.col("n") >= 2) & (F.col("t") > 0))
    # Exact integer arithmetic: j covers i in [b, b + c) iff ceil(b p1 / (n-1)) <= j < ceil((b + c) p1 / (n-1)).
    rows = rows.withColumn("_jlo", F.expr(f"(b * {p1} + n - 2) div (n - 1)")) \
               .withColumn("_jhi", F.least(F.expr(f"((b + c) * {p1} + n - 2) div (n - 1) - 1"), F.lit(p1)))
    rows = rows.where(F.col("_jhi") >= F.col("_jlo"))
    exploded = rows.withColumn("j", F.explode(F.sequence("_jlo", "_jhi")))
    exploded = exploded.withColumn("i", F.expr(f"(j * (n - 1)) div {p1}"))
    n1 = F.col("n") - 1
    cum = F.col("s") + (F.col("i") - F.col("b") + 1) * F.col("v")
    return exploded.select(*by, F.col("j").cast("int").alias("j"), "i",
                           (F.col("i") / n1.cast("double")).alias("x"),
                           (cum.cast("double") / F.col("t")).alias("y"))


def top_share(offsets: DataFrame, by: Sequence[str], per: int = 100) -> DataFrame:
    """Percent of the total held by the m = max(1, n div per) largest values.

    The value run that straddles the boundary contributes only the copies
    needed to reach m, so ties at the boundary do not change the sum.
    """
    n = F.col("n")
    m = F.greatest(F.lit(1), F.expr(f"n div {per}")).cast("bigint")
    above = n - F.col("b") - F.col("c")
    take = F.greatest(F.lit(0), F.least(F.col("c"), m - above))
    agg = offsets.groupBy(*by).agg(F.first("n").alias("n"), F.first(m).alias("m"),
                                   F.sum(take * F.col("v")).alias("_top"), F.first("t").alias("t"))
    pct = F.when(F.col("t") == 0, F.lit(0.0)).otherwise(100.0 * F.col("_top") / F.col("t"))
    return agg.select(*by, F.col("n").cast("bigint"), F.col("m").cast("bigint"), pct.alias("pct_top"))
