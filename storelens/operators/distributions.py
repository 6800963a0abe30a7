"""Distribution operators: histograms, bands, quantiles, box statistics, densities.

Quantiles are exact (``percentile``, linear interpolation between closest
ranks) unless the operator says approximate. Exact percentiles keep a
value -> count map per group, which is small for install floors and scores;
for columns with many distinct values, use ``approx_quantiles``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import band, col


def equal_width_histogram(df: DataFrame, value: str | Column, bins: int,
                          by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins from min to max of ``value`` per group; the maximum goes to the last bin.

    Bin b (1..bins) holds x with floor((x - lo) / width) + 1 = b; when all
    values are equal they are all in bin 1. Every bin is returned, empty ones
    with n 0. Columns: *by, bin, bin_lo, bin_hi, n.
    """
    by = list(by)
    x = col(value).cast("double")
    rows = df.select(*by, x.alias("_x")).where(F.col("_x").isNotNull())
    if not by:
        rows = rows.withColumn("_all", F.lit(0))
        keys = ["_all"]
    else:
        keys = by
    bounds = rows.groupBy(*keys).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    bounds = bounds.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    raw_bin = F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")) + 1
    # One bounds row per group (a handful of groups, or one): always a broadcast,
    # never a shuffle that would send every row of a group to one task.
    binned = (rows.join(F.broadcast(bounds), keys)
                  .withColumn("bin", F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
                              .otherwise(F.least(raw_bin, F.lit(bins))).cast("int")))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = (grid.join(counts, keys + ["bin"], "left")
               .select(*keys, "bin",
                       (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
                       (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
                       F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
    return out.drop("_all") if not by else out


def label_grid(labels: Sequence[str], name: str) -> Column:
    """Generator input: one struct per label with its 1-based order."""
    return F.array(*[F.struct(F.lit(lab).alias(name), F.lit(i).cast("int").alias(f"{name}_order"))
                     for i, lab in enumerate(labels, 1)])


def banded_counts(df: DataFrame, value: str | Column, edges: Sequence, labels: Sequence[str],
                  closed: str, name: str = "band", by: Sequence[str] = ()) -> DataFrame:
    """Rows per labelled band, every band kept (empty ones with n 0)."""
    labelled = df.withColumn(name, band(value, edges, labels, closed))
    counts = labelled.where(F.col(name).isNotNull()).groupBy(*by, name).agg(
        F.count(F.lit(1)).alias("n"))
    if by:
        grid = df.select(*by).distinct().select(*by, F.inline(label_grid(labels, name)))
    else:
        grid = df.sparkSession.range(1).select(F.inline(label_grid(labels, name)))
    return (grid.join(counts, list(by) + [name], "left")
                .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")))


def quartiles(df: DataFrame, value: str | Column, by: Sequence[str] = (),
              probs: Sequence[float] = (0.25, 0.5, 0.75),
              names: Sequence[str] = ("q1", "median", "q3")) -> DataFrame:
    """Exact interpolated percentiles of ``value`` per group, with n."""
    x = col(value).cast("double")
    rows = df.select(*by, x.alias("_x")).where(F.col("_x").isNotNull())
    agg = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                F.percentile("_x", list(probs)).alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def box_stats(df: DataFrame, value: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, whiskers (most extreme values within 1.5 IQR) and outlier count per group."""
    by = list(by)
    x = col(value).cast("double")
    rows = df.select(*by, x.alias("_x")).where(F.col("_x").isNotNull())
    if not by:
        rows = rows.withColumn("_all", F.lit(0))
    keys = by or ["_all"]
    q = quartiles(rows, "_x", keys).withColumn("iqr", F.col("q3") - F.col("q1"))
    fence_lo = F.col("q1") - 1.5 * F.col("iqr")
    fence_hi = F.col("q3") + 1.5 * F.col("iqr")
    joined = rows.join(q.select(*keys, "q1", "q3", "iqr"), keys)
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(F.col("_x") >= fence_lo, F.col("_x"))).alias("whisker_lo"),
        F.max(F.when(F.col("_x") <= fence_hi, F.col("_x"))).alias("whisker_hi"))
    joined = joined.join(whiskers, keys)
    outliers = joined.groupBy(*keys).agg(F.count_if(
        (F.col("_x") < F.col("whisker_lo")) | (F.col("_x") > F.col("whisker_hi"))).alias("n_outliers"))
    out = q.join(whiskers, keys).join(outliers, keys)
    out = out.select(*keys, "n", "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi",
                     F.col("n_outliers").cast("bigint"))
    return out.drop("_all") if not by else out


def gaussian_density(df: DataFrame, value: str, by: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid, Scott's bandwidth.

    h = s * n^(-1/5); grid from min - 3h to max + 3h inclusive. The sum over
    observations runs over (group, value) frequencies: each distinct value
    contributes its count times the kernel at every grid point, and the
    partial sums are combined map-side, so the shuffle carries at most
    ``points`` rows per group and partition. Groups with n < 2 or s = 0 give
    no rows.
    """
    x = df.select(by, F.col(value).cast("double").alias("_x")).where(
        F.col("_x").isNotNull() & F.col(by).isNotNull())
    params = (x.groupBy(by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"),
                                F.min("_x").alias("_mn"), F.max("_x").alias("_mx"))
               .where((F.col("_n") >= 2) & (F.col("_s") > 0))
               .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
               .withColumn("_lo", F.col("_mn") - 3 * F.col("_h"))
               .withColumn("_step", (F.col("_mx") + 3 * F.col("_h") - F.col("_lo")) / F.lit(points - 1)))
    freq = x.groupBy(by, "_x").agg(F.count(F.lit(1)).alias("_c"))
    per_value = freq.join(params.select(by, "_h", "_lo", "_step"), by)
    kernel = F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda j: F.col("_c") * F.exp(-0.5 * F.pow(
            (F.col("_lo") + j * F.col("_step") - F.col("_x")) / F.col("_h"), 2)))
    contrib = per_value.select(by, F.posexplode(kernel).alias("_j", "_k"))
    sums = contrib.groupBy(by, "_j").agg(F.sum("_k").alias("_sum"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return (sums.join(params, by)
                .select(by, (F.col("_j") + 1).cast("int").alias("point"),
                        F.when(F.col("_j") == points - 1, F.col("_mx") + 3 * F.col("_h"))
                        .otherwise(F.col("_lo") + F.col("_j") * F.col("_step")).alias("grid_x"),
                        (F.col("_sum") / norm).alias("density")))


def approx_quantiles(df: DataFrame, value: str, by: Sequence[str], probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (rank error about n / accuracy), exact n.

    Each reported value is a value of the column. Memory per group is
    bounded by ``accuracy`` instead of the number of distinct values.
    """
    rows = df.where(F.col(value).isNotNull())
    agg = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def share_within(df: DataFrame, count_col: str, by: Sequence[str] = (), name: str = "pct",
                 scale: float = 100.0) -> Column:
    """Column: ``scale`` x count / group total over aggregated rows."""
    w = Window.partitionBy(*by)
    return F.lit(scale) * F.col(count_col) / F.sum(count_col).over(w)
