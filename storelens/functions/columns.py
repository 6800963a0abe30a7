"""Column-level building blocks shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag01(c: str | Column) -> Column:
    """0/1 integer flag as a boolean: 1 true, 0 false, anything else NULL."""
    c = col(c)
    return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))


def frac_true(c: str | Column) -> Column:
    """Aggregate: fraction of true among non-NULL boolean values."""
    return F.avg(col(c).cast("double"))


def pct_true(c: str | Column) -> Column:
    """Aggregate: percent of true among non-NULL boolean values."""
    return F.avg(col(c).cast("double")) * 100.0


def count_true(c: str | Column) -> Column:
    return F.count_if(F.coalesce(col(c), F.lit(False)))


def log10p1(c: str | Column) -> Column:
    return F.log10(col(c).cast("double") + F.lit(1.0))


def round_half_even(c: Column, digits: int = 1) -> Column:
    return F.bround(c, digits)


def band(c: str | Column, edges: Sequence[float], labels: Sequence[str],
         closed: str = "left") -> Column:
    """Label of the bin of ``c``; bins are (edges[i], edges[i+1]] or [edges[i], edges[i+1]).

    ``len(labels) == len(edges) - 1``; an edge of ``None`` is unbounded.
    Values outside every bin and NULL give NULL.
    """
    c = col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        if closed == "left":
            cond = F.lit(True) if lo is None else (c >= F.lit(lo))
            if hi is not None:
                cond = cond & (c < F.lit(hi))
        else:
            cond = F.lit(True) if lo is None else (c > F.lit(lo))
            if hi is not None:
                cond = cond & (c <= F.lit(hi))
        cond = c.isNotNull() & cond
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_order(c: str | Column, labels: Sequence[str]) -> Column:
    """1-based position of a band label in ``labels``."""
    c = col(c)
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(c == label, F.lit(i)) if expr is None else expr.when(c == label, F.lit(i))
    return expr


# Install bands of min_installs, left-closed: [0, 1K), [1K, 10K), ... [100M, inf).
INSTALL_BAND_LABELS = ["<1K", "1K-10K", "10K-100K", "100K-1M", "1M-10M", "10M-100M", "100M+"]
INSTALL_BAND_EDGES = [0, 1_000, 10_000, 100_000, 1_000_000, 10_000_000, 100_000_000, None]


def install_band(c: str | Column) -> Column:
    return band(c, INSTALL_BAND_EDGES, INSTALL_BAND_LABELS, closed="left")


# The five monetization models, in rule order.
MODEL_LABELS = ["Paid Premium", "Hybrid (Ads + IAP)", "Ad-Supported Only", "IAP Only",
                "Purely Free"]


def monetization_model(free: str | Column, ads: str | Column, iap: str | Column) -> Column:
    """First match: not free, ads and IAP, ads only, IAP only, else purely free.

    NULL ads or IAP count as false; NULL ``free`` gives NULL.
    """
    free, ads, iap = col(free), F.coalesce(col(ads), F.lit(False)), F.coalesce(col(iap), F.lit(False))
    return (F.when(free.isNull(), F.lit(None).cast("string"))
            .when(~free, F.lit(MODEL_LABELS[0]))
            .when(ads & iap, F.lit(MODEL_LABELS[1]))
            .when(ads, F.lit(MODEL_LABELS[2]))
            .when(iap, F.lit(MODEL_LABELS[3]))
            .otherwise(F.lit(MODEL_LABELS[4])))


# Estimated build effort of a direct clone, by genre.
EFFORT_LOW_GENRES = ["Tools", "Utilities", "Personalization", "Weather"]
EFFORT_MEDIUM_GENRES = ["Productivity", "Finance", "Photography", "Health & Fitness"]
EFFORT_LEVELS = ["LOW", "MEDIUM", "HIGH"]


def build_effort(genre: str | Column) -> Column:
    g = col(genre)
    return (F.when(g.isin(*EFFORT_LOW_GENRES), F.lit("LOW"))
            .when(g.isin(*EFFORT_MEDIUM_GENRES), F.lit("MEDIUM"))
            .otherwise(F.lit("HIGH")))


def joined_key(*cols: str | Column) -> Column:
    """Cols joined by '|' with NULL written as an empty string.

    ``concat_ws`` alone would skip NULLs and shift the positions, so every part
    is coalesced first.
    """
    return F.concat_ws("|", *[F.coalesce(col(c).cast("string"), F.lit("")) for c in cols])


def signal_key() -> Column:
    """Discovery signal key: app, source, country, category, keyword, collection, rank.

    A NULL or 0 rank is written as an empty string.
    """
    rank = F.when(F.col("chart_rank").isNull() | (F.col("chart_rank") == 0), F.lit(None)) \
        .otherwise(F.col("chart_rank").cast("string"))
    return joined_key("app_id", "source", "country", "category", "keyword", "collection", rank)


def task_key() -> Column:
    """Crawl target key: source, country, category, keyword, collection."""
    return joined_key("source", "country", "category", "keyword", "collection")


def scaled_by_group(c: str | Column, *partition: str) -> Column:
    """Min-max scaling over the rows of a group: (v - min) / (max - min), 0 when constant, NULL stays NULL.

    Meant for aggregated rows (genres, developers of one list); the window has
    one partition per group.
    """
    c = col(c)
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    lo, hi = F.min(c).over(w), F.max(c).over(w)
    return F.when(c.isNull(), F.lit(None).cast("double")) \
        .when(hi == lo, F.lit(0.0)).otherwise((c - lo) / (hi - lo))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Aggregate: Pearson r over rows where both are non-NULL; NULL if undefined.

    Undefined means fewer than two rows or a constant side. The built-in ``corr``
    is avoided because it fails on a zero deviation under ANSI mode.
    """
    x, y = col(x).cast("double"), col(y).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    return F.when((sx == 0) | (sy == 0), F.lit(None).cast("double")) \
        .otherwise(F.try_divide(F.covar_samp(xs, ys), sx * sy))


def rank_by(*order: Column, partition: Sequence[str] = ()) -> Column:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else \
        Window.partitionBy().orderBy(*order)
    return F.row_number().over(w).cast("int")


def utc_date(time: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def folded(text: str | Column) -> Column:
    """Text in lower case without white space at its ends, Unicode included; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(text, r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+\z", "")), F.lit(""))
