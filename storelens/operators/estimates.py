"""Chances learned from the shares of comparable rows, never from a row's own group."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import col
from storelens.session import cut_lineage

FOLDS = 5
#: Rows with the overall share that are added to every cell, so that small cells say little.
PRIOR_ROWS = 5


def fine_band(value: str | Column) -> Column:
    """Bands about a tenth wide relative to the value; small whole numbers keep bands of their own."""
    return F.round(F.log2(F.greatest(col(value), F.lit(0)) + 1) * 8)


def _cell(names: tuple[str, ...], features: dict[str, str]) -> str:
    """SQL for the values of ``names``, as one key of the same type for all choices of features."""
    return "struct(" + ", ".join(f"{c if c in names else 'NULL'}::{kind} AS {c}" for c, kind in features.items()) + ")"


def _others(count: str, *folds: int) -> str:
    """SQL for a cell's count without some folds."""
    return "(" + " + ".join(f"{count}{k}" for k in range(FOLDS) if k not in folds) + ")"


def _share(overall: float, *folds: int) -> str:
    """SQL for a cell's share without some folds, drawn towards the overall share."""
    return f"(({_others('hits', *folds)} + {PRIOR_ROWS * overall!r}D) / ({_others('n', *folds)} + {PRIOR_ROWS}))"


def with_chance(rows: DataFrame, outcome: str, group: Column, features: list[str]) -> DataFrame:
    """Adds ``chance``: the estimated probability that the boolean ``outcome`` holds.

    It is the share among rows that agree in the one or two ``features`` that predict
    best, or the overall share if none predicts. Features need few distinct values. All
    rows of a ``group`` are in one of five folds, and whatever is used for a fold, the
    choice of features included, comes from the other folds alone.
    """
    rows = rows.withColumn("_fold", F.pmod(F.xxhash64(group), F.lit(FOLDS)).cast("int"))
    kinds = {c: rows.schema[c].dataType.simpleString() for c in features}
    profiles = rows.groupBy("_fold", *features).agg(F.count(F.lit(1)).alias("n"), F.count_if(outcome).alias("hits"))
    choices = [names for size in range(3) for names in combinations(features, size)]
    split = profiles.select("_fold", "n", "hits", F.explode(F.array(*(
        F.expr(f"struct({k} AS choice, {_cell(names, kinds)} AS cell)") for k, names in enumerate(choices)))).alias("at"))
    by_fold = [F.sum(F.when(F.col("_fold") == k, F.col(c)).otherwise(0)).alias(f"{c}{k}") for c in ("n", "hits") for k in range(FOLDS)]
    cells = cut_lineage(split.groupBy("at.choice", "at.cell").agg(*by_fold))

    # One row, then one row per choice of features: both have a fixed size.
    totals = cells.where("choice = 0").first()
    without = lambda c, folds: sum(totals[f"{c}{k}"] for k in range(FOLDS) if k not in folds) if totals else 0
    overall = lambda *folds: (without("hits", folds) + 0.5) / (without("n", folds) + 1)

    def loss(fold: int) -> Column:
        """How badly a choice predicts each other fold from the rest, in log loss."""
        parts = []
        for tried in set(range(FOLDS)) - {fold}:
            share = _share(overall(fold, tried), fold, tried)
            parts.append(f"hits{tried} * ln({share}) + (n{tried} - hits{tried}) * ln(1 - {share})")
        return F.expr(f"-sum({' + '.join(parts)})").alias(f"loss{fold}")

    losses = cells.groupBy("choice").agg(*map(loss, range(FOLDS))).collect()
    best = [min(losses, key=lambda r: (r[f"loss{k}"], r.choice)).choice if losses else 0 for k in range(FOLDS)]
    learned = [F.struct(F.lit(k).alias("_fold"), F.lit(best[k]).alias("best"), F.expr(_share(overall(k), k)).alias("chance")) for k in range(FOLDS)]
    shares = cells.select("choice", F.col("cell").alias("_cell"), F.inline(F.array(*learned))).where("choice = best").drop("choice", "best")
    own = F.coalesce(*(F.when(F.col("_fold") == k, F.expr(_cell(choices[best[k]], kinds))) for k in range(FOLDS)))
    return rows.withColumn("_cell", own).join(shares, ["_fold", "_cell"]).drop("_fold", "_cell")
