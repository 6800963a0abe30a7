"""Major-publisher matching of developer names.

The publisher list is a table of lower-case name patterns, each matched
literally. It enters a plan as a one-row subquery, so every job sees the
table as it is when the job runs, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A "word" character for whole-word matching: any Unicode letter or digit, or '_'.
_WORD_CHAR = r"[\p{L}\p{N}_]"


def _any_of(patterns: Column) -> Column:
    """Regular expression that matches any of the patterns literally; NULL if there are none."""
    literal = F.transform(patterns, lambda p: F.regexp_replace(p, r"([^\p{L}\p{N}\s])", r"\\$1"))
    return F.nullif(F.array_join(literal, "|"), F.lit(""))


def pattern_list(publishers: DataFrame) -> Column:
    """The distinct non-empty patterns of a publisher table, for ``is_major``."""
    pattern = F.lower("pattern")
    return publishers.where(pattern != "").agg(_any_of(F.array_sort(F.collect_set(pattern)))).scalar()


def is_major(developer: str | Column, patterns: Column | list[str], mode: str = "word") -> Column:
    """True when the developer name contains a publisher pattern (case-insensitive).

    ``word``: the characters just before and after the occurrence are absent
    or not word characters (Unicode-aware). ``substring``: anywhere. A NULL
    developer is not major.
    """
    dev = F.lower(F.col(developer) if isinstance(developer, str) else developer)
    if isinstance(patterns, list):
        patterns = _any_of(F.array(*[F.lit(p.lower()) for p in patterns if p]).cast("array<string>"))
    around = {"substring": ("", ""), "word": (f"(?<!{_WORD_CHAR})", f"(?!{_WORD_CHAR})")}
    if mode not in around:
        raise ValueError(f"unknown match mode {mode!r}")
    before, after = around[mode]
    # Unlike rlike, regexp_instr keeps a compiled expression that is no constant from row to row.
    return F.coalesce(F.regexp_instr(dev, F.concat(F.lit(f"{before}(?:"), patterns, F.lit(f"){after}"))) > 0, F.lit(False))
