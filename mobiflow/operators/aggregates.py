"""Counts, totals, means, shares and rates.

All of them aggregate with Spark's partial (map-side) and final hash
aggregation, so a hot key costs one partial row per task before the shuffle.
Shares and rates divide inside the aggregate result, which holds one row per
group, never per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.functions.rounding import round_half_down


# In a table that holds equal rows once, this column says how many each stands for.
EQUAL_ROWS = "equal_rows"


def count_by(df: DataFrame, *keys, name: str = "n") -> DataFrame:
    """Rows per key combination; each counts ``equal_rows`` times if ``df`` has that column."""
    rows = F.sum(EQUAL_ROWS) if EQUAL_ROWS in df.columns else F.count(F.lit(1))
    return df.groupBy(*keys).agg(rows.alias(name))


def grand_total(df: DataFrame, col: str | None = None, name: str = "total") -> DataFrame:
    """One row: the row count, or the sum of ``col``."""
    expr = F.count(F.lit(1)) if col is None else F.sum(col)
    return df.agg(expr.alias(name))


def mean_of(df: DataFrame, col, decimals: int = 3, name: str = "mean") -> DataFrame:
    """One row: the mean of ``col`` skipping nulls, rounded halves toward zero.
    An empty input gives a null mean.  Each row counts ``equal_rows`` times if
    ``df`` has that column."""
    c = F.col(col) if isinstance(col, str) else col
    mean = F.avg(c)
    if EQUAL_ROWS in df.columns:
        mean = F.sum(c * F.col(EQUAL_ROWS)) / F.sum(F.when(c.isNotNull(), F.col(EQUAL_ROWS)))
    return df.agg(round_half_down(mean, decimals).alias(name))


def share_by(df: DataFrame, keys: list, within: list | None = None, decimals: int = 3, name: str = "share") -> DataFrame:
    """Each group's fraction of the rows, optionally within ``within`` groups.

    Counts first, then divides each count by the sum of counts over its
    ``within`` group (a window partitioned by ``within`` over the count
    table).  Without ``within`` the grand total is a scalar subquery over
    the same count table, whose shuffle Spark reuses, so no step gathers the
    groups into one task.
    """
    within = within or []
    counts = count_by(df, *within, *keys)
    if within:
        total = F.sum("n").over(Window.partitionBy(*within))
    else:
        total = counts.select(F.sum("n")).scalar()
    return counts.select(
        *within, *keys, round_half_down(F.col("n") / total, decimals).alias(name)
    )


def rate_by(df: DataFrame, keys: list, flag: Column | str, decimals: int = 3, name: str = "rate") -> DataFrame:
    """Per group, rows where ``flag`` is true over all rows; null flags count as false."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return df.groupBy(*keys).agg(
        round_half_down(F.count_if(F.coalesce(f, F.lit(False))) / F.count(F.lit(1)), decimals).alias(name)
    )
