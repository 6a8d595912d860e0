"""Window operators over aggregated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys: list[str], measure: str, ties: str = "all", tiebreak: list[str] | None = None) -> DataFrame:
    """Rows at their group's maximum ``measure``.

    ``ties='all'`` keeps every row at the maximum; ``ties='first'`` keeps one,
    the smallest by ``tiebreak`` columns.  Spark plans the rank filter as a
    group limit before the shuffle-side sort.
    """
    if ties == "all":
        order, fn = [F.col(measure).desc()], F.rank()
    else:
        order, fn = [F.col(measure).desc()] + [F.col(c).asc() for c in (tiebreak or [])], F.row_number()
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_r", fn.over(w)).where(F.col("_r") == 1).drop("_r")


def rank_within(df: DataFrame, keys: list[str], measure: str, k: int, name: str = "rank") -> DataFrame:
    """Rows whose competition rank (1 + number of larger values in the
    group) is at most ``k``; ties share a rank."""
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.rank().over(w).cast("int")).where(F.col(name) <= k)
