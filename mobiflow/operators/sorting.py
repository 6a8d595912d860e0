"""Ordering and first rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sort_by(df: DataFrame, *keys) -> DataFrame:
    """Ascending sort; text sorts in code-point order ('' before '???' before letters)."""
    return df.orderBy(*keys)


def first_n(df: DataFrame, order: list, n: int) -> DataFrame:
    """First ``n`` rows in key order (a top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)
