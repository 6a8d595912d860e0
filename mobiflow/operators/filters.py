"""Projections and row filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.functions.codes import COUNTRY_CODE_PATTERN


def project_columns(df: DataFrame, *keep: str, **derived: Column) -> DataFrame:
    """Keep the named columns and add derived ones (name=expression)."""
    cols = list(keep) or df.columns
    return df.select(*cols, *[e.alias(n) for n, e in derived.items()])


def equals_all(values: dict) -> Column:
    """Conjunction of column equalities; a null never matches."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & F.col(name).isNotNull() & (F.col(name) == F.lit(value))
    return cond


def filter_equals(df: DataFrame, values: dict | None = None, **more) -> DataFrame:
    """Keep rows whose columns equal the given values exactly."""
    return df.where(equals_all({**(values or {}), **more}))


def filter_prefix(df: DataFrame, col: str, prefix: str, offset: int = 0) -> DataFrame:
    """Case-sensitive prefix test, optionally after skipping ``offset`` characters."""
    text = F.col(col) if offset == 0 else F.substring(F.col(col), offset + 1, 1 << 30)
    return df.where(text.startswith(prefix))


def filter_pattern(df: DataFrame, col: str, pattern: str = COUNTRY_CODE_PATTERN) -> DataFrame:
    """Keep rows whose text matches an anchored pattern (well-formed codes by default)."""
    return df.where(F.col(col).rlike(pattern))


def filter_present(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null or ''."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c).cast("string") != "")
    return df.where(cond)


def filter_positive(df: DataFrame, col: str) -> DataFrame:
    """Drop null, zero and negative measures."""
    return df.where(F.col(col) > 0)


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls with defaults per column (0, False, '')."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
