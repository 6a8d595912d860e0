"""Set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_inputs(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
