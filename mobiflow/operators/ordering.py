"""Row numbers in sorted order for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.session import checkpoint_root


def number_rows(df: DataFrame, keys: list[str], order: list[str], name: str = "row_no") -> DataFrame:
    """Add each row's number, from 1, within its group of non-null ``keys`` in ascending ``order``.

    The rows are range-partitioned, so a large group is spread over many tasks.
    Each partition numbers its own rows, and counts per partition and group
    give the numbers to start from.  The sorted rows are checkpointed, since a
    second sort could cut the ranges elsewhere.
    """
    checkpoint_root(df.sparkSession)
    place, part = F.monotonically_increasing_id(), F.shiftright("_place", 33)
    ranged = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    placed = ranged.withColumn("_place", place).withColumn("_part", part).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*keys, "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    parts = parts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    number = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return placed.join(parts, [*keys, "_part"]).withColumn(name, number).drop("_part", "_place", "_first", "_before")
