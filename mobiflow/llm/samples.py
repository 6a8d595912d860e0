"""Folds and bounded training samples by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def sample_per_value(rows: DataFrame, column: str, limit: int) -> DataFrame:
    """At most ``limit`` rows for each value of ``column``, chosen by a hash of
    ``doc_id``, so that the choice does not depend on order or partitions."""
    order = Window.partitionBy(column).orderBy(F.xxhash64("doc_id"), "doc_id")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit).drop("place")


def near_the_start(column: str, counts: dict, limit: int) -> Column:
    """Keeps about twice ``limit`` rows of each value, those that ``sample_per_value`` takes first.

    ``counts`` holds the rows of each value.  Filtering by it leaves little to
    sort, however many rows have one value.
    """
    kept = F.lit(False)
    for value, count in counts.items():
        last = min(2**64 - 1, 2**64 * 2 * (limit + 50) // count) - 2**63
        kept = kept | ((F.col(column) == value) & (F.xxhash64("doc_id") <= last))
    return kept
