"""Joins between keyed counts and anchor rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.operators.aggregates import count_by


def flow_balance(df: DataFrame, out_key: str, in_key: str, in_filter: Column | None = None, key: str = "country") -> DataFrame:
    """Counts of rows by ``out_key`` (sent) and ``in_key`` (received) side by
    side, full outer joined on the key value, the missing side 0.

    Both sides are aggregated before the join, so the join sees one row per
    key value, not per record.
    """
    sent = count_by(df, F.col(out_key).alias(key), name="sent")
    received_rows = df if in_filter is None else df.where(in_filter)
    received = count_by(received_rows, F.col(in_key).alias(key), name="received")
    return sent.join(received, key, "full_outer").select(
        key,
        F.coalesce("sent", F.lit(0)).cast("bigint").alias("sent"),
        F.coalesce("received", F.lit(0)).cast("bigint").alias("received"),
    )


def smallest_anchor(df: DataFrame, anchor: Column, keys: list[str]) -> DataFrame:
    """One row with the smallest key tuple among rows matching ``anchor``
    (all keys null when no row matches)."""
    best = df.where(anchor).agg(F.min(F.struct(*keys)).alias("_a"))
    return best.select(*[F.col("_a")[k].alias(k) for k in keys])


def peers_of(df: DataFrame, anchor: Column, keys: list[str]) -> DataFrame:
    """Rows sharing the smallest anchor row's keys, the anchor included.

    The anchor is a single aggregated row, so broadcasting it is bounded.
    """
    best = smallest_anchor(df, anchor, keys)
    return df.join(F.broadcast(best), keys, "left_semi")


def attach_total(df: DataFrame, col: str | None = None, name: str = "total") -> DataFrame:
    """Put the grand total (row count or sum of ``col``) on every row.

    The total is a scalar subquery, computed by its own aggregation and
    handed to every task as a constant.
    """
    expr = F.count(F.lit(1)) if col is None else F.sum(col)
    return df.withColumn(name, df.select(expr).scalar())


# 64 bits each; the whole bitmap takes some 25 MB however many keys there are.
BITMAP_WORDS = 1 << 20


def mark_possible_matches(df: DataFrame, keys: DataFrame, columns: list[str], name: str = "may_match") -> DataFrame:
    """Add whether a row's ``columns`` may equal those of a row of ``keys``, nulls equal to nulls.

    False is certain.  A few other rows pass too, more of them the more keys
    there are, so an exact step has to follow; it then moves few rows.
    """
    hashed = F.xxhash64(*columns)
    bit = F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")
    word = F.pmod(hashed, F.lit(BITMAP_WORDS)).alias("_word")
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bit"))
    marks = keys.select(word, bit.alias("_bit")).groupBy("_word").agg(F.bit_or(one).alias("_bits"))
    held = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return df.select("*", word).join(F.broadcast(marks), "_word", "left").withColumn(name, held).drop("_word", "_bits")


def mark_possible_repeats(df: DataFrame, columns: list[str], name: str = "may_repeat") -> DataFrame:
    """Add whether other rows may have the same ``columns``; false is certain."""
    # Rows are counted by a hash, so only that is shuffled.
    counts = df.groupBy(F.xxhash64(*columns).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    marked = mark_possible_matches(df.withColumn("_hash", F.xxhash64(*columns)), counts, ["_hash"], name)
    return marked.drop("_hash")
