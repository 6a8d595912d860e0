"""Approximate aggregates: distinct counts, percentiles and heavy hitters.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
the Greenwald-Khanna summary behind ``percentile_approx``), so each task
keeps a bounded summary per group and the shuffle moves summaries, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.functions.stay import destination, grant_amount
from mobiflow.plans.reports import HOME

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Percentile accuracy: rank error at most n / ACCURACY.
PERCENTILE_ACCURACY = 10000


def approx_distinct_institutions(m: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per home country: exact rows and estimated distinct non-empty sending
    and host institutions."""
    home, host = F.col("home_institution"), F.col("host_institution")
    return m.groupBy(F.col(HOME).alias("country")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.when(home != "", home), rsd).alias("senders"),
        F.approx_count_distinct(F.when(host != "", host), rsd).alias("hosts"),
    )


def approx_age_quantiles(m: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per home country, over ages above 0: exact count and approximate
    10th, 50th and 90th percentiles (values present in the data)."""
    q = F.percentile_approx("age", [0.1, 0.5, 0.9], accuracy)
    return (
        m.where(F.col("age") > 0)
        .groupBy(F.col(HOME).alias("country"))
        .agg(F.count(F.lit(1)).alias("n_ages"), q.alias("_q"))
        .select(
            "country",
            "n_ages",
            F.col("_q")[0].cast("int").alias("p10"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p90"),
        )
    )


def approx_grant_quantiles(m: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per destination, over study and placement stays (missing grant as 0):
    exact count and approximate median and 90th percentile grant."""
    stays = m.where(F.col("mobility_type").isin("S", "P")).select(
        destination().alias("destination"), grant_amount().alias("grant")
    )
    q = F.percentile_approx("grant", [0.5, 0.9], accuracy)
    return (
        stays.where(F.col("destination").isNotNull())
        .groupBy("destination")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("destination", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_top_host_institutions(m: DataFrame, share: float = 0.01) -> DataFrame:
    """Host institutions holding at least ``share`` of the rows with a
    non-empty host.

    Counts are exact (partial aggregation absorbs the heavy keys, which are
    exactly the hot ones); the grand total is a scalar subquery over the
    count table, so no task gathers all groups.
    """
    hosts = m.where(F.col("host_institution") != "")
    counts = hosts.groupBy("host_institution").agg(F.count(F.lit(1)).alias("n_estimate"))
    total = counts.select(F.sum("n_estimate")).scalar()
    return counts.where(F.col("n_estimate") >= F.lit(share) * total)
