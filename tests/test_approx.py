"""Approximate aggregates stay within their stated error against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from mobiflow.functions.stay import destination, grant_amount
from mobiflow.plans import approx, ingest
from mobiflow.sources import tables


@pytest.fixture(scope="module")
def m(spark, data_root):
    return ingest.ingest_records(tables.exchange_records(spark, f"{data_root}/sf0.01")).cache()


def test_distinct_institutions(m):
    exact = {
        r.country: r
        for r in m.groupBy(F.col("country_of_home_institution").alias("country")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.when(F.col("home_institution") != "", F.col("home_institution"))).alias("senders"),
            F.count_distinct(F.when(F.col("host_institution") != "", F.col("host_institution"))).alias("hosts"),
        ).collect()
    }
    got = approx.approx_distinct_institutions(m).collect()
    assert {r.country for r in got} == set(exact)
    for r in got:
        e = exact[r.country]
        assert r.rows == e.rows
        for col in ("senders", "hosts"):
            want, est = e[col], r[col]
            assert abs(est - want) <= (2 if want < 40 else 0.05 * want), (r.country, col, est, want)


def _rank_ok(values, v, q):
    n = len(values)
    k = math.ceil(q * n)
    e = 0.01 * n + 1
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return v in values and below - e < k <= at_most + e


def test_age_quantiles(m):
    ages = {}
    for r in m.where(F.col("age") > 0).select("country_of_home_institution", "age").collect():
        ages.setdefault(r[0], []).append(r[1])
    got = approx.approx_age_quantiles(m).collect()
    assert {r.country for r in got} == set(ages)
    for r in got:
        vals = ages[r.country]
        assert r.n_ages == len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, v, q), (r.country, q, v)


def test_grant_quantiles(m):
    grants = {}
    rows = m.where(F.col("mobility_type").isin("S", "P")).select(destination().alias("d"), grant_amount().alias("g"))
    for r in rows.where(F.col("d").isNotNull()).collect():
        grants.setdefault(r.d, []).append(r.g)
    got = approx.approx_grant_quantiles(m).collect()
    assert {r.destination for r in got} == set(grants)
    for r in got:
        vals = grants[r.destination]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9), r


def test_top_hosts(m):
    counts = dict(
        map(tuple, m.where(F.col("host_institution") != "").groupBy("host_institution").count().collect())
    )
    total = sum(counts.values())
    got = dict(map(tuple, approx.approx_top_host_institutions(m).collect()))
    for host, n in counts.items():
        if n >= 0.01 * total:
            assert host in got
        if n < 0.009 * total:
            assert host not in got
    for host, est in got.items():
        assert abs(est - counts[host]) <= 0.001 * total


def test_stay_length_distribution(m):
    from mobiflow.functions.stay import stay_length
    from mobiflow.plans import breakdowns

    lengths = {}
    rows = m.where(F.col("mobility_type").isin("S", "P")).select(
        destination().alias("d"), "mobility_type", stay_length().alias("x")
    )
    for r in rows.where(F.col("d").isNotNull() & (F.col("x") > 0)).collect():
        lengths.setdefault((r.d, r.mobility_type), []).append(r.x)
    got = breakdowns.stay_length_distribution(m).collect()
    assert {(r.destination, r.mobility_type) for r in got} == set(lengths)
    for r in got:
        vals = lengths[(r.destination, r.mobility_type)]
        assert r.n == len(vals)
        assert abs(r.mean_length - sum(vals) / len(vals)) <= 0.0005 + 1e-9
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, v, q), (r, q)
