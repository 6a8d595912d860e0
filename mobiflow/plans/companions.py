"""Companion counts for many anchor requests at once.

A request names a reference student by age and by the start of two codes:
for country companions the institution codes from their 4th character, for
university companions the university keys.  Among matching rows (anchors)
the smallest pair (home, host) of countries or keys is taken, and the answer
is the number of rows sharing that pair.

Plan, all distributed:

1. one aggregation collapses the records to distinct (age, home code,
   host code, pair) combinations with their row counts; it is written to
   the checkpoint folder, and both following steps read that table;
2. pair counts: rows per (home, host) pair, summed from step 1;
   anchor candidates: distinct (age, home text, host text) with the
   smallest pair each;
3. the prefix match becomes an equi-join: each candidate is expanded into
   those prefixes of its home text whose lengths the requests use and joined
   on (age, prefix) with the distinct request contents, then filtered on the
   host prefix;
4. smallest pair per request content, joined to its count, joined back to
   every request id (equal contents share one computation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.functions.codes import code_tail, institution_key
from mobiflow.plans.reports import HOME, HOST
from mobiflow.session import checkpoint_root

REQUEST_KEYS = ["home_code", "host_code", "age"]


def _answer(requests: DataFrame, candidates: DataFrame, counts: DataFrame) -> DataFrame:
    asks = requests.where(F.col("age").isNotNull()).select(*REQUEST_KEYS).distinct()
    lengths = asks.select(F.collect_set(F.length("home_code"))).scalar()
    sized = candidates.withColumn("_lengths", lengths).withColumn("_length", F.explode("_lengths"))
    expanded = sized.where(F.col("_length") <= F.length("home_text")).select(
        F.col("age").alias("_age"), "host_text", "best", F.left("home_text", F.col("_length")).alias("_prefix")
    )
    matched = asks.join(
        expanded, (asks["age"] == expanded["_age"]) & (asks["home_code"] == expanded["_prefix"]), "inner"
    ).where(F.col("host_text").startswith(F.col("host_code")))
    best = matched.groupBy(*REQUEST_KEYS).agg(F.min("best").alias("best"))
    answered = best.join(
        counts, (best["best"]["home"] == counts["home"]) & (best["best"]["host"] == counts["host"]), "inner"
    ).select(*REQUEST_KEYS, "n")
    return requests.join(answered, REQUEST_KEYS, "left").select(
        "request_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def _combinations(m: DataFrame, home_text: Column, host_text: Column, home: Column, host: Column) -> DataFrame:
    checkpoint_root(m.sparkSession)
    combinations = m.groupBy(
        "age",
        home_text.alias("home_text"),
        host_text.alias("host_text"),
        home.alias("home"),
        host.alias("host"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    return combinations.checkpoint()


def _from_combinations(combos: DataFrame) -> tuple[DataFrame, DataFrame]:
    counts = combos.groupBy("home", "host").agg(F.sum("rows").alias("n"))
    candidates = (
        combos.where(F.col("age").isNotNull())
        .groupBy("age", "home_text", "host_text")
        .agg(F.min(F.struct("home", "host")).alias("best"))
    )
    return candidates, counts


def companions_for_requests(m: DataFrame, requests: DataFrame) -> DataFrame:
    """Country companions for every request (request_id, home_code, host_code, age)."""
    combos = _combinations(
        m, code_tail("home_institution"), code_tail("host_institution"), F.col(HOME), F.col(HOST)
    )
    candidates, counts = _from_combinations(combos)
    return _answer(requests, candidates, counts)


def university_companions_for_requests(m: DataFrame, requests: DataFrame) -> DataFrame:
    """University companions for every request, matching on university keys."""
    hk, tk = institution_key("home_institution"), institution_key("host_institution")
    combos = _combinations(m, hk, tk, hk, tk)
    candidates, counts = _from_combinations(combos)
    return _answer(requests, candidates, counts)
