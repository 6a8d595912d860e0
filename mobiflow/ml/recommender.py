"""Host institutions that a sending institution has not used yet, best first.

A host's score is its share of the exchanges from the sender's country, drawn
towards its share of all exchanges.  How strongly is learned from the data:
held-out flows pick the strength under which they are likeliest, so country
preferences count only as far as they predict new partnerships.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.operators.ordering import number_rows
from mobiflow.session import checkpoint_root

# Exchanges that the overall shares weigh as much as; the weakest to the strongest pull.
STRENGTHS = [10.0**k for k in range(1, 7)]
# One in so many flows is held out to choose the strength.
FOLDS = 5
# Texts that stand for no institution.
NO_INSTITUTION = ["", "???"]
EVERYWHERE = "*"


def exchange_flows(m: DataFrame) -> DataFrame:
    """(sender, country, host, n): exchanges between two known institutions.

    The country is the one that starts the sender's code.
    """
    known = ~F.col("home_institution").isin(NO_INSTITUTION) & ~F.col("host_institution").isin(NO_INSTITUTION)
    counts = m.where(known).groupBy(F.col("home_institution").alias("sender"), F.col("host_institution").alias("host"))
    return counts.agg(F.count(F.lit(1)).alias("n")).withColumn("country", F.substring("sender", 1, 3))


def _score(strength: float) -> Column:
    return (F.coalesce("seen", F.lit(0)) + strength * F.col("share")) / (F.col("sent") + strength)


def host_shares(flows: DataFrame) -> DataFrame:
    """(host, share): each host's part of all exchanges."""
    total = flows.agg(F.sum("n")).first()[0]
    return flows.groupBy("host").agg((F.sum("n") / F.lit(total)).alias("share"))


def _with_counts(pairs: DataFrame, flows: DataFrame) -> DataFrame:
    """Add to (country, host) pairs what ``_score`` needs; hosts without flows go."""
    seen = flows.groupBy("country", "host").agg(F.sum("n").alias("seen"))
    sent = flows.groupBy("country").agg(F.sum("n").alias("sent"))
    return pairs.join(host_shares(flows), "host").join(sent, "country").join(seen, ["country", "host"], "left")


def learn_strength(flows: DataFrame) -> float:
    """The strength under which held-out flows are likeliest; without any, the greatest."""
    held = F.pmod(F.xxhash64("sender", "host"), F.lit(FOLDS)) == 0
    new = _with_counts(flows.where(held).select("country", "host"), flows.where(~held))
    found = new.agg(*(F.sum(F.log(_score(s))).alias(str(s)) for s in STRENGTHS)).first()
    return max(STRENGTHS, key=lambda s: (-math.inf if found[str(s)] is None else found[str(s)], s))


def destination_recommender(m: DataFrame, k: int = 10) -> DataFrame:
    """(institution, host_institution, score, rank): the ``k`` best new hosts of each sender.

    Every sender looks only at the first ``k`` hosts, and as many more as it
    has used, of two lists: the hosts of its country and those of all.  No
    other host can be among its best, so the work grows with the flows and
    not with all pairs of institutions.  Equal scores are ranked by code.
    """
    checkpoint_root(m.sparkSession)
    flows = exchange_flows(m).checkpoint()
    strength = learn_strength(flows)
    of_country = _with_counts(flows.select("country", "host").distinct(), flows)
    lists = of_country.select("country", "host", (-_score(strength)).alias("order")).unionByName(
        host_shares(flows).select(F.lit(EVERYWHERE).alias("country"), "host", (-F.col("share")).alias("order"))
    )
    places = number_rows(lists, ["country"], ["order", "host"], "place").select(F.col("country").alias("list"), "host", "place")
    senders = flows.groupBy("sender", "country").agg(F.count(F.lit(1)).alias("used"))
    wanted = senders.select(
        "sender", "country", F.explode(F.array("country", F.lit(EVERYWHERE))).alias("list"), (F.col("used") + k).alias("last")
    ).withColumn("place", F.explode(F.sequence(F.lit(1).cast("long"), "last")))
    offered = wanted.join(places, ["list", "place"]).select("sender", "country", "host").distinct()
    fresh = offered.join(flows.select("sender", "host"), ["sender", "host"], "left_anti")
    scored = _with_counts(fresh, flows).select("sender", "host", _score(strength).alias("score"))
    best = Window.partitionBy("sender").orderBy(F.desc("score"), "host")
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select(F.col("sender").alias("institution"), F.col("host").alias("host_institution"), "score", "rank")
    )
