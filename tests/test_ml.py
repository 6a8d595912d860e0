"""Learned models: quality on the rows each job scores and on held-out rows."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Window
from pyspark.sql import functions as F

from mobiflow.ml import models, recommender
from mobiflow.plans import ingest
from mobiflow.sources import tables


@pytest.fixture(scope="module")
def m(spark, data_root):
    return ingest.ingest_records(tables.exchange_records(spark, f"{data_root}/sf0.01")).cache()


def _held_out(df):
    return F.pmod(F.xxhash64("source_file", "line_no"), F.lit(5)) == 0


def _mae_ratio(rows, scored):
    positive = rows.where(F.col("grant_amount") > 0)
    mean = positive.agg(F.avg("grant_amount")).first()[0]
    r = positive.join(scored, ["source_file", "line_no"]).agg(
        F.avg(F.abs(F.col("predicted_grant") - F.col("grant_amount"))).alias("mae"),
        F.avg(F.abs(F.lit(mean) - F.col("grant_amount"))).alias("base"),
    ).first()
    return r.mae / r.base


def test_grant_regression_quality(m):
    out = models.grant_regression(m)
    rows = models.grant_rows(m)
    assert out.count() == rows.count()
    assert out.where(F.col("predicted_grant") < 0).count() == 0
    assert _mae_ratio(rows, out) <= 0.75


def test_grant_regression_held_out(m):
    rows = models.grant_rows(m)
    model = models.fit_grant_model(rows.where(~_held_out(rows)))
    test = rows.where(_held_out(rows))
    scored = model.transform(test).select("source_file", "line_no", F.greatest("prediction", F.lit(0.0)).alias("predicted_grant"))
    assert _mae_ratio(test, scored) <= 0.75


def _auc(labelled):
    scored = labelled.withColumn("rp", array_to_vector(F.array(-F.col("p_full"), F.col("p_full"))))
    return BinaryClassificationEvaluator(rawPredictionCol="rp", labelCol="label").evaluate(scored)


def test_full_year_classifier(m):
    out = models.full_year_classifier(m)
    rows = models.full_year_rows(m)
    assert out.count() == rows.count()
    assert out.where((F.col("p_full") < 0) | (F.col("p_full") > 1)).count() == 0
    assert _auc(rows.join(out, ["source_file", "line_no"])) >= 0.65
    held = models.fit_full_year_model(rows.where(~_held_out(rows))).transform(rows.where(_held_out(rows)))
    assert _auc(held.withColumn("p_full", vector_to_array("probability")[1])) >= 0.65


def _recalled(held, recommended):
    return held.join(recommended, ["institution", "host_institution"]).count() / held.count()


def _popular(flows, k):
    """The plain alternative: every sender's ``k`` busiest hosts of all that it has not used."""
    hosts = flows.groupBy("host").agg(F.sum("n").alias("total"))
    new = flows.select("sender").distinct().crossJoin(hosts).join(flows, ["sender", "host"], "left_anti")
    place = F.row_number().over(Window.partitionBy("sender").orderBy(F.desc("total"), "host"))
    return new.withColumn("place", place).where(F.col("place") <= k).select(F.col("sender").alias("institution"), F.col("host").alias("host_institution"))


def _split(m):
    """Rows without one in five flows, and those flows of senders that remain."""
    held = F.pmod(F.xxhash64("host_institution", "home_institution"), F.lit(5)) == 0
    train = m.where(~held)
    new = recommender.exchange_flows(m.where(held)).join(recommender.exchange_flows(train).select("sender").distinct(), "sender")
    return train, new.select(F.col("sender").alias("institution"), F.col("host").alias("host_institution"))


def test_recommended_hosts_are_new_and_complete(m):
    recs = recommender.destination_recommender(m, k=5).cache()
    flows = recommender.exchange_flows(m).cache()
    assert recs.join(flows, (recs.institution == flows.sender) & (recs.host_institution == flows.host)).count() == 0
    per = recs.groupBy("institution").agg(F.count("*").alias("c"), F.max("rank").alias("r")).where("c = 5 and r = 5")
    assert per.count() == flows.select("sender").distinct().count()
    assert recommender.destination_recommender(m.where("false")).count() == 0


def test_recommended_hosts_are_at_least_as_good_as_popular_ones(m):
    train, held = _split(m)
    popular = _popular(recommender.exchange_flows(train), 10)
    assert _recalled(held, recommender.destination_recommender(train)) >= 0.95 * _recalled(held, popular)


def test_recommender_learns_what_countries_prefer(spark):
    draw = random.Random(1)
    rows = []
    for _ in range(6000):
        country = draw.randrange(4)
        # Institutions made up for the test: each country prefers twenty hosts of its own.
        host = draw.randrange(80) if draw.random() < 0.2 else 20 * country + draw.randrange(20)
        rows.append((f"C{country} SENDER{draw.randrange(50):02}", f"H{host:02}"))
    train, held = _split(spark.createDataFrame(rows, "home_institution string, host_institution string").cache())
    flows = recommender.exchange_flows(train).cache()
    found = recommender.destination_recommender(train)
    assert _recalled(held, found) > 1.5 * _recalled(held, _popular(flows, 10))
    # Looking at the starts of two lists gives the best of all hosts.
    strength, all_flows = recommender.learn_strength(flows), flows.collect()
    total = sum(r.n for r in all_flows)
    for sender in sorted({r.sender for r in all_flows})[::40]:
        own = [r for r in all_flows if r.country == sender[:3]]
        scores = {
            host: (sum(r.n for r in own if r.host == host) + strength * sum(r.n for r in all_flows if r.host == host) / total)
            / (sum(r.n for r in own) + strength)
            for host in {r.host for r in all_flows} - {r.host for r in own if r.sender == sender}
        }
        best = sorted((-round(score, 9), host) for host, score in scores.items())[:10]
        assert best == sorted((-round(r.score, 9), r.host_institution) for r in found.where(F.col("institution") == sender).collect())


def test_clusters(m):
    out = models.institution_clusters(m, k=4).cache()
    senders = m.where(F.col("home_institution") != "").select("home_institution").distinct().count()
    assert out.count() == senders
    assert set(r.cluster for r in out.select("cluster").distinct().collect()) <= {0, 1, 2, 3}
    # Members are closer to their cluster's mean grant than to the mean of all.
    squares = F.var_pop("mean_grant") * F.count("*")
    within = out.groupBy("cluster").agg(squares.alias("s")).agg(F.sum("s")).first()[0]
    assert within < 0.85 * out.agg(squares).first()[0]
