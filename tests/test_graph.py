"""Network jobs against direct computations on small graphs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mobiflow.graph import network
from mobiflow.plans import ingest
from mobiflow.sources import tables


def _graph(spark, edges, extra_nodes=()):
    e = spark.createDataFrame(edges, "src string, dst string, w long")
    names = sorted({a for a, b, _ in edges} | {b for a, b, _ in edges} | set(extra_nodes))
    n = spark.createDataFrame([(x,) for x in names], "node string")
    return n, e, names


def _dense_rank(names, edges, d=0.85):
    idx = {x: i for i, x in enumerate(names)}
    n = len(names)
    out = np.zeros(n)
    for a, _, w in edges:
        out[idx[a]] += w
    M = np.zeros((n, n))
    for a, b, w in edges:
        M[idx[b], idx[a]] += w / out[idx[a]]
    sink = (out == 0).astype(float)
    A = np.eye(n) - d * (M + np.outer(np.ones(n), sink) / n)
    return dict(zip(names, np.linalg.solve(A, np.full(n, (1 - d) / n))))


def test_rank_matches_linear_solve(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("d", "a", 5), ("b", "e", 2)]
    nodes, e, names = _graph(spark, edges, extra_nodes=["z"])
    got = dict(map(tuple, network.weighted_rank(nodes, e).collect()))
    want = _dense_rank(names, edges)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in names:
        assert abs(got[k] - want[k]) < 1e-10, k


def test_components(spark):
    edges = [("b", "a", 1), ("c", "b", 1), ("x", "y", 2), ("y", "y", 1), ("q", "p", 1), ("r", "q", 1), ("s", "r", 1)]
    nodes, e, names = _graph(spark, edges, extra_nodes=["lonely"])
    got = dict(map(tuple, network.connected_components(nodes, e).collect()))
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "p": "p", "q": "p", "r": "p", "s": "p",
                   "lonely": "lonely"}


def test_components_of_a_long_chain(spark):
    order = [(i * 37) % 101 for i in range(101)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    nodes = spark.range(102).withColumnRenamed("id", "node")
    got = dict(map(tuple, network.connected_components(nodes, edges).collect()))
    assert got == {**{i: 0 for i in range(101)}, 101: 101}


def test_rank_without_convergence_is_an_error(spark):
    nodes, e, _ = _graph(spark, [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1)], extra_nodes=[])
    with pytest.raises(RuntimeError, match="after 5 rounds"):
        network.weighted_rank(nodes, e, max_rounds=5)


def test_institution_rank_on_tables(spark, data_root):
    m = ingest.ingest_records(tables.exchange_records(spark, f"{data_root}/sf0.001"))
    ranks = network.institution_rank(m)
    edges = network.institution_edges(m).collect()
    names = [r.node for r in network.institution_nodes(m).collect()]
    want = _dense_rank(sorted(names), [(r.src, r.dst, r.w) for r in edges])
    got = dict(map(tuple, ranks.collect()))
    assert set(got) == set(names)
    assert max(abs(got[k] - want[k]) for k in names) < 1e-10
    comps = network.institution_components(m)
    assert comps.count() == len(names)
    assert comps.where(F.col("component") > F.col("institution")).count() == 0
