"""The institution network: who sends students to whom.

Nodes are the distinct non-empty institution codes (sender or host); a
directed edge u -> v carries the number of exchanges from u to v.  Both
algorithms iterate over DataFrames: each round joins and aggregates by node,
so every round is distributed.  Each round's result is written with
``checkpoint()`` to the session's checkpoint folder, which cuts the lineage
and lets a lost executor recompute from the last written state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.operators.aggregates import count_by
from mobiflow.session import checkpoint_root


def institution_nodes(m: DataFrame) -> DataFrame:
    home = m.select(F.col("home_institution").alias("node"))
    host = m.select(F.col("host_institution").alias("node"))
    return home.unionByName(host).where(F.col("node") != "").distinct()


def institution_edges(m: DataFrame) -> DataFrame:
    """(src, dst, w): exchanges from each home institution to each host institution."""
    rows = m.where((F.col("home_institution") != "") & (F.col("host_institution") != ""))
    return count_by(rows, F.col("home_institution").alias("src"), F.col("host_institution").alias("dst"), name="w")


def _nearest_minimum(pairs: DataFrame) -> DataFrame:
    """(u, m): the smallest node among u and its listed neighbours."""
    return pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every neighbour larger than u on the smallest node around u."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        both.join(_nearest_minimum(both), "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang u and its smaller neighbours on the smallest of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = _nearest_minimum(down)
    moved = down.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v"))).where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node, edges
    (src, dst) taken in both directions.

    Alternates large-star and small-star steps, which keep the components and
    turn each into a star around its smallest node.  The rounds grow with the
    logarithm of the component size, also on long chains; the loop ends only
    when a round leaves the links as they were, so labels are always final.
    Each round is checkpointed.  Null ends of edges are ignored.
    """
    checkpoint_root(nodes.sparkSession)
    links = (
        edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
        .checkpoint()
    )
    mark = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        seen = links.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("v", "u"))
        ).first()
        if tuple(seen) == mark:
            break
        mark = tuple(seen)
    centre = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.select("node").join(centre, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def weighted_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    check_every: int = 5,
    max_rounds: int = 2000,
) -> DataFrame:
    """(node, rank): random-walk importance over weighted edges.

    r(v) = (1 - d)/N + d * (sum over u -> v of r(u) * w(u, v) / W(u) + D/N),
    with W(u) the total weight leaving u and D the rank held by nodes without
    outgoing edges (spread evenly).  Power iteration from the uniform vector;
    every ``check_every`` rounds the summed absolute change of the last round
    is measured, and iteration stops below ``tolerance``.  Ranks sum to 1.
    Raises RuntimeError when ``max_rounds`` did not suffice.

    Each round reads only checkpointed tables (the transition table and the
    previous ranks), so no round recomputes earlier ones.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    nodes, edges = nodes.checkpoint(), edges.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = (
        edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    )
    sinks = nodes.join(out_weight.withColumnRenamed("src", "node"), "node", "left_anti").checkpoint()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    for rounds in range(1, max_rounds + 1):
        flow = (
            transitions.join(ranks.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        dangling = ranks.join(sinks, "node").select(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        new = ranks.join(flow, "node", "left").select(
            "node",
            (
                F.lit((1.0 - damping) / n)
                + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling / F.lit(float(n)))
            ).alias("rank"),
        ).checkpoint()
        if rounds % check_every == 0:
            change = (
                new.join(ranks.withColumnRenamed("rank", "before"), "node")
                .agg(F.sum(F.abs(F.col("rank") - F.col("before"))))
                .first()[0]
            )
            if change is not None and change < tolerance:
                return new
        ranks = new
    raise RuntimeError(f"ranks still moved by more than {tolerance} after {max_rounds} rounds")


def institution_rank(m: DataFrame, **kwargs) -> DataFrame:
    nodes = institution_nodes(m)
    return weighted_rank(nodes, institution_edges(m), **kwargs).select(
        F.col("node").alias("institution"), "rank"
    )


def institution_components(m: DataFrame) -> DataFrame:
    checkpoint_root(m.sparkSession)
    nodes, edges = institution_nodes(m).checkpoint(), institution_edges(m).checkpoint()
    return connected_components(nodes, edges).select(
        F.col("node").alias("institution"), "component"
    )
