"""Approximate nearest neighbours by multiprobe p-stable hashing.

Every vector is hashed into one bucket of each of several tables by quantised
random projections.  A query visits, besides its own bucket, those neighbours
that most likely hold its nearest vectors, in the order of their estimated
success.  What the visited buckets hold is ranked by exact inner products.

Inner products become distances by adding one component that brings all
vectors to the same length, so vectors of any length can be searched.

How finely the tables divide the vectors is fitted on a bounded sample of
queries whose true neighbours are computed: as finely as their recall allows.
Clustered vectors get small buckets; for vectors without any structure no
hashing separates near from far, and a large share has to be visited.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.session import checkpoint_root

TABLES = 4
PROBES = 60
#: Quantisation step, for vectors scaled to length 1.
WIDTH = 2.4
#: Projections of a table, at most; the recall on sample queries decides.
FUNCTIONS = 16
SAMPLE_QUERIES = 100
RECALL = 0.94
#: Vectors of one bucket handled by one task; larger buckets are dealt over several.
BLOCK = 20_000
#: Index rows searched together by one task.
SHARD_ROWS = 25_000


def perturbations(functions: int, probes: int) -> list[list[int]]:
    """Sets of boundary ranks in the order of their expected squared distance.

    Rank j stands for the j-th nearest of the 2 * functions bucket boundaries
    around a query; the two boundaries of one function exclude each other.
    """
    m = functions
    cost = [j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(1, m + 1)]
    cost += [1 - (2 * m + 1 - j) / (m + 1) + (2 * m + 1 - j) * (2 * m + 2 - j) / (4 * (m + 1) * (m + 2)) for j in range(m + 1, 2 * m + 1)]
    found, heap = [[]], [(cost[0], [0])] if m else []
    while heap and len(found) < probes:
        total, ranks = heapq.heappop(heap)
        if len({min(r, 2 * m - 1 - r) for r in ranks}) == len(ranks):
            found.append(ranks)
        last = ranks[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], [*ranks[:-1], last + 1]))
            heapq.heappush(heap, (total + cost[last + 1], [*ranks, last + 1]))
    return found


class StableHashes:
    """The projections of all tables; ``functions`` of them form a table's key."""

    def __init__(self, dimensions: int, functions: int, longest: float, seed: int = 17):
        draw = np.random.default_rng(seed)
        self.functions, self.longest = functions, longest
        self.directions = draw.normal(size=(dimensions + 1, TABLES * functions))
        self.offsets = draw.uniform(0, 1, TABLES * functions)
        self.codes = draw.integers(1, 2**62, (TABLES, functions), dtype=np.int64) | 1
        self.sets = perturbations(functions, PROBES)

    def positions(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Position on each projection in bucket widths, (vectors, tables, functions)."""
        if query:
            scaled = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            extra = np.zeros(len(vectors))
        else:
            scaled = vectors / self.longest
            extra = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))
        at = np.column_stack([scaled, extra]) @ self.directions / WIDTH + self.offsets
        return at.reshape(len(vectors), TABLES, self.functions)

    def keys(self, buckets: np.ndarray) -> np.ndarray:
        """One integer for each table's bucket coordinates."""
        mixed = (buckets.astype(np.int64) * self.codes).sum(-1) + np.arange(TABLES) * 7_919
        return mixed ^ (mixed >> 31)

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """(vectors, probes * tables) bucket keys to visit."""
        at = self.positions(vectors, True)
        home = np.floor(at)
        down = at - home
        order = np.argsort(np.concatenate([down, 1 - down], axis=-1), axis=-1)
        keys = []
        for ranks in self.sets:
            moved = home.copy()
            for rank in ranks:
                side = order[..., rank]
                step = np.where(side < self.functions, -1, 1)[..., None]
                chosen = np.arange(self.functions) == (side % self.functions)[..., None]
                moved += step * chosen
            keys.append(self.keys(moved))
        return np.concatenate(keys, axis=1)


def usable_vectors(embeddings: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(vec_id, vector, norm) without vectors that are null, empty, zero or
    hold null or non-finite components."""
    vector = F.col(column).cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
    return rows.where("vec_id is not null and vector is not null").where(~bad).withColumn("norm", norm).where("norm > 0")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest found.

    ``embeddings`` and ``queries`` come from ``usable_vectors`` and share
    their ids; a query is not its own neighbour.  Scores are inner products in
    double precision; ties go to the smaller vec_id.  Vectors of another
    length than the most common one take no part.  Queries that find fewer than
    ``k`` vectors search again with half the projections, at last without any,
    where every vector shares one bucket.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    size = F.size("vector").alias("size")
    common = embeddings.groupBy(size).agg(F.count("*").alias("n"), F.max("norm").alias("longest")).orderBy(F.desc("n"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Of equal vectors only the k + 1 smallest ids can be among a query's nearest.
    alike = Window.partitionBy("vector").orderBy("vec_id")
    held = embeddings.where(F.size("vector") == common["size"])
    kept = held.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k + 1).select("vec_id", "vector").checkpoint()
    asked = queries.where(F.size("vector") == common["size"]).select("vec_id", "vector").checkpoint()
    functions = _fit_functions(kept, asked, common["size"], common["longest"], k)
    rounds = []
    while True:
        found = _search(kept, asked, StableHashes(common["size"], functions, common["longest"]), k).checkpoint()
        enough = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
        rounds.append(found)
        asked = asked.join(enough, "vec_id", "left_anti").checkpoint()
        if functions == 0 or asked.isEmpty():
            break
        functions //= 2
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionByName, rounds).distinct().withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _fit_functions(kept: DataFrame, asked: DataFrame, size: int, longest: float, k: int) -> int:
    """The most projections with which sample queries still find their true neighbours."""
    sample = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES).toArrow()
    if not sample.num_rows:
        return 0
    shared = kept.sparkSession.sparkContext.broadcast(
        (sample["vec_id"].to_numpy(), _matrix(sample["vector"].combine_chunks()))
    )

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        for batch in batches:
            if batch.num_rows:
                scores = queries @ _matrix(batch.column("vector")).T
                scores[ids[:, None] == batch.column("vec_id").to_numpy()] = -np.inf
                at = np.argsort(-scores, axis=1)[:, :k]
                rows = np.repeat(np.arange(len(ids)), at.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), pa.array(scores[rows, at.ravel()]), batch.column("vector").take(pa.array(at.ravel()))],
                    ["query", "score", "vector"],
                )

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    near = kept.mapInArrow(best, "query long, score double, vector array<double>").withColumn("place", F.row_number().over(order))
    true = near.where(F.col("place") <= k).toArrow()
    owners, vectors = true["query"].to_numpy(), _matrix(true["vector"].combine_chunks())
    for functions in range(FUNCTIONS, 0, -1):
        hashes = StableHashes(size, functions, longest)
        keys, probes = hashes.keys(np.floor(hashes.positions(vectors, False))), hashes.probes(shared.value[1])
        if np.mean([np.isin(own, probes[query]).any() for own, query in zip(keys, owners)]) >= RECALL:
            return functions
    return 0


def _search(kept: DataFrame, asked: DataFrame, hashes: StableHashes, k: int) -> DataFrame:
    """(query_id, vec_id, score) of the best vectors in each query's visited buckets."""
    shared = kept.sparkSession.sparkContext.broadcast(hashes)
    parts = 1 + kept.count() * TABLES // SHARD_ROWS

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                hashes = shared.value
                keys = hashes.keys(np.floor(hashes.positions(_matrix(batch.column("vector")), False)))
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, TABLES, dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "vector", "keys"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                keys = shared.value.probes(_matrix(part.column("vector")))
                ids = np.repeat(part.column("vec_id").to_numpy(), keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.ravel())], ["query_id", "key"])

    buckets = kept.mapInArrow(index, "vec_id long, vector array<double>, keys array<long>").select(
        "vec_id", "vector", F.explode("keys").alias("key")
    )
    blocks = buckets.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).checkpoint()
    large = blocks.where("blocks > 1")
    block = F.pmod(F.xxhash64("vec_id"), F.coalesce("blocks", F.lit(1).cast("long")))
    shard = F.pmod(F.xxhash64("key", "block"), F.lit(parts)).alias("shard")
    stored = buckets.join(large, "key", "left").withColumn("block", block).select(shard, "key", "vec_id", "vector")
    visits = asked.mapInArrow(probe, "query_id long, key long").distinct().join(blocks, "key")
    visits = visits.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    visits = visits.select("query_id", "key", shard).groupBy("query_id", "shard").agg(F.collect_set("key").alias("keys"))
    visits = visits.join(asked.withColumnRenamed("vec_id", "query_id"), "query_id")

    def rank(stored: pd.DataFrame, visits: pd.DataFrame) -> pd.DataFrame:
        if not len(stored) or not len(visits):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        stored = stored.sort_values("key", kind="stable")
        ids, vectors = stored["vec_id"].to_numpy(), np.stack(stored["vector"])
        queries, sought = visits["query_id"].to_numpy(), np.stack(visits["vector"])
        wanted = np.concatenate(visits["keys"].to_list())
        by_key = np.argsort(wanted, kind="stable")
        asking = np.repeat(np.arange(len(visits)), visits["keys"].map(len))[by_key]
        keys, first = np.unique(wanted[by_key], return_index=True)
        low, high = (np.searchsorted(stored["key"].to_numpy(), keys, side) for side in ("left", "right"))
        pairs = []
        for a, b, members in zip(low, high, np.split(asking, first[1:])):
            for part in np.array_split(members, len(members) // 256 + 1):
                scores = sought[part] @ vectors[a:b].T
                # One more than k, for the query itself; near ties stay in until scores are exact.
                limit = np.partition(scores, -k - 1, axis=1)[:, -k - 1 :].min(1) - 1e-9 if b - a > k + 1 else -np.inf
                query, vector = np.nonzero(scores >= np.reshape(limit, (-1, 1)))
                pairs.append(part[query] * len(ids) + vector + a)
        query, vector = np.divmod(np.unique(np.concatenate(pairs)), len(ids))
        others = queries[query] != ids[vector]
        query, vector = query[others], vector[others]
        # A row-wise sum gives equal vectors equal scores, which a matrix product may not.
        scores = np.concatenate([(sought[query[i : i + 50_000]] * vectors[vector[i : i + 50_000]]).sum(1) for i in range(0, len(query) + 1, 50_000)])
        found = pd.DataFrame({"query_id": queries[query], "vec_id": ids[vector], "score": scores}).drop_duplicates()
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    found = stored.groupBy("shard").cogroup(visits.groupBy("shard")).applyInPandas(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")


def nearest_report(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The nearest vectors of each one whose id is divisible by ``every``."""
    usable = usable_vectors(embeddings)
    return nearest(usable, usable.where(F.col("vec_id") % every == 0), k)
