"""Near-duplicate groups by an exact n-gram Jaccard join.

Two texts link when the Jaccard similarity of their word shingles reaches the
threshold.  The join never compares all pairs of a group:

1. A shingle found in a single text cannot link anything.  Shingles travel as
   packed arrays to the shard that owns their hash, which returns only those
   that several different texts hold.  Exact copies count as one text.  A
   shingle repeated within one slice of documents sends a single marker to its
   shard, so a passage that a third of the corpus shares stays small there.
   At first only the smallest hashes of each text travel.  Similar texts have
   several of those in common, so texts in which too few are repeated are
   through, and the others send all their shingles.
2. Texts whose repeated shingles could not reach the threshold drop out.  The
   rest are filtered by several global orders: two similar texts must share a
   shingle in their prefixes under every order.  The first order puts rare
   shingles first and proposes the candidates; the others are checked on each
   pair before its full sets are compared.
3. In each prefix group all texts are compared with one pivot, the one with
   the fewest shingles of its own.  A text that does not link to the pivot can
   link to another member only through a shingle that the pivot lacks, unless
   that member is smaller than a bound that the comparison gives.  Shingles
   that pivots lack form the next groups, until none is left.  Pairs under the
   bound and those of groups of at most ``FEW`` are compared directly.  Large groups of copies thus cost about one
   comparison for each text, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.graph.network import connected_components
from mobiflow.llm.membership import key_bitmap, may_hold
from mobiflow.llm.words import NOT_SPACE, mix, shingles, slices, split_words
from mobiflow.session import checkpoint_root

SHINGLE_WORDS = 5
PERCENT = 75
#: Text compared within a task before its shingles are sent out.
SLICE_BYTES = 4 << 20
#: Shingles matched together by one task, 16 bytes each, before those repeated in a slice are taken out.
SHARD_SHINGLES = 1_000_000
#: Members of a later group that are compared with each other without a pivot.
FEW = 100
#: Of the shingles that two similar texts need in common, one in so many has to show among those sent first.
FIRST_SHARE = 6
#: Orders besides the first: each sorts shingles by a hash with its own seed.
EXTRA_ORDERS = (101, 202)


def shingle_sets(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, set_id): size and fingerprint of each text's shingle set.

    Null and blank texts have no shingles and a null ``set_id``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, texts, sets = _sets(batch.column("text"), size)
            counts = np.bincount(texts, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts), pa.array(sets, mask=counts == 0)],
                ["doc_id", "n_shingles", "set_id"],
            )

    return documents.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_shingles long, set_id long")


def _sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles, the text of each, and every text's set fingerprint."""
    parts, before = [], 0
    for part in slices([pa.record_batch([column], ["text"])], "text"):
        found, texts = shingles(split_words(part.column("text"), NOT_SPACE), size)
        parts.append((found, texts + before))
        before += part.num_rows
    found, texts = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found + np.uint64(1)))])
    edges = np.searchsorted(texts, np.arange(len(column) + 1))
    return found, texts, mix(total[edges[1:]] - total[edges[:-1]]).view(np.int64)


def repeated_shingles(
    documents: DataFrame,
    shards: int,
    size: int = SHINGLE_WORDS,
    chosen: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """(set_id, shingle) for each shingle that at least two different sets hold.

    Each of the ``shards`` is matched in memory, so their number is to follow the input.
    ``chosen`` tells from the text of each shingle, texts in order and hashes
    rising in each, and from the set of each text, which shingles take part.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found, texts, sets = _sets(batch.column("text"), size)
            _, first = np.unique(sets, return_index=True)
            once = np.isin(texts, first)
            if chosen is not None:
                once &= chosen(texts, sets)
            found, owners = found[once], sets[texts[once]]
            order = np.argsort(found, kind="stable")
            same = found[order][1:] == found[order][:-1]
            many = np.zeros(len(found), bool)
            many[order[1:][same]] = True
            many[order[:-1][same]] = True
            home = (found % np.uint64(shards)).astype(np.int64)
            marked = np.unique(found[many])
            # Known to be repeated: dealt evenly, since nothing is left to find out.
            spread = np.arange(int(many.sum())) * shards // max(1, int(many.sum()))
            rows = [
                *_pack(home[~many], found[~many], owners[~many], "single"),
                *_pack((marked % np.uint64(shards)).astype(np.int64), marked, None, "marker"),
                *_pack(spread, found[many], owners[many], "repeated"),
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _PACKED)

    def match(shard: pa.Table) -> pa.Table:
        kinds = shard["kind"].to_numpy(zero_copy_only=False)
        held = [_unpack(shard["shingles"], kinds == k, np.uint64) for k in ("single", "marker", "repeated")]
        owners = [_unpack(shard["owners"], kinds == k, np.int64) for k in ("single", "repeated")]
        order = np.lexsort((owners[0], held[0]))
        found, owner = held[0][order], owners[0][order]
        fresh = np.ones(len(found), bool)
        fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        found, owner = found[fresh], owner[fresh]
        many = np.isin(found, held[1])
        same = found[1:] == found[:-1]
        many[1:] |= same
        many[:-1] |= same
        return pa.table(
            {
                "set_id": np.concatenate([owner[many], owners[1]]),
                "shingle": np.concatenate([found[many], held[2]]).view(np.int64),
            }
        )

    packed = documents.select("text").mapInArrow(send, "shard int, kind string, shingles binary, owners binary")
    return packed.groupBy("shard").applyInArrow(match, "set_id long, shingle long")


_PACKED = pa.schema([("shard", pa.int32()), ("kind", pa.string()), ("shingles", pa.binary()), ("owners", pa.binary())])


def _pack(shard: np.ndarray, found: np.ndarray, owners: np.ndarray | None, kind: str) -> Iterator[dict]:
    """A row of packed arrays for each shard, in the order of the texts."""
    order = np.argsort(shard, kind="stable")
    shard, found = shard[order], found[order]
    edges = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        owned = b"" if owners is None else owners[order[a:b]].tobytes()
        yield {"shard": int(shard[a]), "kind": kind, "shingles": found[a:b].tobytes(), "owners": owned}


def _unpack(column: pa.ChunkedArray, chosen: np.ndarray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.filter(pa.array(chosen)).to_pylist()), kind)


def _needed(n: Column, percent: int) -> Column:
    """The least intersection with any similar text: percent of the set, rounded up."""
    return F.ceil(n * percent / 100)


def _prefix(shingles_in_order: Column, n: Column, percent: int) -> Column:
    """Two similar texts share one of their first m - needed + 1 repeated shingles."""
    return F.slice(shingles_in_order, F.lit(1), (F.size(shingles_in_order) - _needed(n, percent) + 1).cast("int"))


def _least_common(n, percent: int):
    """The least intersection of a set of ``n`` shingles with a similar one; grows with ``n``."""
    return -(-n * percent // 100)


def _first_common(n, percent: int):
    """How many shingles two similar sets share among the first ones of both, if the smaller has ``n``."""
    return -(-_least_common(n, percent) // FIRST_SHARE)


def sets_to_match(documents: DataFrame, sets: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Rows of ``sets`` (set_id, n, copies) that can still link to another set.

    A set lacks at most n - needed of the shingles of a similar one, so the k
    smallest common hashes are among its n - needed + k smallest.  Only those
    travel here.  A similar set holds at least ``needed`` shingles itself.
    """

    def first(texts: np.ndarray, owners: np.ndarray) -> np.ndarray:
        n = np.bincount(texts, minlength=len(owners))
        place = np.arange(len(texts)) - (np.cumsum(n) - n)[texts]
        return place < (n - _least_common(n, percent) + _first_common(n, percent))[texts]

    # Copies in several slices may repeat a shingle, which can only keep a set.
    repeated = repeated_shingles(documents, _shards(sets), size, first).groupBy("set_id").agg(F.count("*").alias("held"))
    needed = F.ceil(_needed(_needed(F.col("n"), percent), percent) / FIRST_SHARE)
    return sets.join(repeated, "set_id").where(F.col("held") >= needed).drop("held")


def _shards(sets: DataFrame) -> int:
    """So many shards that each gets about ``SHARD_SHINGLES`` of the sets' shingles."""
    return (sets.agg(F.sum(F.col("n") * F.col("copies"))).first()[0] or 0) // SHARD_SHINGLES + 1


def candidate_sets(repeated: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(set_id, n, own, shingles, prefix, prefixes): sets that can still link to another.

    ``shingles`` are those shared with other candidates and ``own`` is the
    share of the rest; ``prefix`` are the rarest shared ones, ``prefixes``
    the prefixes under the other orders.
    """
    able = (
        repeated.groupBy("set_id")
        .agg(F.collect_set("shingle").alias("shingles"))
        .join(sets, "set_id")
        .where(F.size("shingles") >= _needed(F.col("n"), percent))
    ).checkpoint()
    each = able.select("set_id", "n", F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    ranked = (
        each.join(held, "shingle")
        .groupBy("set_id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).getField("shingle").alias("shingles"))
        .where(F.size("shingles") >= _needed(F.col("n"), percent))
    )

    def ordered(seed: int) -> Column:
        keyed = F.transform("shingles", lambda s: F.struct(F.xxhash64(s, F.lit(seed)).alias("key"), s.alias("shingle")))
        return _prefix(F.sort_array(keyed).getField("shingle"), F.col("n"), percent)

    return ranked.select(
        "set_id",
        "n",
        (1 - F.size("shingles") / F.col("n")).alias("own"),
        "shingles",
        _prefix(F.col("shingles"), F.col("n"), percent).alias("prefix"),
        F.array(*(ordered(seed) for seed in EXTRA_ORDERS)).alias("prefixes"),
    )


def compare(pairs: DataFrame, candidates: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Each pair (pivot, set_id) with the set's ``n`` and ``own``, whether the
    two are ``linked``, and how the set may still link to a third one.

    That one shares one of the ``others``, shingles that the pivot lacks, or
    holds at most ``free`` shingles.  Only pairs that share a prefix under
    every further order are verified.
    """
    a, b = (
        candidates.select(*(F.col(c).alias(f"{c}_{side}") for c in ("set_id", "n", "own", "shingles", "prefixes")))
        for side in "ab"
    )
    passes = F.lit(True)
    for k in range(len(EXTRA_ORDERS)):
        passes = passes & F.arrays_overlap(F.col("prefixes_a")[k], F.col("prefixes_b")[k])
    shared = F.size("shingles_b") - F.size("others")
    similar = shared * 100 >= (F.col("n_a") + F.col("n_b") - shared) * percent
    return (
        pairs.join(a, F.col("pivot") == F.col("set_id_a"))
        .join(b, F.col("set_id") == F.col("set_id_b"))
        .withColumn("others", F.array_except("shingles_b", "shingles_a"))
        .select(
            "pivot",
            "set_id",
            F.col("n_b").alias("n"),
            F.col("own_b").alias("own"),
            F.when(passes, similar).otherwise(False).alias("linked"),
            "others",
            # Two sets of n and m shingles link from an intersection of percent * (n + m) / (100 + percent).
            (F.floor(shared * (100 + percent) / percent) - F.col("n_b")).alias("free"),
        )
    )


def link_sets(candidates: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(set_id, component) over all links between different candidate sets."""
    # Similar sets lie in the same or in neighbouring size bands.
    band = F.floor(F.log("n") / float(np.log(100 / percent))) if percent < 100 else F.col("n")
    groups = candidates.select("set_id", "n", "own", F.explode("prefix").alias("shingle"), band.alias("band"))
    groups = groups.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    groups = groups.select("set_id", "n", "own", F.xxhash64("shingle", "band").alias("group"))
    links = [candidates.select(F.col("set_id").alias("src"), F.col("set_id").alias("dst"))]
    while True:
        pivots = groups.groupBy("group").agg(F.min(F.struct("own", "set_id")).getField("set_id").alias("pivot"))
        pairs = groups.join(pivots, "group").where("set_id != pivot").select("pivot", "set_id").distinct()
        compared = compare(pairs, candidates, percent).checkpoint()
        if compared.isEmpty():
            break
        links.append(compared.where("linked").select(F.col("pivot").alias("src"), F.col("set_id").alias("dst")))
        a, b = compared.where("not linked").alias("a"), compared.alias("b")
        under = (F.col("b.n") <= F.col("a.free")) & (F.col("b.n") * 100 >= F.col("a.n") * percent)
        small = a.join(b, (F.col("a.pivot") == F.col("b.pivot")) & (F.col("a.set_id") != F.col("b.set_id")) & under)
        left = compared.select("set_id", "n", "own", "linked", "pivot", F.explode("others").alias("other"))
        left = left.select("set_id", "n", "own", "linked", F.xxhash64("pivot", "other").alias("group"))
        # Members that all link to the pivot are in one component already.
        unsettled = left.groupBy("group").agg(F.count("*").alias("held"), F.bool_and("linked").alias("settled"))
        left = left.join(unsettled.where("held > 1 and not settled"), "group").checkpoint()
        a, b = (left.where(F.col("held") <= FEW).alias(side) for side in "ab")
        alike = (F.col("a.n") * 100 >= F.col("b.n") * percent) & (F.col("b.n") * 100 >= F.col("a.n") * percent)
        open_pair = (F.col("a.set_id") < F.col("b.set_id")) & ~(F.col("a.linked") & F.col("b.linked")) & alike
        few = a.join(b, (F.col("a.group") == F.col("b.group")) & open_pair)
        ends = F.least("a.set_id", "b.set_id").alias("pivot"), F.greatest("a.set_id", "b.set_id").alias("set_id")
        direct = compare(small.select(*ends).unionByName(few.select(*ends)).distinct(), candidates, percent)
        direct = direct.where("linked").select(F.col("pivot").alias("src"), F.col("set_id").alias("dst"))
        links.append(direct.checkpoint())
        groups = left.where(F.col("held") > FEW).select("set_id", "n", "own", "group")
    nodes = candidates.select(F.col("set_id").alias("node"))
    return connected_components(nodes, reduce(DataFrame.unionByName, links)).select(
        F.col("node").alias("set_id"), "component"
    )


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): each document's near-duplicate group.

    Words are runs of characters other than white space, A-Z as a-z; a text
    of fewer than ``size`` words is one shingle.  Documents link when 100 *
    intersection >= ``percent`` * union; ``component_id`` is the smallest
    doc_id reachable by links.  Null and blank texts have no shingles and
    stay alone.  Sets are told apart by 64-bit hashes.
    """
    checkpoint_root(documents.sparkSession)
    every = shingle_sets(documents, size).checkpoint()
    sets = every.where("set_id is not null").groupBy("set_id").agg(
        F.first("n_shingles").alias("n"), F.min("doc_id").alias("least"), F.count("*").alias("copies")
    )
    able = sets_to_match(documents, sets.select("set_id", "n", "copies"), size, percent).checkpoint()
    kept = documents.sparkSession.sparkContext.broadcast(key_bitmap(able, "set_id"))

    def of_able_sets(texts: np.ndarray, owners: np.ndarray) -> np.ndarray:
        return may_hold(kept.value, owners)[texts]

    repeated = repeated_shingles(documents, _shards(able), size, of_able_sets)
    candidates = candidate_sets(repeated, sets.select("set_id", "n"), percent).checkpoint()
    grouped = link_sets(candidates, percent)
    linked = sets.join(grouped, "set_id", "left").select(
        "set_id", "least", F.coalesce("component", "set_id").alias("component")
    )
    roots = linked.groupBy("component").agg(F.min("least").alias("root"))
    named = linked.join(roots, "component").select("set_id", "root")
    return every.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def keep_one_per_group(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Documents without those that have a near duplicate of smaller doc_id in their group."""
    groups = near_duplicates(documents, size, percent)
    extra = groups.where("component_id != doc_id").select(F.col("doc_id").alias("copy_id")).checkpoint()
    marked = documents.sparkSession.sparkContext.broadcast(key_bitmap(extra, "copy_id"))

    def part(doubtful: bool) -> DataFrame:
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").cast(pa.int64())
                may = may_hold(marked.value, ids.fill_null(0).to_numpy(zero_copy_only=False))
                yield batch.filter(pa.array(may == doubtful))

        return documents.mapInArrow(pick, documents.schema)

    # Only documents that may be copies have to meet the list of copies; the other texts stay where they are.
    doubtful = part(True)
    return part(False).unionByName(doubtful.join(extra, doubtful["doc_id"] == extra["copy_id"], "left_anti"))
