"""Cross-entropy difference scores for choosing training text.

Two bigram language models, one of target texts and one of the whole corpus,
share one vocabulary.  A document's score is the mean difference of the two
models' losses per token: the lower, the more it reads like the target.

The vocabulary is every word of the texts, so the counts grow with the corpus
and stay distributed.  Only the losses of bigrams that make up more than one in
``COMMON`` words are sent to all tasks; those are fewer than ``COMMON``.  Each
document's other bigrams are joined to the table of losses.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.words import ALPHANUMERIC, Words, slices, split_words
from mobiflow.session import checkpoint_root

COMMON = 1_000_000
#: Stands before a text's first word.
START = np.uint64(0)
#: Words a task gathers before it hands on their counts.
GATHERED = 4_000_000
MODELS = ("target", "corpus")


class CommonLosses(NamedTuple):
    """Losses of common bigrams under both models, by ascending bigram hash."""

    pairs: np.ndarray
    target: np.ndarray
    corpus: np.ndarray


def preceding(words: Words) -> np.ndarray:
    """The word before each word; a text's first word follows START."""
    before = np.concatenate([[START], words.hashes[:-1]])[: len(words.hashes)].astype(np.uint64)
    before[words.first[:-1][words.first[:-1] < words.first[1:]]] = START
    return before


def pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for each bigram, the same as ``pair_column`` gives."""
    return ((before << np.uint64(1)) | (before >> np.uint64(63))) ^ word


def pair_column() -> Column:
    rotated = F.shiftleft("before", 1).bitwiseOR(F.shiftrightunsigned("before", 63))
    return rotated.bitwiseXOR(F.col("word"))


def _rows(**columns: np.ndarray | pa.Array) -> Iterator[pa.RecordBatch]:
    yield from pa.table({k: pa.array(v) for k, v in columns.items()}).to_batches(max_chunksize=100_000)


def count_bigrams(documents: DataFrame, target: DataFrame) -> DataFrame:
    """(before, word, target, corpus): how often each word follows each other in either texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            held.append((preceding(words), words.hashes))
            size += len(words.hashes)
            if size >= GATHERED:
                yield from counted(held)
                held, size = [], 0
        if size:
            yield from counted(held)

    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        before, word = (np.concatenate(x) for x in zip(*held))
        _, at, n = np.unique(pair_hashes(before, word), return_index=True, return_counts=True)
        yield from _rows(before=before[at].view(np.int64), word=word[at].view(np.int64), n=n.astype(np.int64))

    parts = [
        texts.select("text")
        .mapInArrow(count, "before long, word long, n long")
        .select("before", "word", *((F.col("n") if m == model else F.lit(0).cast("long")).alias(m) for m in MODELS))
        for model, texts in zip(MODELS, (target, documents))
    ]
    return parts[0].unionByName(parts[1]).groupBy("before", "word").agg(*(F.sum(m).alias(m) for m in MODELS))


def loss(n: Column, seen: Column, kinds: Column, single: Column, total: int, vocabulary: int) -> Column:
    """-log P(word | previous), interpolated with the word's own frequency by
    the share of new followers (Witten-Bell); every word has some probability.

    ``n`` counts the bigram, ``seen`` and ``kinds`` all and distinct followers
    of the previous word, ``single`` the word and ``total`` all words.
    """
    own = (single + 0.5) / (total + 0.5 * vocabulary)
    fresh = F.greatest(kinds, F.lit(1))
    return -F.log((n + fresh * own) / (seen + fresh))


def bigram_losses(chosen: DataFrame, bigrams: DataFrame, totals: dict[str, int]) -> DataFrame:
    """(pair, target, corpus): losses of the ``chosen`` ones of all ``bigrams``."""
    followers = bigrams.groupBy("before").agg(
        *(F.sum(m).alias(f"seen_{m}") for m in MODELS), *(F.count_if(F.col(m) > 0).alias(f"kinds_{m}") for m in MODELS)
    )
    singles = bigrams.groupBy("word").agg(*(F.sum(m).alias(f"single_{m}") for m in MODELS))
    found = (
        loss(*(F.col(c) for c in (m, f"seen_{m}", f"kinds_{m}", f"single_{m}")), totals[m], totals["vocabulary"])
        for m in MODELS
    )
    return (
        chosen.join(followers, "before")
        .join(singles, "word")
        .select(pair_column().alias("pair"), *(x.cast("float").alias(m) for m, x in zip(MODELS, found)))
    )


def score_documents(documents: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_words, target_loss, corpus_loss, difference), per token.

    ``target`` has a ``text`` column.  Words are runs of ASCII letters, digits
    and non-ASCII characters, A-Z as a-z, told apart by 64-bit hashes.  Texts
    without words, null included, have null losses.  Without target texts all
    words are equally likely there.
    """
    spark = documents.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/bigrams-{uuid.uuid4().hex}"
    count_bigrams(documents, target).write.parquet(path)
    bigrams = spark.read.schema("before long, word long, target long, corpus long").parquet(path)
    totals = bigrams.agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MODELS)).first().asDict()
    totals["vocabulary"] = bigrams.select("word").distinct().count()

    common = F.col("corpus") * COMMON > totals["corpus"]
    table = bigram_losses(bigrams.where(common), bigrams, totals).toArrow()
    pairs = table["pair"].to_numpy().view(np.uint64)
    order = np.argsort(pairs)
    shared = spark.sparkContext.broadcast(CommonLosses(pairs[order], *(table[m].to_numpy()[order] for m in MODELS)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, row = shared.value, TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            found, owners, n = pair_hashes(preceding(words), words.hashes), words.owners(), np.diff(words.first)
            at = np.searchsorted(held.pairs, found)
            at[at == len(held.pairs)] = 0
            known = held.pairs[at] == found if len(held.pairs) else np.zeros(len(found), bool)
            sums = [np.bincount(owners[known], x[at[known]], len(n)).astype(float) for x in (held.target, held.corpus)]
            rows = row + np.arange(len(n))
            row += len(n)
            # A text's own row goes to any partition of the join: its sums are already known.
            yield from _rows(
                row=rows, pair=rows, n=n.astype(np.int64), doc_id=batch.column("doc_id").cast(pa.int64()), target=sums[0], corpus=sums[1]
            )
            owners, found = owners[~known], found[~known]
            order = np.lexsort((found, owners))
            owners, found = owners[order], found[order]
            fresh = np.ones(len(found), bool)
            fresh[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
            first = np.flatnonzero(fresh)
            none = pa.nulls(len(first), pa.int64())
            yield from _rows(
                row=rows[owners[first]],
                pair=found[first].view(np.int64),
                n=np.diff(np.append(first, len(found))),
                doc_id=none,
                target=none.cast(pa.float64()),
                corpus=none.cast(pa.float64()),
            )

    schema = "row long, pair long, n long, doc_id long, target double, corpus double"
    parts = documents.select("doc_id", "text").mapInArrow(scan, schema).alias("d")
    rare = bigram_losses(bigrams.where(~common & (F.col("corpus") > 0)), bigrams, totals).alias("b")
    own = F.col("d.target").isNotNull()
    sums = (
        parts.join(rare, F.col("d.pair") == F.col("b.pair"), "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max(F.when(own, F.col("n"))).alias("n_words"),
            *(F.sum(F.coalesce(f"d.{m}", F.col("n") * F.col(f"b.{m}"))).alias(m) for m in MODELS),
        )
    )
    target_loss, corpus_loss = (F.when(F.col("n_words") > 0, F.col(m) / F.col("n_words")) for m in MODELS)
    return sums.select(
        "doc_id",
        "n_words",
        target_loss.alias("target_loss"),
        corpus_loss.alias("corpus_loss"),
        (target_loss - corpus_loss).alias("difference"),
    )
