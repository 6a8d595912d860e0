"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams.  Document
frequencies are counted over all training documents; the weights are fitted in
numpy on a bounded, documented sample with the follow-the-regularised-leader
rule, whose elastic-net penalty keeps most weights at zero.  A temperature
fitted on held-back rows makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.samples import fold, sample_per_value
from mobiflow.llm.words import slices

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: Texts of each language used for fitting, at most.
SAMPLE_PER_LANGUAGE = 800
UNDETERMINED = "und"

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text) of every character n-gram of the lower-cased texts."""
    lowered = [(x or "").lower() for x in texts.to_pylist()]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owners = np.repeat(np.arange(len(lowered)), [len(x) for x in lowered])
    buckets, held = [], []
    run = np.zeros(len(codes), np.uint64)
    for order in ORDERS:
        n = len(codes) - order + 1
        if n <= 0:
            break
        run = (run[:n] + codes[order - 1 :] + np.uint64(order)) * _FACTOR
        run ^= run >> np.uint64(29)
        inside = owners[:n] == owners[order - 1 :]
        buckets.append(((run * _FACTOR) >> np.uint64(48))[inside].astype(np.int32))
        held.append(owners[:n][inside])
    if not buckets:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    return np.concatenate(buckets), np.concatenate(held)


def document_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each bucket occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in slices(batches, "text", 1 << 20):
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                buckets, owners = ngrams(part.column("text"))
                seen = np.zeros((part.num_rows, BUCKETS), bool)
                seen[owners, buckets] = True
                total += seen.sum(0)
            rows += batch.num_rows
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, -1)), pa.array(np.append(total[at], rows))], ["bucket", "held"]
        )

    counts = documents.select("text").mapInArrow(count, "bucket long, held long").groupBy("bucket").agg(F.sum("held"))
    table = counts.toArrow()
    at, held = table.column(0).to_numpy(), table.column(1).to_numpy()
    result = np.zeros(BUCKETS, np.int64)
    result[at[at >= 0]] = held[at >= 0]
    return result, int(held[at < 0].sum())


class LanguageModel:
    """Weights per bucket and language, document frequencies and temperature."""

    def __init__(self, languages: list[str], frequencies: np.ndarray, documents: int):
        self.languages = languages
        self.idf = (np.log((1 + documents) / (1 + frequencies)) + 0.1).astype(np.float32)
        self.weights = np.zeros((BUCKETS, len(languages)), np.float32)
        self.temperature = 1.0

    def vector(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct buckets of a text with term frequency times IDF."""
        at, counts = np.unique(buckets, return_counts=True)
        return at, 10 * self.idf[at] * counts / len(buckets)

    def fit(
        self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 3, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1
    ) -> None:
        """One pass per epoch; each text updates the weights of its own n-grams."""
        z = np.zeros(self.weights.shape)
        n = np.zeros(self.weights.shape)
        draw = np.random.default_rng(3)
        vectors = [self.vector(t) if len(t) else None for t in texts]
        for _ in range(epochs):
            for i in draw.permutation(len(texts)):
                if vectors[i] is None:
                    continue
                at, values = vectors[i]
                weights = self._weights(z[at], n[at], rate, l1, l2)
                error = _softmax(values @ weights)
                error[labels[i]] -= 1
                gradient = values[:, None] * error
                squares = n[at] + gradient**2
                z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / rate * weights
                n[at] = squares
        self.weights = self._weights(z, n, rate, l1, l2).astype(np.float32)

    @staticmethod
    def _weights(z: np.ndarray, n: np.ndarray, rate: float, l1: float, l2: float) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    def calibrate(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """The temperature with the least log loss on rows not fitted."""
        pairs = [(self.vector(t), y) for t, y in zip(texts, labels) if len(t)]
        if not pairs:
            return
        logits = np.array([values @ self.weights[at] for (at, values), _ in pairs])
        truth = np.array([y for _, y in pairs])
        steps = np.geomspace(0.05, 20, 60)
        loss = [-np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in steps]
        self.temperature = float(steps[int(np.argmin(loss))])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train_language_model(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on ``text`` and non-null ``lang``; None where no language is given."""
    known = documents.where("lang is not null and text is not null")
    chosen = sample_per_value(known.select("doc_id", "lang"), "lang", per_language).select("doc_id")
    rows = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return None
    frequencies, total = document_frequencies(known)
    names = rows["lang"].to_pylist()
    model = LanguageModel(sorted(set(names)), frequencies, total)
    labels = np.array([model.languages.index(x) for x in names])
    texts = [ngrams(rows["text"].slice(i, 1).combine_chunks())[0] for i in range(rows.num_rows)]
    late = np.arange(len(texts)) % 5 == 0
    model.fit([t for t, x in zip(texts, late) if not x], labels[~late])
    model.calibrate([t for t, x in zip(texts, late) if x], labels[late])
    return model


def identify_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) from the whole text alone.

    Null texts, texts without a letter, and all texts when no language was
    learned are ``und`` with score 0.  Ties go to the first language by name.
    """
    table = None if model is None else model.weights * (10 * model.idf / model.temperature)[:, None]
    shared = documents.sparkSession.sparkContext.broadcast((model and model.languages, table))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = shared.value
        for batch in slices(batches, "text", 1 << 20):
            ids, n = batch.column("doc_id").cast(pa.int64()), batch.num_rows
            lettered = batch.column("lettered").to_pylist()
            if languages is None:
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([UNDETERMINED] * n), pa.array(np.zeros(n))], ["doc_id", "lang_pred", "score"]
                )
                continue
            buckets, owners = ngrams(batch.column("text"))
            size = np.maximum(np.bincount(owners, minlength=n), 1)
            sums = [np.bincount(owners, weights[buckets, k], n) / size for k in range(len(languages))]
            chances = _softmax(np.stack(sums, axis=1))
            best = chances.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array([languages[k] if ok else UNDETERMINED for k, ok in zip(best, lettered)]),
                    pa.array(np.where(np.array(lettered, bool), chances[np.arange(n), best], 0.0)),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    rows = documents.select("doc_id", "text", lettered)
    return rows.mapInArrow(scan, "doc_id long, lang_pred string, score double")


def language_report(documents: DataFrame) -> DataFrame:
    """Predictions for all documents, learned without the held-out fifth."""
    model = train_language_model(documents.where(fold("doc_id", 5) != 0))
    return identify_language(documents, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"
    )
