"""The corpus operators applied to the standard tables of a folder.

Every function takes ``(spark, folder)``, reads whole tables and returns one
row per document, page or query vector and rank.  Tokenizer definitions are
read from the folder named by ``tokenizers``, by default ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mobiflow.llm import (
    bpe_codec,
    decontamination,
    jaccard_join,
    language_id,
    lm_scoring,
    nearest_neighbours,
    packing,
    token_counts,
    url_filter,
    whitening,
)
from mobiflow.sources.tables import read_table


def tokenizer_definition(name: str, tokenizers: str | None = None) -> str:
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def quality_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like those labelled as good than like the corpus."""
    documents = read_table(spark, folder, "documents")
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    return lm_scoring.score_documents(documents, documents.join(good, "doc_id", "left_semi"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of each document, and whether they exceed the budget."""
    definition = tokenizer_definition("byte_bpe_50k.json", tokenizers)
    return token_counts.count_tokens(read_table(spark, folder, "documents"), definition)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its URL."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def document_encodings(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    definition = tokenizer_definition("word_bpe_49k.json", tokenizers)
    return bpe_codec.codec_digests(read_table(spark, folder, "documents"), definition)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document."""
    return language_id.language_report(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat passages of test items."""
    return decontamination.contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours.nearest_report(read_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The pieces of all documents in training sequences without padding."""
    definition = tokenizer_definition("word_bpe_49k.json", tokenizers)
    return packing.packing_report(read_table(spark, folder, "documents"), definition)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the components of largest variance, scaled to unit variance."""
    return whitening.whitening_report(read_table(spark, folder, "embeddings"))
