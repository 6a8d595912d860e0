"""BPE encoding and decoding with a lexicon of frequent words.

The most frequent words of the corpus are encoded once and compiled into a
minimal acyclic transducer.  Spark ships that file to every executor, where
tasks map it into memory; words outside it go through the exact merge rules.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mobiflow.llm.lexicon import Lexicon, compile_lexicon
from mobiflow.llm.token_counts import REMEMBERED, plain_tokenizer
from mobiflow.llm.words import slices

#: Words compiled into the lexicon, most frequent first.
LEXICON_WORDS = 50_000
#: Only words that occur more than once in so many bytes are considered; there are fewer than that.
FREQUENT = 1_000_000

#: The lower-case letters and the numbers up to U+017F, as parts of a character class.
LATIN_LETTERS = "a-zªµºß-öø-ſ"
LATIN_NUMBERS = "0-9²³¹¼½¾"
#: Characters beyond U+017F, but for common punctuation and the euro sign, and
#: the controls that Python alone takes for white space.
BEYOND_LATIN = "[\x1c-\x1f\u0180-\u200f\u2028-\u202f\u205f-\u20ab\u20ad-\U0010ffff]"


def frequent_words(documents: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent runs of letters in lower case, counted over all whole texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = pc.split_pattern_regex(pc.utf8_lower(batch.column("text")), r"[^\pL]+")
            counts = pc.value_counts(pc.list_flatten(words))
            yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Else each task would send its own most frequent words to the driver.
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = counts.where(F.col("n") * FREQUENT > size)
    return [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(limit).collect()]


def pre_tokens(tokenizer: Tokenizer, text: str) -> list[str]:
    """The pieces that the merge rules see, after normalisation."""
    normal = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]


def ship_lexicon(documents: DataFrame, definition: str, limit: int = LEXICON_WORDS) -> str:
    """Compile the frequent words and send the file to all executors; its name there."""
    tokenizer = plain_tokenizer(definition)
    pieces = {piece for word in frequent_words(documents, limit) for piece in pre_tokens(tokenizer, word)}
    compiled = compile_lexicon({p: [t.id for t in tokenizer.model.tokenize(p)] for p in pieces})
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    with open(path, "wb") as file:
        file.write(compiled)
    documents.sparkSession.sparkContext.addFile(path)
    return name


class WordCodec(dict):
    """(ids as text, decoded text) of each unit that can be encoded alone.

    The tokenizer drops white space and merges within its own pieces only.
    Latin text is cut into those pieces by the tokenizer's pattern.  Words with
    other characters or special strings are left to the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer, lexicon: Lexicon):
        self.tokenizer, self.lexicon = tokenizer, lexicon
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join([*special, BEYOND_LATIN]))
        self.strings = {number: string for string, number in tokenizer.get_vocab().items()}
        pattern = json.loads(tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = re.compile(pattern.replace(r"\p{L}", LATIN_LETTERS).replace(r"\p{N}", LATIN_NUMBERS))
        #: What the merge rules see of each character that is not white space.
        self.seen = {k: "".join(pre_tokens(tokenizer, chr(k))) or chr(k) for k in range(0x2060)}
        self.seen[ord("€")] = "".join(pre_tokens(tokenizer, "€"))

    def merge(self, piece: str) -> list[int]:
        known = self.lexicon.get(piece)
        return [t.id for t in self.tokenizer.model.tokenize(piece)] if known is None else known

    def encode(self, unit: str) -> list[int]:
        if self.special.search(unit):
            return self.tokenizer.encode(unit, add_special_tokens=False).ids
        return self.merge(unit if unit.isascii() and unit.isprintable() else unit.translate(self.seen))

    def __missing__(self, unit: str) -> tuple[str, str]:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self.encode(unit)
        self[unit] = entry = (" ".join(map(str, ids)), " ".join(map(self.strings.__getitem__, ids)))
        return entry

    def units(self, text: str) -> list[str]:
        if not self.special.search(text):
            return self.pieces.findall(text.lower())
        words = text.split(" ")
        return [u for w in words for u in ([w] if self.special.search(w) else self.pieces.findall(w.lower()))]

    def text(self, text: str | None) -> tuple[str, str]:
        """Ids in decimal and the decoded text, each joined by single spaces."""
        found = [entry for entry in map(self.__getitem__, self.units(text or "")) if entry[0]]
        return " ".join([ids for ids, _ in found]), " ".join([decoded for _, decoded in found])


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids, decoded): token ids of every whole text, and what they decode to.

    ``definition`` is the JSON text of a BPE tokenizer that drops white space
    and has no decoder, so decoding joins the tokens' strings by spaces.
    Special tokens are not added.  Null and blank texts have no ids.
    """
    return _run(documents, definition, "doc_id long, ids array<int>, decoded string", _ids_and_text)


def codec_digests(documents: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every whole text."""
    return _run(documents, definition, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)


def _ids_and_text(found: list[tuple[str, str]]) -> dict[str, pa.Array]:
    ids = pa.array([list(map(int, x[0].split())) for x in found], pa.list_(pa.int32()))
    return {"ids": ids, "decoded": pa.array([x[1] for x in found], pa.string())}


def _digests(found: list[tuple[str, str]]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([x[0].count(" ") + 1 if x[0] else 0 for x in found], pa.int64()),
        "ids_sha256": pa.array([hashlib.sha256(x[0].encode()).hexdigest() for x in found]),
        "decoded_sha256": pa.array([hashlib.sha256(x[1].encode()).hexdigest() for x in found]),
    }


def _run(documents: DataFrame, definition: str, schema: str, columns) -> DataFrame:
    name = ship_lexicon(documents, definition)
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = WordCodec(plain_tokenizer(shared.value), Lexicon.open(SparkFiles.get(name)))
        for batch in slices(batches, "text"):
            found = columns([codec.text(x) for x in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), **found})

    return documents.select("doc_id", "text").mapInArrow(scan, schema)
