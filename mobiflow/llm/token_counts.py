"""Exact token counts with a whole-token shortcut.

Before the job runs, each vocabulary string is checked once: does it encode,
alone, as a single token?  A pre-token found in that proven set counts as one;
only the others go through the merge rules.  Counts are remembered per word,
so a task merges each distinct word once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mobiflow.llm.words import slices

#: Words remembered in a task before the memory is cleared and filled anew.
REMEMBERED = 200_000
#: Token budget above which a text is flagged.
LIMIT = 512

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def plain_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON text, without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that the merge rules turn into exactly one token, themselves."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    whole = set()
    for string, number in vocabulary.items():
        merged = tokenizer.model.tokenize(string)
        if len(merged) == 1 and merged[0].id == number:
            whole.add(string)
    return frozenset(whole)


class WordCounts(dict):
    """Tokens of each word together with the space before it.

    A single space between two non-space characters always starts a new
    pre-token, so words can be counted one by one.  Words that touch further
    white space count as infinite, which sends their text to the exact split.
    """

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        self.tokenizer, self.whole = tokenizer, whole
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        touching = not word or word[0].isspace() or word[-1].isspace()
        self[word] = count = float("inf") if touching else self.pieces(" " + word)
        return count

    def pieces(self, text: str) -> int:
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return sum(1 if p in self.whole else len(self.tokenizer.model.tokenize(p)) for p, _ in found)

    def count(self, text: str) -> int:
        first, *words = text.split(" ")
        total = sum(map(self.__getitem__, words))
        if total == float("inf") or first != first.strip():
            first, *words = _BETWEEN_WORDS.split(text)
            total = sum(self.pieces(" " + word) for word in words)
        return int(total) + (self.pieces(first) if first else 0)


def count_tokens(documents: DataFrame, definition: str, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text.

    ``definition`` is the JSON text of a byte-level BPE tokenizer.  No special
    tokens are added; their strings inside a text count as the library takes
    them.  Null counts as an empty text: no bytes, no tokens.
    """
    whole = whole_tokens(plain_tokenizer(definition))
    shared = documents.sparkSession.sparkContext.broadcast((definition, whole))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(plain_tokenizer(shared.value[0]), shared.value[1])
        for batch in slices(batches, "text"):
            tokens = [counts.count(x) if x else 0 for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = documents.select("doc_id", "text", size).mapInArrow(scan, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
