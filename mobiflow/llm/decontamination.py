"""Benchmark decontamination with a generalised suffix automaton.

The normalised words of all test items go into one suffix automaton, which is
sent to every task.  Training texts stream through it: after each word the
automaton knows the longest run of words ending there that occurs in some
item.  Where that run reaches the window length, the window's words are
contaminated.

One automaton holds at most about ``BLOCK_WORDS`` words of items, so that every
worker can keep one in memory.  A larger test set becomes several automata; the
texts stream through each of them, and what they find is joined.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mobiflow.llm.words import ALPHANUMERIC, Words, slices, split_words

WINDOW = 10
#: Words of test items in one automaton, which then takes up to 135 MB.
BLOCK_WORDS = 200_000

MATCHES = (
    "doc_id long, n_words long, n_hit long, items array<string>, n_bytes long, "
    "span_starts array<long>, span_ends array<long>"
)


class ItemAutomaton:
    """Suffix automaton over the word sequences of all test items.

    ``windows[state]`` names the items that hold the state's window: the last
    ``window`` words read, or a whole shorter item.
    """

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int = WINDOW):
        self.window = window
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words in items)]))
        coded = [(name, np.searchsorted(self.vocabulary, words).tolist()) for name, words in items if len(words)]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows: dict[int, set[str | None]] = {}
        self.whole: dict[int, dict[int, set[str | None]]] = {}
        for name, words in coded:
            state = 0
            for word in words:
                state = self.next[state][word]
                at = self._shorten(state, window)
                if self.length[at] >= window:
                    self.windows.setdefault(at, set()).add(name)
            if len(words) < window:
                self.whole.setdefault(self._shorten(state, len(words)), {}).setdefault(len(words), set()).add(name)
        self.shortest = min([window, *(len(words) for _, words in coded)])
        pairs = [a * len(self.vocabulary) + b for _, words in coded for a, b in zip(words, words[1:])]
        self.pairs = np.unique(np.array(pairs, np.int64))

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[new] = known if exact else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """A state for the shorter strings of ``known`` that end in ``word`` after ``last``."""
        clone = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = clone
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = clone
            last = self.link[last]
        return clone

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _shorten(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of ``state``."""
        while state > 0 and self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def match(self, words: list[int]) -> tuple[np.ndarray, set[str | None]]:
        """Which words lie in an occurrence of a window, and the items matched."""
        hit, found = np.zeros(len(words), bool), set()
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            if length >= self.window:
                hit[i + 1 - self.window : i + 1] = True
                found |= self.windows.get(self._shorten(state, self.window), set())
            at = state if self.whole else 0
            while at > 0:
                for size, names in self.whole.get(at, {}).items():
                    if size <= length:
                        hit[i + 1 - size : i + 1] = True
                        found |= names
                at = self.link[at]
        return hit, found

    def candidates(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """(text, first word, word codes) of the runs that can hold a window:
        every word and every pair of neighbours occurs in some item."""
        size = len(self.vocabulary)
        if not size or not len(words.hashes):
            return
        codes = np.minimum(np.searchsorted(self.vocabulary, words.hashes), size - 1)
        known = self.vocabulary[codes] == words.hashes
        owners = words.owners()
        joined = known[:-1] & known[1:] & (owners[:-1] == owners[1:])
        at = np.flatnonzero(joined)
        joined[at] = np.isin(codes[at] * size + codes[at + 1], self.pairs)
        opens = known.copy()
        opens[1:] &= ~joined
        closes = known.copy()
        closes[:-1] &= ~joined
        for a, b in zip(np.flatnonzero(opens), np.flatnonzero(closes) + 1):
            if b - a >= self.shortest:
                yield int(owners[a]), int(a), codes[a:b].tolist()


def item_automata(items: DataFrame, id_column: str = "item_id", window: int = WINDOW) -> Iterator[ItemAutomaton]:
    """Compile the test items, block by block; without items there is one empty automaton.

    An item longer than a block goes into several, in pieces that overlap so
    far that each window lies in one of them.
    """
    rows = items.select(F.col(id_column).cast("string").alias("id"), "text").where("text is not null")
    words = rows.select(F.coalesce(F.sum(F.size(F.split("text", r"\s+"))), F.lit(0))).first()[0]
    held: list[tuple[str | None, np.ndarray]] = []
    size = 0
    # The driver reads one partition at a time, of about a block.
    for row in rows.coalesce(words // BLOCK_WORDS + 1).toLocalIterator():
        item = split_words(pa.array([row.text]), ALPHANUMERIC).hashes
        for start in range(0, max(1, len(item) - window + 1), BLOCK_WORDS):
            piece = item[start : start + BLOCK_WORDS + window - 1]
            if held and size + len(piece) > BLOCK_WORDS:
                yield ItemAutomaton(held, window)
                held, size = [], 0
            held.append((row.id, piece))
            size += len(piece)
    yield ItemAutomaton(held, window)


class Found(NamedTuple):
    """Words of a column slice, which of them lie in test passages, and the items by text."""

    words: Words
    hit: np.ndarray
    items: dict[int, set[str | None]]


def search(texts: pa.Array, automaton: ItemAutomaton) -> Found:
    words = split_words(texts, ALPHANUMERIC)
    hit = np.zeros(len(words.hashes), bool)
    items: dict[int, set[str | None]] = {}
    for text, first, codes in automaton.candidates(words):
        inside, names = automaton.match(codes)
        if names:
            hit[first : first + len(codes)] |= inside
            items.setdefault(text, set()).update(names)
    return Found(words, hit, items)


def _search_all(
    documents: DataFrame,
    items: DataFrame,
    window: int,
    finish: Callable[[pa.RecordBatch, Found], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``finish`` to slices of the documents and all that the automata find in them."""
    context = documents.sparkSession.sparkContext
    *others, last = [context.broadcast(automaton) for automaton in item_automata(items, window=window)]
    columns, several = documents.columns, bool(others)
    key, size, spans, names = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "size", "spans", "names"))

    def passages(shared: Broadcast) -> Callable:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                found = search(batch.column("text"), shared.value)
                at = sorted(found.items)
                runs = [_runs(found.hit[found.words.first[k] : found.words.first[k + 1]]) for k in at]
                known = [pa.array(runs, pa.list_(pa.int64())), pa.array([list(found.items[k]) for k in at], pa.list_(pa.string()))]
                own = [batch.column(c).take(pa.array(at, pa.int64())) for c in (key, size)]
                yield pa.RecordBatch.from_arrays(own + known, [key, size, spans, names])

        return scan

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = search(batch.column("text"), last.value)
            if several:
                for k, runs in enumerate(batch.column(spans).to_pylist()):
                    for a, b in zip((runs or [])[::2], (runs or [])[1::2]):
                        found.hit[found.words.first[k] + a : found.words.first[k] + b] = True
                    if runs:
                        found.items.setdefault(k, set()).update(batch.column(names)[k].as_py())
                batch = batch.select(columns)
            yield finish(batch, found)

    if several:
        # What is found depends on the text alone, so copies share it.
        keyed = documents.withColumns({key: F.xxhash64("text"), size: F.coalesce(F.length("text"), F.lit(0))})
        texts = keyed.select("text", key, size)
        parts = [texts.mapInArrow(passages(x), f"{key} long, {size} int, {spans} array<long>, {names} array<string>") for x in others]
        known = reduce(DataFrame.unionByName, parts).distinct().groupBy(key, size)
        documents = keyed.join(known.agg(*(F.flatten(F.collect_list(c)).alias(c) for c in (spans, names))), [key, size], "left")
        documents = documents.select(*columns, spans, names)
    return documents.mapInArrow(scan, schema)


def find_contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, the words inside any occurrence of an item's
    ``window`` consecutive words, the items matched (sorted as strings), the
    text's size in bytes and the byte ranges of the contaminated spans.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z as
    a-z.  An item with fewer words is one window.  Null and empty texts have
    no words; without items nothing is hit.  An item without an id counts in
    the words and spans, but has no name to list.
    """

    def report(batch: pa.RecordBatch, found: Found) -> pa.RecordBatch:
        words, n = found.words, batch.num_rows
        spans = {k: _spans(words, found.hit, k) for k in found.items}
        none: tuple[list, list] = ([], [])
        total = np.concatenate([[0], np.cumsum(found.hit)])
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(np.diff(words.first)),
                pa.array(total[words.first[1:]] - total[words.first[:-1]]),
                pa.array([sorted(found.items.get(k, set()) - {None}) for k in range(n)], pa.list_(pa.string())),
                pa.array(np.diff(words.offsets)),
                pa.array([spans.get(k, none)[0] for k in range(n)], pa.list_(pa.int64())),
                pa.array([spans.get(k, none)[1] for k in range(n)], pa.list_(pa.int64())),
            ],
            ["doc_id", "n_words", "n_hit", "items", "n_bytes", "span_starts", "span_ends"],
        )

    return _search_all(documents.select("doc_id", "text"), items, window, report, MATCHES)


def _runs(hit: np.ndarray) -> list[int]:
    """Where each run of hit words starts and ends, in turn."""
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).tolist()


def _spans(words: Words, hit: np.ndarray, text: int) -> tuple[list[int], list[int]]:
    """Byte ranges, within the text, from the first to the last word of each hit run."""
    a, b = words.first[text], words.first[text + 1]
    edges = np.array(_runs(hit[a:b]), np.int64)
    base = words.offsets[text]
    return (words.starts[a + edges[::2]] - base).tolist(), (words.ends[a + edges[1::2] - 1] - base).tolist()


def contamination_report(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document with counts and a digest of the matched item ids."""
    found = find_contamination(documents, items, window)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def remove_contamination(
    documents: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5
) -> DataFrame:
    """Documents without test material, in their own columns.

    Contaminated spans are cut out of the text; a document whose words are
    contaminated by more than ``max_coverage`` is dropped whole.  Documents
    without a match keep their text byte for byte, nulls included.
    """

    def clean(batch: pa.RecordBatch, found: Found) -> pa.RecordBatch:
        if not found.items:
            return batch
        texts, words, hit = batch.column("text"), found.words, found.hit
        kept, values = np.ones(batch.num_rows, bool), texts.to_pylist()
        for k in found.items:
            a, b = words.first[k], words.first[k + 1]
            kept[k] = hit[a:b].mean() <= max_coverage
            raw = words.data[words.offsets[k] : words.offsets[k + 1]].tobytes()
            starts, ends = _spans(words, hit, k)
            values[k] = b"".join(raw[x:y] for x, y in zip([0, *ends], [*starts, len(raw)])).decode()
        at = batch.schema.get_field_index("text")
        return batch.set_column(at, batch.schema.field(at), pa.array(values, texts.type)).filter(pa.array(kept))

    return _search_all(documents, items, window, clean, documents.schema)
