"""Packs tokenised documents into training windows by best-fit decreasing.

Each task packs the documents it reads, a bounded number of tokens at a time,
so nothing is shuffled.  Documents longer than a window are first cut into full
windows.  What remains goes, longest first, into the tightest open window that
holds it, found in a segment tree over the remaining capacities.  Gaps that are
left are closed by cutting the documents of the emptiest windows.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from mobiflow.llm.bpe_codec import WordCodec
from mobiflow.llm.token_counts import plain_tokenizer
from mobiflow.llm.words import slices

WINDOW = 4096
#: Stands after the last token of each document.
END = 2
#: Tokens packed together by a task; about four bytes each are held.
GATHERED = 4_000_000
#: Words a task remembers before it starts anew.
KNOWN_WORDS = 500_000


class Piece(NamedTuple):
    """``length`` tokens of document ``doc`` from token ``start`` on."""

    doc: int
    start: int
    length: int


class OpenWindows:
    """Windows with room left, in a segment tree over their remaining capacity."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.held: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, window: int, capacity: int) -> None:
        self.held[capacity].append(window)
        self._change(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove the window with the least capacity of at least ``need``; (window, capacity)."""
        counts, node = self.counts, need + self.leaves
        if not counts[node]:
            while node > 1 and (node & 1 or not counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not counts[2 * node])
        capacity = node - self.leaves
        self._change(capacity, -1)
        return self.held[capacity].pop(), capacity


def pack(lengths: list[int], size: int = WINDOW) -> list[list[Piece]]:
    """The pieces of each window, for documents of the given lengths.

    All windows are full but the last ones: what is left for them is cut into
    windows whose lengths are falling powers of two.
    """
    windows, rests = [], []
    for doc, length in enumerate(lengths):
        whole = length - length % size
        windows.extend([Piece(doc, start, size)] for start in range(0, whole, size))
        if whole < length:
            rests.append(Piece(doc, whole, length - whole))
    rests.sort(key=lambda piece: (-piece.length, piece.doc))
    opened: list[list[Piece]] = []
    room: list[int] = []
    tree = OpenWindows(size)
    for piece in rests:
        window, capacity = tree.take(piece.length) or (len(opened), size)
        if window == len(opened):
            opened.append([])
            room.append(size)
        opened[window].append(piece)
        room[window] = capacity - piece.length
        if room[window]:
            tree.add(window, room[window])
    return windows + _close_gaps(opened, room, size)


def _close_gaps(windows: list[list[Piece]], room: list[int], size: int) -> list[list[Piece]]:
    """Fill the fullest windows up with the pieces of the emptiest ones."""
    order = sorted(range(len(windows)), key=lambda i: (room[i], i))
    full, left = divmod(size * len(windows) - sum(room), size)
    loose = [piece for i in order[full:] for piece in windows[i]]
    for i in order[:full]:
        windows[i] += _cut_off(loose, room[i])
    packed = [windows[i] for i in order[:full]]
    while left:
        part = 1 << (left.bit_length() - 1)
        packed.append(_cut_off(loose, part))
        left -= part
    return packed


def _cut_off(loose: list[Piece], room: int) -> list[Piece]:
    """Take ``room`` tokens from the end of ``loose``, cutting the last piece if it is longer."""
    taken = []
    while room:
        piece = loose.pop()
        length = min(piece.length, room)
        taken.append(piece._replace(length=length))
        if length < piece.length:
            loose.append(piece._replace(start=piece.start + length, length=piece.length - length))
        room -= length
    return taken


class WordIds:
    """Token ids of whole columns, encoding each distinct word once.

    The tokenizer drops white space and merges within words only, so every
    run of other characters can be encoded alone.
    """

    def __init__(self, tokenizer: Tokenizer, end: int):
        self.codec, self.tokenize, self.end = WordCodec(tokenizer, {}), tokenizer.model.tokenize, end
        self.clear()

    def clear(self) -> None:
        #: Ids of all known words, one after another, and where each begins; word 0 ends a document.
        self.ids, self.edges = array("i", [self.end]), array("q", [0, 1])
        self.numbers: dict[str, int] = {}

    def add(self, word: str, ids: Sequence[int]) -> int:
        self.ids.extend(ids)
        self.numbers[word] = number = len(self.edges) - 1
        self.edges.append(len(self.ids))
        return number

    def number(self, word: str) -> int:
        """The number of a word that has not been seen yet."""
        if word.isascii() and word.isalpha():
            piece = word.lower()
            known = self.numbers.get(piece) or self.add(piece, [t.id for t in self.tokenize(piece)])
            self.numbers[word] = known
            return known
        ids = array("i")
        for piece in self.codec.units(word):
            known = self.numbers.get(piece) or self.add(piece, self.codec.encode(piece))
            ids.extend(self.ids[self.edges[known] : self.edges[known + 1]])
        return self.numbers.get(word) or self.add(word, ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with its end, and where each text begins; null counts as ''."""
        if len(self.numbers) > KNOWN_WORDS:
            self.clear()
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = pc.dictionary_encode(words.flatten())
        get, number = self.numbers.get, self.number
        numbers = np.array([get(word) or number(word) for word in coded.dictionary.to_pylist()], np.int64)
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        at = np.insert(numbers[coded.indices.to_numpy()], offsets[1:], 0)
        edges = np.array(self.edges)
        counts = np.diff(edges)[at]
        ends = np.cumsum(counts)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(edges[at] - (ends - counts), counts)
        return np.array(self.ids)[places], np.concatenate([[0], ends[offsets[1:] + np.arange(len(texts))]])


def pack_documents(documents: DataFrame, definition: str, size: int = WINDOW, end: int = END) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset) of every piece.

    ``definition`` is the JSON text of a BPE tokenizer that drops white space.
    Each document is its tokens and ``end``; a null or blank text is ``end``
    alone.  ``start`` counts the document's tokens before the piece and
    ``offset`` those before it in its sequence.  Sequences hold ``size`` tokens
    or a smaller power of two, so none has to be padded.
    """
    return _run(documents, definition, size, end, "ids array<int>", _ids)


def packing_report(documents: DataFrame, definition: str, size: int = WINDOW, end: int = END) -> DataFrame:
    """The pieces of ``pack_documents`` with a CRC-32 of their ids as little-endian 32-bit integers."""
    return _run(documents, definition, size, end, "ids_crc32 long", _checksums)


def _ids(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    edges = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    held = np.concatenate([ids[a:b] for a, b in zip(starts, ends)])
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(held))


def _checksums(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    data = memoryview(ids.astype("<u4")).cast("B")
    return pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts, ends)], pa.int64())


def _run(documents: DataFrame, definition: str, size: int, end: int, column: str, contents: Callable) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def packed(docs: pa.ChunkedArray, held: list[np.ndarray], lengths: np.ndarray, first: int) -> Iterator[pa.RecordBatch]:
        windows = pack(lengths.tolist(), size)
        pieces = np.array([piece for window in windows for piece in window])
        doc, start, length = pieces.T
        counts = [len(window) for window in windows]
        ends = np.cumsum(length)
        begins = np.concatenate([[0], np.cumsum(lengths)])[doc] + start
        opened = ends - length
        heads = np.repeat(opened[np.concatenate([[0], np.cumsum(counts)[:-1]])], counts)
        table = pa.table(
            {
                "doc_id": docs.take(pa.array(doc)),
                "start": start,
                "length": length,
                column.split()[0]: contents(np.concatenate(held), begins, begins + length),
                "doc_tokens": lengths[doc],
                "sequence_id": first + np.repeat(np.arange(len(windows)), counts),
                "offset": opened - heads,
            }
        )
        yield from table.combine_chunks().to_batches(max_chunksize=10_000)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sequence = WordIds(plain_tokenizer(shared.value), end), TaskContext.get().partitionId() << 32
        docs, held, lengths, gathered = [], [], [], 0
        for batch in slices(batches, "text"):
            ids, first = words.encode(batch.column("text"))
            docs.append(batch.column("doc_id").cast(pa.int64()))
            held.append(ids)
            lengths.append(np.diff(first))
            gathered += len(ids)
            if gathered >= GATHERED:
                yield from packed(pa.chunked_array(docs), held, np.concatenate(lengths), sequence)
                sequence += gathered
                docs, held, lengths, gathered = [], [], [], 0
        if gathered:
            yield from packed(pa.chunked_array(docs), held, np.concatenate(lengths), sequence)

    schema = f"doc_id long, start long, length long, {column}, doc_tokens long, sequence_id long, offset long"
    return documents.select("doc_id", "text").mapInArrow(scan, schema)
