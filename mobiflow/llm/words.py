"""Vectorised word splitting and hashing of Arrow text columns.

Works on the UTF-8 bytes of a whole column slice at once.  The separators are
ASCII bytes, which never occur inside a longer UTF-8 sequence, so splitting
bytes gives the same words as splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a single longer text is handled alone.
SLICE_BYTES = 1 << 19

_ALL = np.arange(256)
_UPPER = (_ALL >= 0x41) & (_ALL <= 0x5A)
#: Everything but white space.
NOT_SPACE = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
#: ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = ((_ALL >= 0x30) & (_ALL <= 0x39)) | _UPPER | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80)

_VALUE = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
_VALUE[_UPPER] = _VALUE[0x61:0x7B]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


@lru_cache(maxsize=1)
def _remembered_powers() -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(SLICE_BYTES, _BASE)), np.cumprod(np.full(SLICE_BYTES, _INVERSE))


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, the same for every slice."""
    if count <= SLICE_BYTES:
        return tuple(powers[:count] for powers in _remembered_powers())
    return np.cumprod(np.full(count, _BASE)), np.cumprod(np.full(count, _INVERSE))


class Words(NamedTuple):
    """Words of a column slice: ``hashes[i]`` spans bytes ``starts[i]:ends[i]``
    of ``data``; text k holds words ``first[k]:first[k + 1]`` and bytes
    ``offsets[k]:offsets[k + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    total: np.ndarray
    inverse: np.ndarray

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges; equal bytes agree wherever they stand, since
        the power at the first byte is divided out of the running sum."""
        return mix((self.total[ends] - self.total[starts]) * self.inverse[starts])

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``limit`` bytes in each piece."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts; null counts as ''."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Runs of ``word_bytes`` in each text, hashed with A-Z taken as a-z.

    A word's hash is a polynomial of its bytes modulo 2**64, cut out of one
    running sum over the slice.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        zero = none.astype(np.uint64)
        return Words(zero, none, none, np.zeros(len(offsets), np.int64), data, offsets, zero, zero)
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    at = offsets[:-1][full]
    opens[at] = inside[at]
    at = offsets[1:][full] - 1
    closes[at] = inside[at]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    powers, inverse = _powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.take(_VALUE, data, out=total[1:])
    total[1:] *= powers
    np.cumsum(total[1:], out=total[1:])
    words = Words(total, starts, ends, np.searchsorted(starts, offsets), data, offsets, total, inverse)
    return words._replace(hashes=words.hash_spans(starts, ends))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, texts): distinct ``size``-word shingles of each text, sorted by
    text and hash.  A text of fewer words, but not none, is one shingle."""
    counts = np.diff(words.first)
    owners, h = words.owners(), words.hashes
    whole = np.zeros(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.array(
            [_sequence(h[words.first[k] : words.first[k + 1]][:, None])[0] for k in short], np.uint64
        )
    n = max(0, len(h) - size + 1)
    fits = owners[:n] == owners[size - 1 :] if n else np.zeros(0, bool)
    runs = _sequence(np.stack([h[j : n + j] for j in range(size)]))[fits] if n else np.zeros(0, np.uint64)
    texts = np.concatenate([owners[:n][fits], short]) if n else short
    found = np.concatenate([runs, whole])
    order = np.lexsort((found, texts))
    found, texts = found[order], texts[order]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (texts[1:] != texts[:-1])
    return found[fresh], texts[fresh]


def _sequence(rows: np.ndarray) -> np.ndarray:
    """Hash each column of word hashes, in order."""
    total = np.full(rows.shape[1], len(rows), np.uint64)
    for row in rows:
        total = mix(total * _BASE + row)
    return total
