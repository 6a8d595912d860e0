"""A minimal acyclic transducer from words to token ids, read from a mapped file.

Words that end alike share their last states.  Each edge adds a number to the
running sum, so that every word ends on its own rank, which points at its ids.
"""

from __future__ import annotations

import mmap
from collections.abc import Mapping

import numpy as np


def compile_lexicon(words: Mapping[str, list[int]]) -> bytes:
    """The transducer for ``words`` as bytes, for a file or a test."""
    ranked = sorted((word.encode(), ids) for word, ids in words.items())
    registry: dict[tuple, int] = {}
    edges: list[tuple] = []
    finals: list[bool] = []
    counts: list[int] = []

    def freeze(node: list) -> int:
        """The number of the state equal to ``node``, new or shared."""
        key = (node[0], tuple(node[1]))
        if key not in registry:
            registry[key] = len(edges)
            edges.append(key[1])
            finals.append(node[0])
            counts.append(node[0] + sum(counts[target] for _, target in node[1]))
        return registry[key]

    # path[k] is the open state after k bytes: [is a word, [(byte, state), ...]].
    path: list[list] = [[False, []]]
    before = b""
    for word, _ in ranked:
        same = next((k for k, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
        _close(path, before, same, freeze)
        path.extend([False, []] for _ in word[same:])
        path[-1][0] = True
        before = word
    _close(path, before, 0, freeze)
    root = freeze(path[0])

    first = np.cumsum([0, *map(len, edges)], dtype=np.uint32)
    labels = bytes(label for state in edges for label, _ in state)
    targets = [target for state in edges for _, target in state]
    skips = []
    for state, final in zip(edges, finals):
        passed = int(final)
        for _, target in state:
            skips.append(passed)
            passed += counts[target]
    ids = np.array([i for _, row in ranked for i in row], np.uint32)
    rows = np.cumsum([0, *(len(row) for _, row in ranked)], dtype=np.uint32)
    parts = [first, np.array(targets, np.uint32), np.array(skips, np.uint32), np.array(finals, np.uint32), rows, ids]
    header = np.array([root, len(labels), *map(len, parts)], np.uint32)
    return header.tobytes() + b"".join(p.tobytes() for p in parts) + labels


def _close(path: list[list], word: bytes, keep: int, freeze) -> None:
    """Freeze the open states of ``word`` beyond its first ``keep`` bytes."""
    while len(path) > keep + 1:
        node = path.pop()
        path[-1][1].append((word[len(path) - 1], freeze(node)))


class Lexicon:
    """Looks words up in a compiled transducer without loading it."""

    def __init__(self, data: mmap.mmap | bytes):
        self.data = data
        numbers = memoryview(data)[: len(data) - len(data) % 4].cast("I")
        self.root, n_labels, *sizes = numbers[:8]
        at, parts = 8, []
        for size in sizes:
            parts.append(numbers[at : at + size])
            at += size
        self.first, self.targets, self.skips, self.finals, self.rows, self.ids = parts
        self.labels = 4 * at

    @classmethod
    def open(cls, path: str) -> Lexicon:
        with open(path, "rb") as file:
            return cls(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    def get(self, word: str) -> list[int] | None:
        """The word's ids, or None for a word that was not compiled."""
        state, rank = self.root, 0
        for byte in word.encode():
            edge = self.data.find(byte.to_bytes(), self.labels + self.first[state], self.labels + self.first[state + 1])
            if edge < 0:
                return None
            edge -= self.labels
            rank += self.skips[edge]
            state = self.targets[edge]
        return self.ids[self.rows[rank] : self.rows[rank + 1]].tolist() if self.finals[state] else None
