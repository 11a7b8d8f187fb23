"""A minimal acyclic transducer from words to token ids, stored as flat arrays.

Words that end alike share their last states. Every transition carries the number of
words that sort before it in its state, so the sum along a path is the word's rank,
and the rank finds the ids in the output table. The arrays are written one after
another into a buffer that readers map into memory instead of parsing it.
"""

from __future__ import annotations

import mmap
import tempfile
from itertools import pairwise

import numpy as np

# The parts of the buffer, in order, with their types.
PARTS = (("keys", "<i8"), ("target", "<i4"), ("skip", "<i4"), ("final", "<i1"), ("start", "<i8"), ("ids", "<u4"))


def _states(words: list[bytes]) -> tuple[list[dict[int, int]], list[bool], int]:
    """Minimal automaton of sorted distinct words: transitions, final flags, first state."""
    edges: list[dict[int, int]] = []
    final: list[bool] = []
    known: dict[tuple, int] = {}

    def settle(node: list) -> int:
        signature = (node[1], tuple(node[0].items()))
        if signature not in known:
            known[signature] = len(edges)
            edges.append(node[0])
            final.append(node[1])
        return known[signature]

    path = [[{}, False]]  # the states of the last word, which can still change
    for word, following in pairwise([*words, b""]):
        for _ in word[len(path) - 1:]:
            path.append([{}, False])
        path[len(word)][1] = True
        shared = 0
        while shared < min(len(word), len(following)) and word[shared] == following[shared]:
            shared += 1
        while len(path) - 1 > shared:
            state = settle(path.pop())
            path[-1][0][word[len(path) - 1]] = state
    return edges, final, settle(path[0])


def compile_lexicon(outputs: dict[bytes, list[int]]) -> bytes:
    """The transducer of ``outputs`` (word to token ids) as one buffer."""
    words = sorted(outputs)
    edges, final, first = _states(words)
    below = [0] * len(edges)  # words accepted from a state; targets always come earlier
    keys, target, skip = [], [], []
    for state, out in enumerate(edges):
        below[state] = int(final[state])
        for label, to in sorted(out.items()):
            keys.append(state << 8 | label)
            target.append(to)
            skip.append(below[state])
            below[state] += below[to]
    start = np.cumsum([0, *(len(outputs[w]) for w in words)])
    parts = {"keys": keys, "target": target, "skip": skip, "final": final, "start": start,
             "ids": [i for w in words for i in outputs[w]]}
    arrays = [np.asarray(parts[name], kind) for name, kind in PARTS]
    return np.array([first, *map(len, arrays)], "<i8").tobytes() + b"".join(a.tobytes() for a in arrays)


class Lexicon:
    """Read-only view of a compiled lexicon in a memory-mapped file."""

    def __init__(self, buffer: bytes):
        with tempfile.TemporaryFile() as file:  # has no name, so it goes with the mapping
            file.write(buffer)
            file.flush()
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        head = np.frombuffer(self._map, "<i8", len(PARTS) + 1)
        self.first, at = int(head[0]), head.nbytes
        for (name, kind), n in zip(PARTS, head[1:].tolist()):
            setattr(self, name, np.frombuffer(self._map, kind, n, at))
            at += n * np.dtype(kind).itemsize

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Rank of every word in the lexicon, -1 for words that are not in it.

        All words walk through the automaton together, one byte a step.
        """
        rank = np.full(len(words), -1, np.int64)
        if not len(self.keys) or not words:
            return rank
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), np.uint8)
        alive = np.flatnonzero(lengths > 0)
        state = np.full(len(alive), self.first, np.int64)
        found = np.zeros(len(alive), np.int64)
        step = 0
        while len(alive):
            key = state << 8 | text[starts[alive] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[at] == key
            alive, at = alive[there], at[there]
            state, found = self.target[at].astype(np.int64), found[there] + self.skip[at]
            step += 1
            ended = lengths[alive] == step
            accepted = ended & (self.final[state] == 1)
            rank[alive[accepted]] = found[accepted]
            alive, state, found = alive[~ended], state[~ended], found[~ended]
        return rank

    def output(self, rank: int) -> np.ndarray:
        return self.ids[self.start[rank]:self.start[rank + 1]]
