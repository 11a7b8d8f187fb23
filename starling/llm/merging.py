"""Exact byte-pair merging of single words, for byte-level vocabularies."""

from __future__ import annotations

import json
import re

import numpy as np

# Letters and numbers up to the end of Latin Extended-B.
_L, _N = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
# Texts of these characters can be cut by the pattern below; others are left to the tokenizer.
PLAIN = re.compile("[\t\n\r -~¡-ɏ]*")
# How vocabularies with end-of-word tokens cut a plain text before merging.
WORD_PATTERN = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_L}]+|[{_N}]|[^\\s{_L}{_N}]+")


def byte_symbols() -> list[str]:
    """The character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the rest for U+0100 and up in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(other)) for b in range(256)]


class Merger:
    """Merges the parts that a text is cut into, all of them together."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.inner = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.final = np.array([vocab[c + suffix] for c in byte_symbols()], np.int64)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys)  # of each pair, in the order of the pairs' keys
        self.keys = keys[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair among the merges; their number where a pair never merges."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], len(self.keys))

    def merge(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all parts, one part after another, and how many each part has.

        All parts take their next merge, the leftmost of the lowest rank, at the same time.
        """
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        coded = [p.encode() for p in parts]
        sizes = np.array([len(c) for c in coded])
        text = np.frombuffer(b"".join(coded), np.uint8)
        ids, of = self.inner[text], np.repeat(np.arange(len(parts)), sizes)
        last = np.cumsum(sizes) - 1
        ids[last] = self.final[text[last]]
        never = len(self.keys)
        ranks = np.append(self._ranks(ids[:-1], ids[1:]), never)
        ranks[last] = never
        done_ids, done_of = [], []
        while len(ids):
            starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            going = best >> 32 < never
            if not going.all():  # parts without a merge left are done
                stay = np.repeat(going, np.diff(np.r_[starts, len(ids)]))
                done_ids.append(ids[~stay])
                done_of.append(of[~stay])
                moved = np.cumsum(stay) - 1
                ids, of, ranks = ids[stay], of[stay], ranks[stay]
                best = best[going]
                at = moved[best & 0xFFFFFFFF]
            else:
                at = best & 0xFFFFFFFF
            if not len(at):
                break
            ids[at] = self.merged[best >> 32]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            ids, of, ranks = ids[stay], of[stay], ranks[stay]
            at = at - np.arange(len(at))  # one symbol has gone from each part before
            for left in (at - 1, at):
                left = left[(left >= 0) & (left < len(ids) - 1)]
                same = of[left] == of[left + 1]
                ranks[left] = np.where(same, self._ranks(ids[left], ids[left + 1]), never)
            ranks[-1] = never
        of = np.concatenate(done_of)
        return np.concatenate(done_ids)[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(parts))
