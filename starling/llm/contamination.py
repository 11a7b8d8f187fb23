"""Passages of benchmark items in documents, found by one Aho-Corasick automaton.

The automaton holds every window of consecutive words of all items. Documents are read once
in a normalised form whose words are then traced back to the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.words import WORD_BYTES

SPACE = 32
# Windows in one automaton, which takes about 2 KB for each.
MOST_WINDOWS = 100_000
RESULT = "doc_id long, n_words long, n_hit long, items array<string>, passages array<struct<start: long, end: long>>"


def normalised(text: str | None) -> str:
    """The words of ``text`` with a space before and after each, one character for each byte of UTF-8."""
    return f" {b' '.join((text or '').encode().translate(WORD_BYTES).split()).decode('latin-1')} "


def item_parts(items: Iterable[tuple[str | None, str | None]], width: int, most: int = MOST_WINDOWS) -> list[list[tuple[str | None, list[str]]]]:
    """Items as words, in parts of at most ``most`` windows; a longer item is cut so that every window stays whole."""
    parts: list[list[tuple[str | None, list[str]]]] = [[]]
    room = most
    for item, text in items:
        words = normalised(text).split(" ")[1:-1]
        first, windows = 0, max(1, len(words) - width + 1) if words != [""] else 0
        while first < windows:
            if not room:
                parts.append([])
                room = most
            n = min(room, windows - first)
            parts[-1].append((item, words[first:first + n + width - 1]))
            first, room = first + n, room - n
    return parts


class Benchmark:
    """An automaton over the windows of ``width`` consecutive words of ``(item_id, words)`` pairs."""

    def __init__(self, items: list[tuple[str | None, list[str]]], width: int):
        having: dict[str, set[str]] = defaultdict(set)
        size: dict[str, int] = {}
        for item, words in items:
            for first in range(max(1, len(words) - width + 1)):
                own = words[first:first + width]
                having[window := f" {' '.join(own)} "].update([item] if item is not None else [])
                size[window] = len(own)
        self.automaton = ahocorasick.Automaton()
        for window, own in having.items():
            self.automaton.add_word(window, (size[window], own))
        self.automaton.make_automaton()

    def find(self, text: str) -> tuple[np.ndarray, set[str]]:
        """Whether each word of the normalised ``text`` lies in a window, and the items that have those windows."""
        found = list(self.automaton.iter(text)) if len(self.automaton) else []
        if not found:
            return np.zeros(0, bool), set()
        spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == SPACE)
        after = np.searchsorted(spaces, [end for end, _ in found])  # the window's last word is the one before
        change = np.zeros(len(spaces), np.int64)
        np.add.at(change, after - [size for _, (size, _) in found], 1)
        np.add.at(change, after, -1)
        return np.cumsum(change)[:-1] > 0, set().union(*{id(own): own for _, (_, own) in found}.values())


def passages(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Start and end, in characters of the original ``text``, of every run of words that are ``hit``."""
    data = text.encode()
    inside = np.frombuffer(data.translate(WORD_BYTES), np.uint8) != SPACE
    edges = np.diff(np.r_[False, inside, False].astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    runs = np.diff(np.r_[False, hit, False].astype(np.int8))
    # characters before each byte
    before = np.r_[0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)]
    return [{"start": int(before[starts[a]]), "end": int(before[ends[b - 1]])}
            for a, b in zip(np.flatnonzero(runs == 1), np.flatnonzero(runs == -1))]


def find_contamination(docs: DataFrame, items: DataFrame, width: int = 10, most_bytes: int = 64 << 20) -> DataFrame:
    """Words of every document that lie in a passage it shares with an item.

    ``docs``: ``doc_id``, ``text``; ``items``: ``item_id``, ``text``. Words are runs of ASCII letters,
    digits and characters beyond ASCII, with A-Z in lower case. A passage is shared from ``width`` consecutive
    words on; an item of fewer words is shared when all of them stand together. Returns, per
    row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, the sorted ids of shared ``items`` as strings, and the
    ``passages`` as character ranges of the original text.

    Null and empty texts have no words; such items are never shared. Items without an id mark
    words but aren't named; items that share an id count as one. Other columns are ignored.

    The items' words go to every task, at most ``most_bytes`` of text. Up to 100,000 windows make
    one automaton; of a larger benchmark each task has one part's automaton at a time.
    """
    items = items.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > most_bytes:
        raise ValueError(f"the items have {size} bytes, more than {most_bytes}: search for them in several calls")
    known = docs.sparkSession.sparkContext.broadcast(item_parts(items.toLocalIterator(), width))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = lru_cache(1)(lambda part: Benchmark(known.value[part], width))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            n_words = [0] * len(texts)
            hits: dict[int, np.ndarray] = {}
            shared: list[set[str]] = [set() for _ in texts]
            for part in range(len(known.value)):
                for i, text in enumerate(texts):
                    plain = normalised(text)
                    n_words[i] = plain.count(" ") - 1 if plain != "  " else 0
                    hit, own = benchmark(part).find(plain)
                    if len(hit):
                        hits[i] = hits[i] | hit if i in hits else hit
                        shared[i] |= own
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n_words, pa.int64()),
                pa.array([int(hits[i].sum()) if i in hits else 0 for i in range(len(texts))], pa.int64()),
                pa.array([sorted(own) for own in shared], pa.list_(pa.string())),
                pa.array([passages(text, hits[i]) if i in hits else [] for i, text in enumerate(texts)],
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "n_words", "n_hit", "items", "passages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, RESULT)
