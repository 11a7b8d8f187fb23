"""Packing of tokenised documents into training sequences of fixed length.

A vector bin packing: every sequence has room for so many tokens, document pieces and
loss-bearing tokens at once. A piece goes to the open sequence whose free room points
the way the piece's own demands do (the largest dot product of the two). Each task
packs the documents it reads, so nothing is shuffled.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.encoding import load_tokenizer, slices
from starling.llm.merging import PLAIN, byte_symbols

RESULT = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, loss_tokens long")
# How byte-level vocabularies cut a text before merging.
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass(eq=False)
class Piece:
    """Part of one document: its ids from ``start``, and how many of them bear loss."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    @property
    def loss(self) -> int:
        return len(self.ids) - (self.start == 0)  # nothing predicts a document's first id

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:n], self.doc_tokens),
                Piece(self.doc_id, self.start + n, self.ids[n:], self.doc_tokens))


@dataclass(eq=False)
class Sequence:
    pieces: list[Piece] = field(default_factory=list)
    tokens: int = 0
    loss: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.tokens += len(piece.ids)
        self.loss += piece.loss


class Packer:
    """Packs pieces under limits on tokens, pieces and loss-bearing tokens.

    At most ``open_sequences`` stay open. Beyond that the fullest is closed: it is
    filled up by cutting the piece at hand, or, where another limit forbids this, cut back to
    a power of two, which needs no padding; what is cut off is packed again.
    """

    def __init__(self, tokens: int = 2048, segments: int = 64, loss: int = 2048, open_sequences: int = 32):
        self.room = np.array([tokens, segments, loss], float)
        self.tokens, self.segments, self.loss, self.most_open = tokens, segments, loss, open_sequences
        self.open: list[Sequence] = []

    def _fits(self, s: Sequence, piece: Piece) -> bool:
        return (s.tokens + len(piece.ids) <= self.tokens and len(s.pieces) < self.segments
                and s.loss + piece.loss <= self.loss)

    def _best(self, piece: Piece) -> Sequence | None:
        fitting = [s for s in self.open if self._fits(s, piece)]
        if not fitting:
            return None
        free = self.room - np.array([(s.tokens, len(s.pieces), s.loss) for s in fitting])
        demand = np.array([len(piece.ids), 1, piece.loss]) / self.room
        return fitting[int(np.argmax(free / self.room @ demand))]

    def add(self, piece: Piece) -> Iterator[Sequence]:
        """Place a piece; yields the sequences that this completes."""
        most = min(self.tokens, self.loss)
        while len(piece.ids) > most:
            part, piece = piece.cut(most)
            yield from self.add(part)
        while True:
            if best := self._best(piece):
                best.add(piece)
                if best.tokens == self.tokens:
                    self.open.remove(best)
                    yield best
                return
            if len(self.open) < self.most_open:
                self.open.append(Sequence())
                continue
            fullest = max(self.open, key=lambda s: s.tokens)
            gap = self.tokens - fullest.tokens
            if 0 < gap < len(piece.ids) and len(fullest.pieces) < self.segments and fullest.loss + gap <= self.loss:
                part, piece = piece.cut(gap)
                fullest.add(part)
                self.open.remove(fullest)
                yield fullest
            else:
                self.open.remove(fullest)
                yield from self._cut_back(fullest)

    def _cut_back(self, s: Sequence) -> Iterator[Sequence]:
        """Yield ``s`` as sequences whose lengths are powers of two."""
        left = list(reversed(s.pieces))
        rest = s.tokens
        while rest:
            part = Sequence()
            size = 1 << (rest.bit_length() - 1)
            while part.tokens < size:
                piece = left.pop()
                if len(piece.ids) > size - part.tokens:
                    piece, after = piece.cut(size - part.tokens)
                    left.append(after)
                part.add(piece)
            rest -= size
            yield part

    def finish(self) -> Iterator[Sequence]:
        """Close what is open: packed once more in order, cutting freely, then cut back."""
        pieces = [p for s in self.open for p in s.pieces]
        self.open = []
        last = Sequence()
        for piece in sorted(pieces, key=lambda p: -len(p.ids)):
            while len(piece.ids):
                n = min(len(piece.ids), self.tokens - last.tokens, self.loss - last.loss)
                if n == 0 or len(last.pieces) == self.segments:
                    yield from [last] if last.tokens == self.tokens else self._cut_back(last)
                    last = Sequence()
                    continue
                part, piece = piece.cut(n)
                last.add(part)
        if last.tokens:
            yield from [last] if last.tokens == self.tokens else self._cut_back(last)


class TextEncoder:
    """Token ids of whole texts by a byte-level tokenizer without end-of-word tokens.

    Plain texts are merged by the vocabulary's ranks, which gives the tokenizer's own ids
    several times faster; texts with other characters or special tokens go through the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        byte = {c: b for b, c in enumerate(byte_symbols())}
        ranks = {bytes(byte[c] for c in token): i for token, i in json.loads(tokenizer_json)["model"]["vocab"].items()
                 if all(c in byte for c in token)}
        self.ranked = tiktoken.Encoding("corpus", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for text in texts:
            if PLAIN.fullmatch(text) and not any(s in text for s in self.special):
                yield self.ranked.encode_to_numpy(text)
            else:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, tokens: int = 2048,
                   segments: int = 64, loss_tokens: int = 2048) -> DataFrame:
    """One row per document piece with its place in a packed sequence.

    Every document is its ids plus ``end_id``; null and empty texts are ``end_id`` alone,
    and repeated ``doc_id`` are separate documents. Documents may be cut anywhere. A
    ``sequence_id`` is unique in the result; other columns of ``docs`` are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TextEncoder(tokenizer_json), Packer(tokens, segments, loss_tokens)
        number = TaskContext.get().partitionId() << 40

        def rows(sequences) -> pa.RecordBatch:
            nonlocal number
            out = []
            for s in sequences:
                offset = 0
                for p in s.pieces:
                    out.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids), p.doc_tokens, number, offset, p.loss))
                    offset += len(p.ids)
                number += 1
            columns = zip(*out) if out else [[]] * 8
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in RESULT.split(", ")])

        for batch in batches:
            for first, texts in slices(batch.column(1)):
                ids = batch.column(0).slice(first, len(texts)).to_pylist()
                yield rows(s for doc_id, found in zip(ids, encoder.encode(texts))
                           for s in packer.add(Piece(doc_id, 0, np.append(found, np.uint32(end_id)), len(found) + 1)))
        yield rows(packer.finish())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, RESULT)
