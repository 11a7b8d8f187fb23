"""Removal of byte strings that an earlier document holds already.

Every string of ``length`` bytes belongs to its minimiser, the piece of it with the
smallest hash, so equal strings always meet in the bucket of their minimiser. Strings
whose minimiser only one document has are left out. The others are sorted in their
bucket into a Burrows-Wheeler transform, and breadth-first backward extension splits
its intervals by increasing common prefix; where it stops, at ``length`` bytes, the
strings that are still together are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.slices import (
    MESSAGES, answers_to, carried_columns, exchange, messages, rows_of, sliced, split_by_bucket, unpack)

LENGTH = 50
SEED = 20  # bytes of a minimiser
BUCKET_BYTES = 1 << 20
SEPARATOR = 0xFF  # never part of UTF-8
NOBODY = np.iinfo(np.int64).max
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` sorted by at least ``depth`` bytes from each, by prefix doubling.

    Each round sorts numbers that hold the ranks of two halves and, where it fits in, the
    position itself, which is much faster than sorting positions by them.
    """
    n = len(text)
    bits = np.uint64(max(n.bit_length(), 8))
    position = np.arange(n, dtype=np.uint64)
    mask, rank, known = np.uint64((1 << int(bits)) - 1), text.astype(np.uint64), 1
    while True:
        key = rank << bits
        key[:-known] |= rank[known:]
        if 3 * bits <= 64:
            ordered = np.sort(key << bits | position)
            order = (ordered & mask).astype(np.int64)
            ordered >>= bits
        else:
            order = np.argsort(key)
            ordered = key[order]
        known *= 2
        if known >= depth:
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]], dtype=np.uint64)


def equal_prefixes(text: np.ndarray, length: int, known: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """``(order, group)``: sorted positions, and a number that equal ``length``-byte strings share.

    Holds for strings without a separator. Intervals of the transform are extended to
    the left by one byte a level; an interval that ends at a new place shows that the two
    suffixes there have a common prefix shorter than the level, and only such intervals
    are extended further. What no level reaches has ``length`` bytes in common or more.
    The first ``known`` levels (8 at most) are read off the suffixes' first bytes.
    """
    n, known = len(text), min(known, length)
    order = suffix_order(text, length)
    padded = np.r_[text, np.zeros(known, np.uint8)]
    prefix = np.zeros(n, np.uint64)
    for k in range(known):
        prefix = prefix << np.uint64(8) | padded[order + k]
    ends, fresh = np.ones(n + 1, bool), np.zeros(n + 1, bool)
    ends[1:n] = prefix[1:] != prefix[:-1]
    prefix = prefix >> np.uint64(8)
    fresh[1:n] = ends[1:n] & (prefix[1:] == prefix[:-1])
    bounds = np.flatnonzero(ends)
    at = np.flatnonzero(fresh[bounds])
    low, high = bounds[at - 1], bounds[at]

    last = text[order - 1]  # the transform: the byte before each suffix
    rows = np.argsort(last, kind="stable")
    before = np.empty(n, np.int64)  # row of the suffix that starts one byte earlier
    before[rows] = np.arange(n)
    following = np.full(n, n, np.int64)  # next row with the same byte
    same = last[rows[1:]] == last[rows[:-1]]
    following[rows[:-1][same]] = rows[1:][same]
    places = last[rows].astype(np.int64) * (n + 1) + rows
    for _ in range(length - known):
        sizes = high - low
        inside = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        of = np.repeat(np.arange(len(low)), sizes)
        # the last row of each byte in its interval ends that byte's extension
        final = (following[inside] >= high[of]) & (last[inside] != SEPARATOR)
        inside, of = inside[final], of[final]
        new = ~ends[before[inside] + 1]
        inside, of = inside[new], of[new]
        high = before[inside] + 1
        ends[high] = True
        low = np.searchsorted(places, last[inside].astype(np.int64) * (n + 1) + low[of])
    return order, np.cumsum(ends[:n])


def first_owners(pieces: list[bytes], owners: np.ndarray, length: int = LENGTH, known: int = 8) -> list[np.ndarray]:
    """For each piece, the smallest owner of every ``length``-byte string that starts in it."""
    text = np.frombuffer(bytes([SEPARATOR]).join([*pieces, b""]), np.uint8)
    sizes = np.array([len(p) + 1 for p in pieces])
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(owners, sizes)
    whole = np.arange(len(text)) <= np.repeat(starts + sizes - 1 - length, sizes)
    order, group = equal_prefixes(text, length, known)
    owner[~whole] = NOBODY
    least = np.minimum.reduceat(owner[order], np.flatnonzero(np.r_[True, group[1:] != group[:-1]]))
    first = np.empty(len(text), np.int64)
    first[order] = least[group - group[0]]
    return [first[s:s + n - length] for s, n in zip(starts.tolist(), sizes.tolist())]


def minimisers(text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring ``LENGTH``-byte strings with the same minimiser.

    Returns first and last string of each run, the hash of the minimiser and the number
    of the document. Strings that would cross documents are left out.
    """
    nothing = (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    if len(text) < LENGTH:
        return nothing
    # hash of the SEED bytes at each place, from three overlapping runs of 8
    eight = text.astype(np.uint64)
    for k in (1, 2, 4):
        eight = eight[:-k] | eight[k:] << np.uint64(8 * k)
    n = len(text) - SEED + 1
    seed = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    seed ^= seed >> np.uint64(32)
    seed += eight[8:8 + n]
    seed *= np.uint64(0xBF58476D1CE4E5B9)
    seed ^= seed >> np.uint64(29)
    seed += eight[12:12 + n]
    seed *= np.uint64(0x94D049BB133111EB)
    seed ^= seed >> np.uint64(32)
    # sliding minimum over the LENGTH - SEED + 1 seeds of every string, by doubling
    width, low, have = LENGTH - SEED + 1, seed, 1
    while have * 2 <= width:
        low = np.minimum(low[:len(low) - have], low[have:])
        have *= 2
    low = np.minimum(low[:len(text) - LENGTH + 1], low[width - have:width - have + len(text) - LENGTH + 1])
    doc = np.repeat(np.arange(len(lengths)), lengths)[:len(low)]
    ends = np.cumsum(lengths)
    inside = np.arange(len(low)) + LENGTH <= ends[doc]
    change = np.r_[True, (low[1:] != low[:-1]) | (doc[1:] != doc[:-1])] & inside
    first = np.flatnonzero(change)
    if not len(first):
        return nothing
    last = np.minimum(np.r_[first[1:], len(low)] - 1, ends[doc[first]] - LENGTH)
    return first, last, low[first], doc[first]


def _shared_hashes(contents: list[bytes]) -> list[bytes]:
    """For each list of hashes with a repeat flag, which hashes more than one document has."""
    asked = [np.frombuffer(c, np.uint32) for c in contents]
    all_ = np.concatenate(asked)
    hashes, inverse = np.unique(all_ >> np.uint32(1), return_inverse=True)
    count = np.bincount(inverse, weights=1 + (all_ & np.uint32(1)), minlength=len(hashes))
    shared = count[inverse] > 1
    ends = np.cumsum([len(a) for a in asked])
    return [np.packbits(shared[e - len(a):e]).tobytes() for a, e in zip(asked, ends)]


def _first_owner_runs(contents: list[bytes]) -> list[bytes]:
    """Owners of all strings of the pieces, as runs ``(count, owner)`` in the order asked."""
    known: dict[bytes, int] = {}
    owners: list[int] = []
    asked = []
    for content in contents:
        n = int.from_bytes(content[:8], "little")
        own, sizes = np.frombuffer(content, "<i8", n, 8), np.frombuffer(content, "<i4", n, 8 + 8 * n)
        at, of = 8 + 12 * n, []
        for owner, size in zip(own.tolist(), sizes.tolist()):
            i = known.setdefault(content[at:at + size], len(owners))
            if i == len(owners):
                owners.append(owner)
            elif owner < owners[i]:
                owners[i] = owner
            of.append(i)
            at += size
        asked.append(of)
    first = first_owners(list(known), np.array(owners, np.int64))
    out = []
    for of in asked:
        every = np.concatenate([first[i] for i in of])
        starts = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
        out.append(np.diff(np.r_[starts, len(every)]).astype("<i4").tobytes() + every[starts].astype("<i8").tobytes())
    return out


def _pieces(row: dict, buckets: int, shared: dict[int, bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """By bucket, the runs whose minimiser is shared: first and last string and document; ids and texts."""
    ids, lengths, joined = unpack(row)
    first, last, key, doc = minimisers(np.frombuffer(joined, np.uint8), lengths)
    hashes, inverse = np.unique(key >> np.uint64(1), return_inverse=True)
    flag = np.zeros(len(hashes), bool)
    for bucket, at in split_by_bucket((hashes % np.uint64(buckets)).astype(np.int64)):
        flag[at] = np.unpackbits(np.frombuffer(shared[bucket], np.uint8), count=len(at)).astype(bool)
    chosen = np.flatnonzero(flag[inverse])
    owner = np.array([NOBODY - 1 if i is None else i for i in ids], np.int64)
    for bucket, at in split_by_bucket((hashes[inverse[chosen]] % np.uint64(buckets)).astype(np.int64)):
        run = chosen[at]
        yield bucket, first[run], last[run], doc[run], owner, joined


def remove_repeats(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """What is left of each document without bytes that an earlier document has too.

    A byte goes when a string of ``LENGTH`` bytes that covers it also starts in a document
    with a smaller ``doc_id``; all strings are judged on the input. Returns ``doc_id, n_bytes,
    n_removed, n_spans, kept_sha256``. If ``carried`` names columns of ``docs``, they follow with
    ``kept_text``, in which characters that were cut through are dropped. Null texts are empty, rows with a null ``doc_id`` come
    after all others, rows with the same ``doc_id`` count as one document, other columns
    are ignored.
    """
    table = sliced(docs, carried)
    total = table.agg(F.sum("bytes")).first()[0] or 0
    buckets = max(1, total // BUCKET_BYTES)

    def ask_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            ids, lengths, joined = unpack(row)
            _, _, key, doc = minimisers(np.frombuffer(joined, np.uint8), lengths)
            hashes, start, inverse = np.unique(key >> np.uint64(1), return_index=True, return_inverse=True)
            several = np.zeros(len(hashes), np.uint32)
            several[inverse[doc != doc[start][inverse]]] = 1
            # 31 bits tell the hashes of a bucket apart; two that agree only send their strings for nothing
            asked = (hashes // np.uint64(buckets)).astype(np.uint32) << np.uint32(1) | several
            yield messages([(row["slice"], bucket, asked[at].tobytes())
                            for bucket, at in split_by_bucket((hashes % np.uint64(buckets)).astype(np.int64))])

    shared = exchange(table.mapInArrow(ask_hashes, MESSAGES), _shared_hashes, "shared-hashes")

    def ask_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            out = []
            for bucket, first, last, doc, owner, joined in _pieces(row, buckets, answers_to(shared, row["slice"])):
                sizes = last - first + LENGTH
                out.append((row["slice"], bucket, len(first).to_bytes(8, "little") + owner[doc].astype("<i8").tobytes()
                            + sizes.astype("<i4").tobytes()
                            + b"".join([joined[a:a + n] for a, n in zip(first.tolist(), sizes.tolist())])))
            yield messages(out)

    owners = exchange(table.mapInArrow(ask_owners, MESSAGES), _first_owner_runs, "first-owners")
    schema = T.StructType.fromDDL(RESULT)
    if carried:
        schema = T.StructType([*schema, T.StructField("kept_text", T.StringType()), *docs.select(*carried).schema])

    names = schema.names

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            ids, lengths, joined = unpack(row)
            delta = np.zeros(len(joined) + 1, np.int32)
            found = answers_to(owners, row["slice"])
            for bucket, first, last, doc, owner, _ in _pieces(row, buckets, answers_to(shared, row["slice"])):
                answer = found[bucket]
                n = len(answer) // 12
                least = np.repeat(np.frombuffer(answer, "<i8", n, 4 * n), np.frombuffer(answer, "<i4", n))
                counts = last - first + 1
                start = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
                start = start[least < np.repeat(owner[doc], counts)]
                delta[start] += 1  # a string starts once in one run
                delta[start + LENGTH] -= 1
            gone = np.cumsum(delta[:-1]) > 0
            out, at = [], 0
            for doc_id, size in zip(ids, lengths.tolist()):
                own = gone[at:at + size]
                kept = np.frombuffer(joined, np.uint8, size, at)[~own].tobytes() if size else b""
                spans = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(size > 0 and own[0])
                out.append((doc_id, size, size - len(kept), spans, hashlib.sha256(kept).hexdigest(),
                            *([kept.decode(errors="ignore")] if carried else [])))
                at += size
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
            columns += [c.combine_chunks() for c in carried_columns(row)] if carried else []
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return table.mapInArrow(remove, schema)
