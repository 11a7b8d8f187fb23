"""Stupid-backoff language-model scores of documents under the corpus they are part of.

Every slice of the corpus explodes its texts into n-grams and sends the distinct ones,
with their counts, to buckets by hash. A bucket holds the count table of its hashes and
joins it back to what each slice asked for; the scores are then summed for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.near_dedup import sequence_hashes, word_hashes
from starling.llm.slices import (
    MESSAGES, answers_to, exchange, from_planes, messages, planes, rows_of, sliced, split_by_bucket, unpack)

BACKOFF = 0.4
BUCKET_BYTES = 8 << 20
# Sent of each n-gram's hash. A bucket has some million n-grams, so about one in a million is taken for another.
KEY_BYTES = 5
RESULT = "doc_id long, n_words long, log_score double, mean_log_score double"
# The n-gram without words, which occurs once for every word of the corpus.
EMPTY = np.uint64(0)


def _words(joined: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the joined texts, in order, and the number of words of each text."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    texts = pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(joined))
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    each = split.flatten()
    real = pc.not_equal(each, "").to_numpy(zero_copy_only=False)  # a text's ends can give empty strings
    counts = np.diff(np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy()])
    coded = each.filter(pa.array(real)).dictionary_encode()
    hashes, _ = word_hashes([" ".join(coded.dictionary.to_pylist()).encode()])
    return hashes[coded.indices.to_numpy()] if len(hashes) else hashes, counts


def _exploded(row: dict, order: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Word counts; per order, the number of each n-gram in ``distinct``; ``distinct`` and its counts."""
    _, lengths, joined = unpack(row)
    words, counts = _words(joined, lengths)
    grams = [sequence_hashes(words, n) for n in range(1, order + 1)]
    # sequences that run on into the next document are not n-grams
    left = np.concatenate([np.arange(n, 0, -1) for n in counts]) if len(words) else np.zeros(0, int)
    real = [left[:len(g)] >= n for n, g in enumerate(grams, 1)]
    distinct, inverse, times = np.unique(np.concatenate([g[r] for g, r in zip(grams, real)]), return_inverse=True, return_counts=True)
    number, at = [], 0
    for r in real:
        own = np.full(len(words), -1)
        own[np.flatnonzero(r)] = inverse[at:at + r.sum()]
        number.append(own)
        at += int(r.sum())
    return counts, number, np.append(distinct, EMPTY), np.append(times, len(words))


def _packed(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Hashes in rising order, as the steps between their upper bytes, and their counts."""
    steps = np.diff(hashes >> np.uint64(64 - 8 * KEY_BYTES), prepend=np.uint64(0))
    return zstandard.compress(planes(steps.astype("<u8"))[:KEY_BYTES * len(steps)] + planes(counts.astype("<u4")), 1)


def _unpacked(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    content = zstandard.decompress(content)
    n = len(content) // (KEY_BYTES + 4)
    steps = from_planes(content[:KEY_BYTES * n] + bytes((8 - KEY_BYTES) * n), "<u8", n)
    return np.cumsum(steps) & np.uint64((1 << 8 * KEY_BYTES) - 1), from_planes(content, "<u4", n, KEY_BYTES * n)


def _total_counts(contents: list[bytes]) -> list[bytes]:
    """The count over all slices of every n-gram that the slices ask for."""
    hashes, counts = zip(*map(_unpacked, contents))
    _, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
    total = np.bincount(inverse, weights=np.concatenate(counts))[inverse].astype("<f4")
    ends = np.cumsum([len(h) for h in hashes])
    return [zstandard.compress(planes(total[e - len(h):e]), 1) for e, h in zip(ends, hashes)]


def document_scores(totals: list[np.ndarray], own: list[np.ndarray], n_corpus: float) -> float:
    """Sum of the base-10 logarithms of a document's word scores.

    ``totals`` and ``own`` hold, for orders 1 and up, the count of the n-gram that starts at
    each word in the corpus and in the document itself, whose counts are taken off.
    """
    n = len(totals[0])
    others = max(1.0, n_corpus - n)
    less = [np.maximum(0, t - o) for t, o in zip(totals, own)]
    # a word that no other document has counts as a fraction of one occurrence
    score = np.maximum(less[0], BACKOFF) / others
    for k in range(1, len(less)):
        if n > k:
            longer = less[k][:n - k]
            context = less[k - 1][:n - k]
            score[k:] = np.where(longer > 0, longer / np.maximum(context, 1), BACKOFF * score[k:])
    return float(np.log10(score).sum())


def score_documents(docs: DataFrame, order: int = 3) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score`` of every document, higher being more usual.

    A word's score is the count of the n-gram it ends over the count of the n-gram without
    it, and where no other document has that n-gram, ``BACKOFF`` times the score of the next
    shorter one. Counts come from all documents but the scored one. A document without
    words has ``log_score`` 0 and a null mean; rows are kept one for one, repeated or null
    ids included; other columns are ignored.
    """
    table = sliced(docs)
    buckets = max(1, (table.agg(F.sum("bytes")).first()[0] or 0) // BUCKET_BYTES)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            _, _, distinct, times = _exploded(row, order)
            yield messages([(row["slice"], bucket, _packed(distinct[at], times[at]))
                            for bucket, at in split_by_bucket((distinct % np.uint64(buckets)).astype(np.int64))])

    path = exchange(table.mapInArrow(ask, MESSAGES), _total_counts, "ngram-counts")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            counts, number, distinct, _ = _exploded(row, order)
            answers = answers_to(path, row["slice"])
            total = np.zeros(len(distinct))
            for bucket, at in split_by_bucket((distinct % np.uint64(buckets)).astype(np.int64)):
                total[at] = from_planes(zstandard.decompress(answers[bucket]), "<f4", len(at))
            out, at = [], 0
            for doc_id, n in zip(row["ids"], counts):
                totals, own = [], []
                for of in number:
                    mine = of[at:at + n]
                    _, inverse, times = np.unique(mine, return_inverse=True, return_counts=True)
                    totals.append(np.where(mine >= 0, total[mine], 0))
                    own.append(times[inverse])
                at += n
                value = document_scores(totals, own, total[-1]) if n else 0.0
                out.append((doc_id, n, value, value / n if n else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                names=["doc_id", "n_words", "log_score", "mean_log_score"])

    return table.mapInArrow(score, RESULT)
