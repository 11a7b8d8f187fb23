"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are exact inner products of whole-numbered vectors. For each group of eight dimensions
an anchor's 256 possible subset sums are computed once; a row's bit planes, eight dimensions to a
byte, then look its score up: for each plane one table entry a group, shifted and added.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.storage import stored

# Rows and anchors whose scores one task computes at a time, and anchors whose tables are used together.
ROWS, ANCHORS, TABLES = 2048, 2048, 128
SCORES = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def whole_numbers(embeddings: pa.ChunkedArray) -> np.ndarray:
    """``floor(256 * x)`` of every component, a row for each vector; shorter vectors end in zeros."""
    lists = embeddings.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    values = np.floor(256 * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(sizes), -(-max(sizes, default=0) // 8) * 8), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.clip(values, -2.0**62, 2.0**62).astype(np.int64)
    return out


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """``(planes, groups, rows)``: bytes with one bit of each of eight dimensions, the sign's plane first."""
    top = int(max(vectors.max(initial=0), -1 - vectors.min(initial=0))).bit_length()
    return np.stack([np.packbits((vectors >> k & 1).astype(np.uint8), axis=1, bitorder="little").T for k in range(top, -1, -1)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``(groups, 256, anchors)``: for each byte the sum of the dimensions whose bits it has."""
    most = int(np.abs(anchors).sum(axis=1).max(initial=0))
    table = np.zeros((anchors.shape[1] // 8, 256, len(anchors)), np.min_scalar_type(-1 - most) if most < 2**62 else np.int64)
    for bit in range(8):
        table[:, 1 << bit:2 << bit] = table[:, :1 << bit] + anchors[:, bit::8].T[:, None].astype(table.dtype)
    return table


def inner_products(planes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``(rows, anchors)`` scores, exact where they fit in 64 bits."""
    total = np.zeros((planes.shape[2], table.shape[2]), np.int64)
    part, one = (np.empty(total.shape, table.dtype) for _ in range(2))
    for k, plane in enumerate(planes):
        part[:] = 0
        for sums, byte in zip(table, plane):
            part += np.take(sums, byte, axis=0, out=one, mode="clip")
        total <<= 1
        total += part if k else -part.astype(np.int64)
    return total


def _best(score: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores where ``among`` holds, the earlier first on ties."""
    at = np.flatnonzero(among)
    if len(at) > 4 * k:  # most are below the k-th
        at = at[score[at] >= np.partition(score[at], -k)[-k]]
    return at[np.argsort(-score[at], kind="stable")[:k]]


def _in_cells(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int],
              choose: Callable[[dict, np.ndarray, np.ndarray, np.ndarray], list[tuple[int | None, int | None, np.ndarray]]]) -> DataFrame:
    """Score all ``rows`` for all ``anchors``, a block of rows with a block of anchors at a time.

    ``choose`` gets an anchor, and ids, labels and scores of a block's rows by ascending id. It returns
    ``(positive_id, positive_score, positions)`` of what to keep.
    """
    def score(cell: tuple, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        vectors, own = whole_numbers(rows["embedding"]), whole_numbers(anchors["embedding"])
        width = max(vectors.shape[1], own.shape[1])
        vectors, own = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, own))
        ids, labels, planes = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), bit_planes(vectors)
        found: list[tuple] = []
        about = anchors.drop_columns("embedding").to_pylist()
        for first in range(0, len(about) if len(ids) else 0, TABLES):
            scores = np.ascontiguousarray(inner_products(planes, subset_sums(own[first:first + TABLES])).T)
            for anchor, of_rows in zip(about[first:first + TABLES], scores):
                for positive, positive_score, at in choose(anchor, ids, labels, of_rows):
                    found += [(anchor["vec_id"], positive, positive_score, i, s) for i, s in zip(ids[at].tolist(), of_rows[at].tolist())]
        columns = zip(*found) if found else [[]] * 5
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                    names=["anchor_id", "positive_id", "positive_score", "other_id", "score"])

    anchors = anchors.toDF(*anchors.columns)  # both come from one table
    row_blocks, anchor_blocks = sizes
    place = F.xxhash64("vec_id")

    def own(blocks: int) -> Column:
        return F.pmod(place, F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    rows = rows.withColumn("row_block", own(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    anchors = anchors.withColumn("anchor_block", own(anchor_blocks)).withColumn("row_block", every(row_blocks))
    cell = "row_block", "anchor_block"
    return rows.groupBy(*cell).cogroup(anchors.groupBy(*cell)).applyInArrow(score, SCORES)


def _ranked(scores: DataFrame, k: int, *key: str) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "other_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels within a band below the positive.

    ``rows``: ``vec_id``, ``embedding`` (numbers), ``label`` (a whole number). An anchor's positives are its ``positives``
    highest-scoring other rows of the same label. Its negatives score from ``least_percent`` to ``most_percent`` of
    the positive's score. Components count as ``floor(256 * x)``; of equal scores the smaller ``vec_id`` comes first.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null in any of the three columns, or with a null or non-finite component, take no part. Of rows
    that share a ``vec_id``, the one with the smallest label, then vector, counts. Shorter vectors count as
    ending in zeros, empty ones score 0. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = (rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
              .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
              .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"))
    usable = stored(usable, "vectors")
    anchors = usable.where(is_anchor)
    sizes = max(1, -(-usable.count() // ROWS)), max(1, -(-anchors.count() // ANCHORS))

    def same_label(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
        return [(None, None, _best(scores, (labels == anchor["label"]) & (ids != anchor["vec_id"]), positives))]

    def other_label(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
        wanted = [(p["other_id"], p["score"]) for p in anchor["positives"]]
        near = np.flatnonzero((labels != anchor["label"]) & (100 * scores >= least_percent * min(s for _, s in wanted)))
        hundredfold = 100 * scores[near]
        return [(i, s, near[_best(scores[near], (least_percent * s <= hundredfold) & (hundredfold <= most_percent * s), negatives)])
                for i, s in wanted]

    best = stored(_ranked(_in_cells(usable, anchors, sizes, same_label), positives, "anchor_id"), "positives")
    lists = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("other_id", "score")).alias("positives"))
    found = _ranked(_in_cells(usable, anchors.join(lists, "vec_id"), sizes, other_label), negatives, "anchor_id", "positive_id")
    return found.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
