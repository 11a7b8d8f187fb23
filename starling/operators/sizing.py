"""Partition-count and broadcast decisions made from measured sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A term set or lookup this small is always safe to ship to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger inputs keep a shuffle join."""
    return counted_broadcast(df, max_rows)[0]


def counted_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, int]:
    """``(df, rows)``, with ``df`` hinted for broadcast when ``rows <= max_rows``."""
    n = df.count()
    return (F.broadcast(df) if n <= max_rows else df), n


def splittable(keys: DataFrame) -> DataFrame:
    """``keys``, an aggregate on a join key, with a shuffle of its own in front of the join.

    Joined directly, an aggregate keeps its partitioning, and adaptive execution then can't
    split a hot key's partition on the other side. The extra shuffle moves only the
    aggregated rows, and a small table is still broadcast once it is measured.
    """
    return keys.repartition(keys.sparkSession.sparkContext.defaultParallelism)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition when a scan yields fewer splits than the cluster has cores.

    A single large Parquet row group is read by one task; text work on it (tokenizing
    whole reviews) would then run on one core. Inputs that already have enough
    splits are left as they are, with no extra shuffle, and so are streams, whose
    micro-batches are split by the file source.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
