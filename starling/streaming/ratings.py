"""Streaming ingestion and upsert of rating export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.operators import ratings as ops
from starling.streaming.files import (
    BATCH_COLUMN, DEFAULT_MAX_FILES, rating_file_stream, read_batches, run, write_batch,
)
from starling.streaming.keyed import KeyedTable, bucket_of

CLEAN_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("item_id", T.StringType()),
    T.StructField("rating", T.DoubleType()), T.StructField("ts", T.LongType()),
    T.StructField("src_file", T.StringType()),
])
QUARANTINE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in
                                  ["user_id", "item_id", "rating", "ts", "src_file", "reason"]])
RATING_SCHEMA = "user_id string, item_id string, rating double, ts bigint"


def _validated_batch(batch: DataFrame, quarantine_dir: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Tag one micro-batch once (persisted) and write its rejected rows.

    Returns the typed clean rows and the persisted tagged frame, which the caller
    unpersists when the batch is written.
    """
    tagged = ops.with_rejection_reason(batch).persist()
    write_batch(ops.quarantine_of_tagged(tagged), quarantine_dir, batch_id)
    return ops.clean_of_tagged(tagged), tagged


def ingest_ratings(spark: SparkSession, input_dir: str, table_dir: str, quarantine_dir: str,
                   checkpoint_dir: str, max_files: int = DEFAULT_MAX_FILES, available_now: bool = True):
    """Validate arriving export files and append clean and rejected rows to two tables."""
    def process(batch: DataFrame, batch_id: int) -> None:
        clean, tagged = _validated_batch(batch, quarantine_dir, batch_id)
        write_batch(clean, table_dir, batch_id)
        tagged.unpersist()

    writer = rating_file_stream(spark, input_dir, max_files).writeStream.foreachBatch(process)
    return run(writer, checkpoint_dir, available_now)


def ingested_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The appended clean table: ``user_id, item_id, rating, ts, src_file``."""
    return read_batches(spark, table_dir, CLEAN_SCHEMA).drop(BATCH_COLUMN)


def upsert_ratings(spark: SparkSession, input_dir: str, table_dir: str, quarantine_dir: str,
                   checkpoint_dir: str, max_files: int = DEFAULT_MAX_FILES, available_now: bool = True):
    """Merge arriving export files into a table keyed by (user_id, item_id).

    A row replaces the stored one only when its ts is greater, or equal with a
    greater rating. That rule is a maximum over (ts, rating), so arrival order, late
    files, restarts and re-delivered files can't change the table. Each batch rewrites the
    buckets that its keys fall into.
    """
    table = _rating_table(spark, table_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        clean, tagged = _validated_batch(batch, quarantine_dir, batch_id)
        table.merge(batch_id, clean.drop("src_file"), ops.latest_rating_per_pair)
        tagged.unpersist()

    writer = rating_file_stream(spark, input_dir, max_files).writeStream.foreachBatch(process)
    return run(writer, checkpoint_dir, available_now)


def _rating_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_dir, RATING_SCHEMA, bucket_of("user_id", "item_id"))


def current_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table: one row per (user_id, item_id) with its latest rating and ts."""
    return _rating_table(spark, table_dir).read()
