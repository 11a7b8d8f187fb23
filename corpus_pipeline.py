"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)``, works on all documents that the stage before
kept, and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import exact_dedup, language, near_dedup, packing, substring_dedup
from starling.llm.queries import END_ID, tokenizer_json
from starling.llm.storage import settled, stored
from starling.operators.sizing import broadcast_if_small


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without letters or without a clear language go."""
    return language.in_known_language(docs)


def _without(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the documents that ``judge`` marks as not ``kept``; rows without an id stay."""
    gone = settled(docs.sparkSession, lambda: judge(docs).where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id"),
                   "dropped-documents")
    return docs.join(broadcast_if_small(gone), "doc_id", "left_anti").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts the one with the smallest id stays."""
    return _without(docs, exact_dedup.exact_duplicates)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of documents that share 80 percent of their shingles or more, the one with the smallest id stays."""
    return _without(docs, lambda docs: near_dedup.near_duplicates(docs, percent=80))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that an earlier document has too are cut out of the later ones."""
    # under names that no column of the result has
    others = {c: f"carried_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "n_chars")}
    left = substring_dedup.remove_repeats(docs.withColumnsRenamed(others), carried=list(others.values()))
    own = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return left.select(*[(own[c] if c in own else F.col(others[c])).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences."""
    return packing.pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_languages),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
