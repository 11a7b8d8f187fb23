"""Corpus jobs over a folder of Parquet tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import (
    archives, contamination, encoding, exact_dedup, language, language_model, main_text, near_dedup, packing, quality,
    ranked_search, substring_dedup)

END_ID = 1


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file of ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings that an earlier one has too."""
    return substring_dedup.remove_repeats(_read(spark, folder, "documents"))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read every record back through the capture index."""
    return archives.archive_pages(_read(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with the held-out quarter marked."""
    return language.identify_languages(_read(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_pages(_read(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that stays."""
    return near_dedup.near_duplicates(_read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"), tokenizer_json("byte_bpe_50k.json"), END_ID)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    return exact_dedup.exact_duplicates(_read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality.quality_verdicts(_read(spark, folder, "documents")).drop("distance")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual every document's wording is in the corpus."""
    return language_model.score_documents(_read(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encoding.encode_documents(_read(spark, folder, "documents"), tokenizer_json("word_bpe_49k.json"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best-matching documents for every benchmark item."""
    return ranked_search.rank_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how much of them, and of which items."""
    found = contamination.find_contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
