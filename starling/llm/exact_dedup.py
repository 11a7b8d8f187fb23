"""Exact duplicates by two passes over text hashes with a Bloom filter between them.

The first pass finds the filter slots that more than one hash falls into; the second
probes every hash. Only rows whose slots are all shared can have a copy, so only they
are shuffled to be grouped; every other row passes straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.storage import stored

# One filter block is a bitmap of this many slots, the unit of Spark's bitmap functions.
BLOCK_SLOTS = 32768
# A filter up to this many bytes is broadcast; a larger one is joined by block number.
BROADCAST_BYTES = 64 << 20
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _slots(h: Column, blocks: int) -> tuple[Column, Column, Column]:
    """Block number and the two slots in it that a 64-bit hash belongs to."""
    return (F.pmod(F.shiftright(h, 30), F.lit(blocks)),
            h.bitwiseAND(F.lit(BLOCK_SLOTS - 1)),
            F.shiftright(h, 15).bitwiseAND(F.lit(BLOCK_SLOTS - 1)))


def _is_set(bitmap: Column, slot: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(slot / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.pmod(F.floor(byte.cast("int") / F.pow(F.lit(2.0), slot % 8)), F.lit(2)) == 1


def repeated_slots(hashes: DataFrame, blocks: int) -> DataFrame:
    """``(block, bitmap)`` of the slots that two or more rows of ``hashes(h)`` fall into."""
    block, first, second = _slots(F.col("h"), blocks)
    # a set, so that a hash whose two slots are the same one is counted once
    hits = hashes.select(block.alias("block"), F.explode(F.array_distinct(F.array(first, second))).alias("slot"))
    shared = hits.groupBy("block", "slot").count().where("count > 1")
    return shared.groupBy("block").agg(F.bitmap_construct_agg(F.col("slot")).alias("bitmap"))


def exact_duplicates(docs: DataFrame, slots_per_row: int = 16) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after white-space normalisation. The row
    with the smallest ``doc_id`` of a group stays. Null texts count as empty ones; rows
    with a null ``doc_id`` stay only where no row of their group has an id; rows
    repeated with the same ``doc_id`` share its verdict. Other columns are ignored.
    """
    keyed = stored(docs.select("doc_id", F.sha2(normalised_text(F.col("text")), 256).alias("text_sha256"))
                   .withColumn("h", F.xxhash64("text_sha256")), "text-hashes")
    blocks = max(1, keyed.count() * slots_per_row // BLOCK_SLOTS)
    bloom = repeated_slots(keyed, blocks)
    if blocks * BLOCK_SLOTS // 8 <= BROADCAST_BYTES:
        bloom = F.broadcast(bloom)
    block, first, second = _slots(F.col("h"), blocks)
    probed = stored(
        keyed.withColumn("block", block).join(bloom, "block", "left")
        .select("doc_id", "text_sha256",
                F.coalesce(_is_set(F.col("bitmap"), first) & _is_set(F.col("bitmap"), second),
                           F.lit(False)).alias("suspect")), "probed-hashes")
    unique = probed.where(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    suspects = probed.where("suspect").drop("suspect")
    # stored, so that the join gets a shuffle of its own on this side and can split a hot group
    groups = stored(suspects.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "text-groups")
    grouped = suspects.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return unique.unionByName(grouped)
