"""Dense integer ids for string keys, and encoding of ratings with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.session import checkpoint

# monotonically_increasing_id puts the partition index in the upper 31 bits and the
# row's position within its partition in the lower 33.
_ROW_BITS = 33


def dense_id_map(df: DataFrame, column: str, num_partitions: int | None = None) -> DataFrame:
    """``key, id``: each distinct non-null key's 0-based position in ascending byte order."""
    return dense_id_maps(df, [column], num_partitions)[column]


def dense_id_maps(df: DataFrame, columns: list[str], num_partitions: int | None = None) -> dict[str, DataFrame]:
    """One ``key, id`` map per column, all built from a single pass over ``df``.

    No single task sees all keys: the distinct (column, key) pairs are
    range-partitioned and sorted within partitions, each row's position inside its
    partition is read from monotonically_increasing_id, and the id adds the number
    of the column's keys in all earlier partitions. A partition may hold the end of
    one column's keys and the start of the next, so offsets and first positions are
    kept per (column, partition). The ranged table is checkpointed so that the
    sampled range bounds and the positions are fixed before offsets are computed.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = None
    for side, column in enumerate(columns):
        part = df.select(F.lit(side).alias("side"), F.col(column).alias("key")).where(F.col("key").isNotNull())
        keys = part if keys is None else keys.unionByName(part)
    keys = keys.distinct()
    mid = F.monotonically_increasing_id()
    low_bits = F.bitwise_not(F.shiftleft(F.lit(-1).cast("bigint"), _ROW_BITS))
    ranged = checkpoint(
        keys.repartitionByRange(n, "side", "key").sortWithinPartitions("side", "key")
        .select("side", "key", F.shiftright(mid, _ROW_BITS).alias("part"), low_bits.bitwiseAND(mid).alias("pos")))
    # one row per (column, partition): offsets are running totals over at most
    # n rows per column, so the broadcast is bounded by the partition count
    sizes = ranged.groupBy("side", "part").agg(F.count(F.lit(1)).alias("size"), F.min("pos").alias("first"))
    earlier = Window.partitionBy("side").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("side", "part", "first", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    ids = (ranged.join(F.broadcast(offsets), ["side", "part"])
           .select("side", "key", (F.col("offset") + F.col("pos") - F.col("first")).cast("int").alias("id")))
    return {column: ids.where(F.col("side") == side).select("key", "id") for side, column in enumerate(columns)}


def encode_ids(ratings: DataFrame, user_map: DataFrame, item_map: DataFrame) -> DataFrame:
    """Replace ``user_id`` and ``item_id`` by their ids; other columns pass through.

    Plain equi-joins: the maps grow with the data, so the planner (and adaptive
    execution, from measured sizes) decides between broadcast and shuffle joins.
    """
    users = user_map.select(F.col("key").alias("user_id"), F.col("id").alias("uid"))
    items = item_map.select(F.col("key").alias("item_id"), F.col("id").alias("iid"))
    others = [c for c in ratings.columns if c not in ("user_id", "item_id")]
    return (ratings.join(users, "user_id").join(items, "item_id")
            .select(F.col("uid").alias("user_id"), F.col("iid").alias("item_id"), *others))


def decode_ids(df: DataFrame, user_map: DataFrame, item_map: DataFrame) -> DataFrame:
    """Inverse of :func:`encode_ids`: integer ids back to their string keys."""
    users = user_map.select(F.col("id").alias("user_id"), F.col("key").alias("user_key"))
    items = item_map.select(F.col("id").alias("item_id"), F.col("key").alias("item_key"))
    others = [c for c in df.columns if c not in ("user_id", "item_id")]
    return (df.join(users, "user_id").join(items, "item_id")
            .select(F.col("user_key").alias("user_id"), F.col("item_key").alias("item_id"), *others))
