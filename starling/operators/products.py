"""What ratings say about products: their rating history and the products rated with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.positions import with_positions
from starling.operators.sizing import broadcast_if_small, splittable
from starling.session import checkpoint


# Pairs of products that one task joins, about; it counts them in memory.
PAIRS_IN_TASK = 1_000_000


def item_history(clean: DataFrame) -> DataFrame:
    """``item_id, pos, user_id, rating, ts``: every row with its position in its product's history.

    Newest first, then by user_id and rating.
    """
    placed = with_positions(clean.select("item_id", "user_id", "rating", "ts"), "item_id", F.col("ts").desc(), F.col("user_id"), F.col("rating"))
    return placed.select("item_id", "pos", "user_id", "rating", "ts")


def products_rated_together(clean: DataFrame, n: int = 10, least: int = 2, apart: int = 8) -> DataFrame:
    """``item_id, rank, other_item_id, n_shared``: the ``n`` products sharing most reviewers with each.

    Only products with at least ``least`` reviewers can share so many, so the others leave first. The
    rows of the join of reviewers' products grow with the square of a reviewer's products, so the ``apart`` most active
    reviewers stay out of it. Each product has a bit for each of them instead: the common bits of
    two products complete their count.
    """
    rated = clean.select("user_id", "item_id").distinct()
    shareable = rated.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    rated = checkpoint(rated.join(splittable(shareable.select("item_id")), "item_id", "left_semi"))
    activity = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    most_active = [r.user_id for r in activity.orderBy(F.desc("n"), "user_id").limit(apart).collect()]
    bits = F.broadcast(rated.sparkSession.createDataFrame([(u, 1 << i) for i, u in enumerate(most_active)], "user_id string, bit int"))
    marks = checkpoint(rated.join(bits, "user_id").groupBy("item_id").agg(F.sum("bit").cast("int").alias("mark")))

    others = rated.join(bits, "user_id", "left_anti").join(splittable(marks), "item_id", "left").fillna(0, "mark")
    pairs = (_pairs_of_users(others, activity.join(bits, "user_id", "left_anti"))
             .select("item_id", "other_item_id", "mark", "other_mark", F.lit(1).alias("shared")))
    columns = "item_id", "other_item_id", "mark", "other_mark"
    # a pair without another reviewer counts its common bits only, so each product needs its best such pairs alone
    counted = (pairs.unionByName(_best_by_mark(marks, n).withColumn("shared", F.lit(0)))
               .groupBy(*columns).agg(F.sum("shared").alias("shared")))
    n_shared = F.col("shared") + F.bit_count(F.col("mark").bitwiseAND(F.col("other_mark")))
    shared = counted.select("item_id", "other_item_id", n_shared.alias("n_shared")).where(F.col("n_shared") >= least)
    directions = F.array(F.struct(F.col("item_id").alias("a"), F.col("other_item_id").alias("b")),
                         F.struct(F.col("other_item_id").alias("a"), F.col("item_id").alias("b")))
    both = (shared.select(F.explode(directions).alias("pair"), "n_shared")
            .select(F.col("pair.a").alias("item_id"), F.col("pair.b").alias("other_item_id"), "n_shared"))
    best = Window.partitionBy("item_id").orderBy(F.desc("n_shared"), "other_item_id")
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("item_id", "rank", "other_item_id", "n_shared"))


def _pairs_of_users(rated: DataFrame, activity: DataFrame) -> DataFrame:
    """``item_id, mark, other_item_id, other_mark``: each user's pairs of products, the smaller id first.

    There are as many tasks as the pairs need. A user with more pairs than a task should join is dealt into
    chunks: a product meets all of the user's others in its own chunk.
    """
    n_pairs = F.col("n") * (F.col("n") - 1) / 2
    tasks = max(rated.sparkSession.sparkContext.defaultParallelism, int((activity.agg(F.sum(n_pairs)).first()[0] or 0) // PAIRS_IN_TASK) + 1)
    crowded = activity.where(n_pairs > PAIRS_IN_TASK).select("user_id", F.ceil(n_pairs / PAIRS_IN_TASK).cast("int").alias("chunks"))
    dealt = rated.join(broadcast_if_small(crowded), "user_id", "left").fillna(1, "chunks")
    keys = "user_id", "chunk"
    one = dealt.select("user_id", "item_id", "mark", F.pmod(F.xxhash64("item_id"), F.col("chunks")).cast("int").alias("chunk"))
    other = dealt.select("user_id", F.col("item_id").alias("other_item_id"), F.col("mark").alias("other_mark"),
                         F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    return (one.repartition(tasks, *keys).join(other.repartition(tasks, *keys), list(keys))
            .where(F.col("item_id") < F.col("other_item_id")))


def _best_by_mark(marks: DataFrame, n: int) -> DataFrame:
    """Each marked product's ``n`` others with the most common bits, ties by id, the smaller id of a pair first.

    Products with the same mark have the same best others but for themselves, so ``n + 1`` are found
    for each mark, among the ``n + 1`` smallest ids of every mark: a few hundred marks at most.
    """
    by_id = Window.partitionBy("other_mark").orderBy("other_item_id")
    first = (marks.select(F.col("item_id").alias("other_item_id"), F.col("mark").alias("other_mark"))
             .withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= n + 1).drop("place"))
    common = F.bit_count(F.col("mark").bitwiseAND(F.col("other_mark")))
    by_common = Window.partitionBy("mark").orderBy(F.desc(common), "other_item_id")
    lists = (marks.select("mark").distinct().join(F.broadcast(first), common > 0)
             .withColumn("place", F.row_number().over(by_common)).where(F.col("place") <= n + 1).drop("place"))
    found = marks.join(F.broadcast(lists), "mark").where(F.col("item_id") != F.col("other_item_id"))
    swap = F.col("item_id") > F.col("other_item_id")
    return found.select(*(F.when(swap, F.col(b)).otherwise(F.col(a)).alias(a) for a, b in (
        ("item_id", "other_item_id"), ("other_item_id", "item_id"), ("mark", "other_mark"), ("other_mark", "mark")))).distinct()
