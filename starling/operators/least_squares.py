"""Large penalised least-squares fits, solved by conjugate gradients over tables of unknowns.

No step gathers the unknowns: a table holds one row for each, products with the data are joins
and partial sums, and only single numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.sizing import BROADCAST_MAX_ROWS, splittable
from starling.session import checkpoint, work_path
from starling.sources import folders

TOLERANCE = 1e-10
MOST_STEPS = 1000
# Entries of a stored part of the data; a task keeps the sums of their rows in memory.
ENTRIES_IN_PART = 500_000


def _totals(df: DataFrame, *of: Column) -> list[float]:
    return [total or 0.0 for total in df.agg(*map(F.sum, of)).first()]


def solve(system: DataFrame, multiply: Callable[[DataFrame], DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """``key, x`` with ``own * x + multiply(x) = right`` for every key.

    ``system`` has a row per unknown: ``key, own, diagonal, right``. ``multiply`` takes ``key, value`` and returns
    the same columns for the keys where its product isn't 0. Both parts together are symmetric and positive
    definite, with ``diagonal`` on the diagonal. The error that is left is ``tolerance`` of the right side.
    """
    r, p, q, diagonal = F.col("r"), F.col("p"), F.col("q"), F.col("diagonal")
    state = checkpoint(system.select("key", "own", "diagonal", F.lit(0.0).alias("x"), F.col("right").alias("r"),
                                     (F.col("right") / diagonal).alias("p")))
    error = first = _totals(state, r * r / diagonal)[0]
    steps = 0
    while error > tolerance ** 2 * first:
        if steps == MOST_STEPS:
            raise RuntimeError(f"no solution within {MOST_STEPS} steps")
        product = multiply(state.select("key", p.alias("value")))
        moved = checkpoint(state.join(product, "key", "left")
                           .withColumn("q", F.col("own") * p + F.coalesce("value", F.lit(0.0))).drop("value"))
        length = error / _totals(moved, p * q)[0]
        moved = moved.withColumns({"x": F.col("x") + length * p, "r": r - length * q})
        left = _totals(moved, r * r / diagonal)[0]
        state = moved.withColumn("p", r / diagonal + left / error * p).drop("q")
        error = left
        steps += 1
    return state.select("key", "x")


@contextmanager
def bucketed(df: DataFrame, key: str, buckets: int) -> Iterator[DataFrame]:
    """``df`` as a table with a bucket for each task, so that joins and sums by ``key`` read its rows where they are.

    The table lies below ``spark.checkpoint.dir`` and is deleted at the end.
    """
    spark = df.sparkSession
    folder = work_path(spark, "bucketed")
    name = folder.rsplit("/", 1)[1].replace("-", "_")
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", folder).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
        folders.delete(spark, folder)


@contextmanager
def squared(entries: DataFrame, n_keys: int) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Multiplication by ``M' M`` for :func:`solve`, where ``entries`` holds the matrix M as ``row, key, entry``.

    The entries are stored once by row, and once more by key if there are too many keys to broadcast. A
    multiplication reads them where they are and moves only sums and, for many keys, one product for each entry.
    """
    few = n_keys <= BROADCAST_MAX_ROWS
    parts = max(entries.sparkSession.sparkContext.defaultParallelism, -(-entries.count() // ENTRIES_IN_PART))
    with bucketed(entries, "row", parts) as by_row, nullcontext(by_row) if few else bucketed(by_row, "key", parts) as by_key:

        def multiply(values: DataFrame) -> DataFrame:
            values = F.broadcast(values) if few else values.repartition(parts, "key").hint("shuffle_hash")
            products = by_key.join(values, "key").select("row", (F.col("entry") * F.col("value")).alias("product"))
            if not few:
                products = products.repartition(parts, "row")
            fitted = products.groupBy("row").agg(F.sum("product").alias("fitted"))
            return (by_row.join(fitted.hint("shuffle_hash"), "row")
                    .groupBy("key").agg(F.sum(F.col("entry") * F.col("fitted")).alias("value")))

        yield multiply


def ridge_weights(entries: DataFrame, targets: DataFrame) -> DataFrame:
    """``key, x``: the weights that minimise the squared errors of all rows plus the squares of the penalised weights.

    ``entries`` holds the features ``row, key, value, penalty``, where ``penalty`` is the same for all entries of a
    key: 1, or 0 for a weight that may grow freely, such as an intercept. ``targets`` holds ``row, target``.
    """
    targets = checkpoint(targets.withColumn("number", F.monotonically_increasing_id()))
    known = checkpoint(entries.join(targets, "row").select(F.col("number").alias("row"), "key", "value", "penalty", "target"))
    value = F.col("value")
    system = checkpoint(known.groupBy("key").agg(
        F.max("penalty").cast("double").alias("own"), (F.max("penalty") + F.sum(value * value)).alias("diagonal"),
        F.sum(value * F.col("target")).alias("right")).where("diagonal > 0").withColumn("number", F.monotonically_increasing_id()))
    numbers = system.select("key", "number")
    matrix = known.join(splittable(numbers), "key").select("row", F.col("number").alias("key"), value.alias("entry"))
    with squared(matrix, system.count()) as multiply:
        found = solve(system.select(F.col("number").alias("key"), "own", "diagonal", "right"), multiply)
    return numbers.join(found.withColumnRenamed("key", "number"), "number").select("key", "x")


def fair_item_scores(ratings: DataFrame) -> DataFrame:
    """``item_id, n_ratings, mean_rating, score``: each item's stars, allowing for how generous its reviewers are.

    A rating is modelled as the overall mean plus an offset of its user and one of its item. The offsets minimise
    the squared errors plus the squares of all offsets, so few ratings move a score little. ``ratings`` has one row
    for each ``user_id, item_id``.

    Users' offsets follow from those of the items, so only the latter are unknowns; users with a
    single rating only change their item's own part and take no part in the steps.
    """
    mean = ratings.agg(F.avg("rating")).first()[0]
    if mean is None:
        return ratings.groupBy("item_id").agg(F.count("rating").alias("n_ratings"), F.avg("rating").alias("mean_rating"),
                                              F.avg("rating").alias("score"))
    over = F.col("rating") - mean
    users = checkpoint(ratings.groupBy("user_id").agg((1 / (F.count(F.lit(1)) + 1)).alias("share"), F.sum(over).alias("total"))
                       .withColumn("row", F.monotonically_increasing_id()))
    rows = checkpoint(ratings.join(splittable(users), "user_id").select(
        "row", F.col("item_id").alias("key"), "rating", "share", (over - F.col("total") * F.col("share")).alias("rest")))
    several = F.col("share") < 0.5
    n = F.count(F.lit(1))
    items = checkpoint(rows.groupBy("key").agg(
        n.alias("n_ratings"), F.avg("rating").alias("mean_rating"), F.sum("rest").alias("right"),
        (n + 1 - F.sum("share")).alias("diagonal"),
        (n + 1 - F.sum(F.when(several, 0.0).otherwise(F.col("share")))).alias("own"))
        .withColumn("number", F.monotonically_increasing_id()))
    matrix = rows.where(several).join(splittable(items.select("key", "number")), "key").select(
        "row", F.col("number").alias("key"), F.sqrt("share").alias("entry"))
    with squared(matrix, items.count()) as multiply:
        found = solve(items.select(F.col("number").alias("key"), "own", "diagonal", "right"),
                      lambda offsets: multiply(offsets).withColumn("value", -F.col("value")))
    return items.join(found.withColumnRenamed("key", "number"), "number").select(
        F.col("key").alias("item_id"), "n_ratings", "mean_rating", (mean + F.col("x")).alias("score"))
