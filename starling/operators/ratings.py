"""Rating preparation: validation, activity filters, current ratings, splits and holdouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.hashing import split_hash
from starling.functions.validation import rating_value, rejection_reason, ts_value
from starling.operators.positions import with_positions
from starling.operators.sizing import splittable, spread
from starling.session import checkpoint, work_path
from starling.sources import folders

RAW_COLUMNS = ["user_id", "item_id", "rating", "ts", "src_file"]
CLEAN_COLUMNS = ["user_id", "item_id", "rating", "ts", "src_file"]
RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]
DEFAULT_SEED = 42
TEST_THRESHOLD = 0.9
# Parts of the links between users and items that the core filter reads one by one.
LINK_BUCKETS = 64


# ---------------------------------------------------------------- validation

def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``reason`` (null for clean rows).

    A batch input with fewer splits than cores is spread first, so validation
    runs on every core rather than in the one task that reads a single file.
    """
    reason = rejection_reason(F.col("user_id"), F.col("item_id"), F.col("rating"), F.col("ts"))
    return spread(raw).withColumn("reason", reason)


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Typed clean rows: ``user_id, item_id, rating double, ts bigint, src_file``.

    Keys stay exactly as stored; ratings are plain decimals in [1, 5] and times are
    unsigned integers, both after trimming white space. Repeated rows are kept.
    """
    return clean_of_tagged(with_rejection_reason(raw))


def clean_of_tagged(tagged: DataFrame) -> DataFrame:
    """The typed clean rows of a frame that already carries ``reason``."""
    return (tagged.where(F.col("reason").isNull())
            .select("user_id", "item_id", rating_value(F.col("rating")).alias("rating"),
                    ts_value(F.col("ts")).alias("ts"), "src_file"))


def cast_ratings(raw: DataFrame, keep_ts: bool = True) -> DataFrame:
    """Clean rows typed as ``user_id, item_id, rating[, ts]`` (the time optionally dropped)."""
    cols = RATING_COLUMNS if keep_ts else ["user_id", "item_id", "rating"]
    return clean_ratings(raw).select(*cols)


def quarantined_ratings(raw: DataFrame) -> DataFrame:
    """Rejected rows, as stored, with their ``reason``."""
    return quarantine_of_tagged(with_rejection_reason(raw))


def quarantine_of_tagged(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


# ---------------------------------------------------------------- activity filters

def active_user_ratings(clean: DataFrame, min_ratings: int = 3) -> DataFrame:
    """All rows of users with at least ``min_ratings`` rows (rows, not products, count)."""
    keep = (clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_ratings).select("user_id"))
    return clean.join(splittable(keep), "user_id", "left_semi").select(*RATING_COLUMNS)


def active_users_and_items(clean: DataFrame, min_user: int = 2, min_item: int = 2) -> DataFrame:
    """Rows whose user and item each have enough rows, both counted once over the input."""
    users = (clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_user).select("user_id"))
    items = (clean.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_item).select("item_id"))
    return (clean.join(splittable(users), "user_id", "left_semi").join(splittable(items), "item_id", "left_semi")
            .select(*RATING_COLUMNS))


def iterative_core_filter(clean: DataFrame, min_user: int = 2, min_item: int = 2) -> DataFrame:
    """The largest subset in which every user and item has enough rows (a 2-core).

    Most rows leave in one pass over all of them. From then on only what a removal touches is
    looked at: a user or item that goes takes its rows from those it shares rows with, which may
    then have too few. Their links are stored by key, so that a round reads the buckets of the keys that
    the last round removed, and rows are counted down instead of counted again.
    """
    rows = checkpoint(active_users_and_items(clean, min_user, min_item))
    gone = checkpoint(_keys_that_go(rows, min_user, min_item))
    for column, is_user in (("user_id", True), ("item_id", False)):
        keys = gone.where(F.col("is_user") == is_user).select(F.col("key").alias(column))
        rows = rows.join(splittable(keys), column, "left_anti")
    return rows.select(*RATING_COLUMNS)


def _keys_that_go(rows: DataFrame, min_user: int, min_item: int) -> DataFrame:
    """``is_user, key`` of users and items that have too few rows once all others with too few are gone."""
    spark = rows.sparkSession
    pairs = rows.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("w"))
    users = pairs.groupBy("user_id").agg(F.sum("w").alias("n_user"))
    items = pairs.groupBy("item_id").agg(F.sum("w").alias("n_item"))
    sized = pairs.join(splittable(users), "user_id").join(splittable(items), "item_id")
    ends = F.array(*(F.struct(F.lit(is_user).alias("is_user"), F.col(key).alias("key"), F.col(n).alias("n"), F.col(other).alias("other"),
                              F.col(n_other).alias("n_other"), "w")
                     for is_user, key, n, other, n_other in ((True, "user_id", "n_user", "item_id", "n_item"),
                                                             (False, "item_id", "n_item", "user_id", "n_user"))))
    bucket = F.pmod(F.xxhash64("is_user", "key"), F.lit(LINK_BUCKETS)).cast("int")
    path = work_path(spark, "links")
    links = sized.select(F.explode(ends).alias("end")).select("end.*").withColumn("bucket", bucket)
    links.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
    links = spark.read.schema(links.schema).parquet(path)

    least = F.when(F.col("is_user"), min_user).otherwise(min_item)
    # users and items that have lost rows, or have too few from the start
    state = checkpoint(links.where(F.col("n") < least).select("is_user", "key", "n", F.lit(0).cast("long").alias("lost"), F.lit(False).alias("gone")).distinct())
    while True:
        goes = ~F.col("gone") & (F.col("n") - F.col("lost") < least)
        going = state.where(goes).select("is_user", "key")
        buckets = [r[0] for r in going.select(bucket).distinct().collect()]
        if not buckets:
            break
        taken = (links.where(F.col("bucket").isin(buckets)).join(going, ["is_user", "key"], "left_semi")
                 .select((~F.col("is_user")).alias("is_user"), F.col("other").alias("key"), F.col("n_other").alias("n"),
                         F.col("w").alias("lost"), F.lit(False).alias("gone")))
        state = checkpoint(state.withColumn("gone", F.col("gone") | goes).unionByName(taken)
                           .groupBy("is_user", "key").agg(F.max("n").alias("n"), F.sum("lost").alias("lost"), F.max("gone").alias("gone")))
    folders.delete(spark, path)
    return state.where("gone").select("is_user", "key")


def latest_rating_per_pair(clean: DataFrame) -> DataFrame:
    """One row per (user, item): the greatest ts, and among ties the greatest rating.

    A max over a (ts, rating) struct is a partial aggregate, so the merge is
    order-independent and a hot pair never gathers in one task.
    """
    best = F.max(F.struct("ts", "rating")).alias("best")
    return (clean.groupBy("user_id", "item_id").agg(best)
            .select("user_id", "item_id", "best.rating", "best.ts"))


# ---------------------------------------------------------------- splits

def hash_split(ratings: DataFrame, seed: int = DEFAULT_SEED, threshold: float = TEST_THRESHOLD) -> DataFrame:
    """Rows plus ``is_test``: the seeded hash of (user, item) is at least ``threshold``."""
    h = split_hash(seed, F.col("user_id"), F.col("item_id"))
    return ratings.withColumn("is_test", h >= F.lit(threshold))


def random_split(ratings: DataFrame, test_fraction: float = 0.1, seed: int = DEFAULT_SEED,
                 method: str = "hash") -> tuple[DataFrame, DataFrame]:
    """``(train, test)`` at row level, not stratified.

    ``method="hash"`` (default) uses :func:`hash_split`, reproducible whatever the
    partitioning, with every copy of a pair on one side. ``method="sample"`` uses
    ``randomSplit``, which is seeded but changes with the partition layout.
    """
    if method == "hash":
        split = hash_split(ratings, seed, 1.0 - test_fraction)
        return split.where(~F.col("is_test")).drop("is_test"), split.where(F.col("is_test")).drop("is_test")
    if method == "sample":
        train, test = ratings.randomSplit([1.0 - test_fraction, test_fraction], seed)
        return train, test
    raise ValueError(f"unknown split method {method!r}; use 'hash' or 'sample'")


def distinct_test_users(split: DataFrame) -> DataFrame:
    return split.where(F.col("is_test")).select("user_id").distinct()


def test_user_train_rows(split: DataFrame) -> DataFrame:
    """Train rows of users that have at least one test row."""
    train = split.where(~F.col("is_test"))
    return (train.join(splittable(distinct_test_users(split)), "user_id", "left_semi")
            .select("user_id", "item_id", "rating"))


def latest_holdout(ratings: DataFrame, one_in: int = 10) -> DataFrame:
    """Each user's newest floor(n / one_in) rows: ``user_id, item_id, rating``.

    Rows are ordered by ts descending, then item_id, then rating ascending. No task orders a
    user's rows: rows are first counted per (user, ts) -- a partial aggregate bounded by the number of
    distinct times -- to find the boundary day, every row newer than it is taken, and the
    boundary day's rows get their positions from range partitions.
    """
    r = ratings.select("user_id", "item_id", "rating", "ts")
    per_ts = r.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("c"))
    by_user = Window.partitionBy("user_id")
    newer = by_user.orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)
    per_ts = (per_ts
              .withColumn("take", F.sum("c").over(by_user) / F.lit(one_in))
              .withColumn("take", F.floor("take"))
              .withColumn("before", F.coalesce(F.sum("c").over(newer), F.lit(0))))
    # the day on which the cut falls: rows before it are fewer than take, with it enough
    need = F.col("take") - F.col("before")
    cut = (per_ts.where((need > 0) & (F.col("c") >= need))
           .select(F.col("user_id").alias("cut_user"), F.col("ts").alias("cut_ts"), F.when(F.col("c") > need, need).alias("need")))
    newest = checkpoint(r.join(splittable(cut), F.col("user_id") == F.col("cut_user")).where(F.col("ts") >= F.col("cut_ts")))
    # most boundary days are taken whole; only the others are put in order
    partly = (F.col("ts") == F.col("cut_ts")) & F.col("need").isNotNull()
    placed = with_positions(newest.where(partly).select("user_id", "item_id", "rating", "need"), "user_id", F.col("item_id"), F.col("rating"))
    return (newest.where(~partly).select("user_id", "item_id", "rating")
            .unionByName(placed.where(F.col("pos") <= F.col("need")).select("user_id", "item_id", "rating")))


def training_remainder(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Distinct (user, item, rating) triples not in the holdout (EXCEPT DISTINCT)."""
    triples = ratings.select("user_id", "item_id", "rating")
    return triples.subtract(holdout.select("user_id", "item_id", "rating"))
