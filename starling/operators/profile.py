"""Profiles of rating data: counts, activity distributions, histograms and per-user sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.sizing import broadcast_if_small

RATINGS_VIEW = "ratings"

# Profile of a ratings view: all rows, distinct keys, single-rating users and the
# rows of users with at least three rows. Nulls are not keys; every row counts.
PROFILE_SQL = """
WITH per_user AS (
  SELECT user_id, count(*) AS n FROM {view} GROUP BY user_id
)
SELECT coalesce(sum(n), 0) AS n_rows,
       (SELECT count(DISTINCT item_id) FROM {view}) AS n_items,
       count(user_id) AS n_users,
       count_if(user_id IS NOT NULL AND n = 1) AS n_single_rating_users,
       coalesce(sum(CASE WHEN user_id IS NOT NULL AND n >= 3 THEN n ELSE 0 END), 0) AS n_rows_active
FROM per_user
"""


def register_ratings(ratings: DataFrame, name: str = RATINGS_VIEW) -> str:
    """Expose ratings to SQL as a temporary view; returns the view name."""
    ratings.createOrReplaceTempView(name)
    return name


def ratings_profile(spark: SparkSession, raw: DataFrame, view: str = RATINGS_VIEW) -> DataFrame:
    """One row: n_rows, n_items, n_users, n_single_rating_users, n_rows_active (exact)."""
    register_ratings(raw, view)
    return spark.sql(PROFILE_SQL.format(view=view))


def approx_ratings_profile(raw: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One row: exact n_rows and HLL sketch estimates of distinct users and items.

    DataSketches HLL with 2^16 buckets has a relative standard error near 0.4%,
    so a 2% error bound sits about five standard errors away. The sketches are
    partial aggregates merged across partitions, never a set of keys.
    """
    def estimate(column: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k))

    return raw.agg(F.count(F.lit(1)).alias("n_rows"),
                   estimate("user_id").alias("n_users"),
                   estimate("item_id").alias("n_items"))


def user_activity(clean: DataFrame) -> DataFrame:
    """``user_id, n_ratings``: rows per user, repeats included."""
    return clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def item_activity(clean: DataFrame) -> DataFrame:
    """``item_id, n_ratings, n_users``.

    Distinct raters come from a (item, user) pre-aggregate, so a best-selling item
    is counted from partial results rather than from all of its rows in one task.
    """
    pairs = clean.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("c"))
    return pairs.groupBy("item_id").agg(F.sum("c").alias("n_ratings"),
                                        F.count(F.lit(1)).alias("n_users"))


def activity_distribution(activity: DataFrame) -> DataFrame:
    """``n_ratings, n_users`` in ascending n_ratings order."""
    return (activity.groupBy("n_ratings").agg(F.count(F.lit(1)).alias("n_users"))
            .orderBy("n_ratings"))


def users_activity_between(activity: DataFrame, above: int | None = 1, below: int | None = 200) -> DataFrame:
    """Users with above < n_ratings < below (either bound may be None)."""
    cond = F.lit(True)
    if above is not None:
        cond = cond & (F.col("n_ratings") > above)
    if below is not None:
        cond = cond & (F.col("n_ratings") < below)
    return activity.where(cond).select("user_id", "n_ratings")


# Bands of the activity histogram: name, exclusive lower bound, exclusive upper bound.
ACTIVITY_BANDS = [("lt200", None, 200), ("gt1_lt200", 1, 200)]


def density_histogram(values: DataFrame, value: str, bins: int = 100, group: str | None = None) -> DataFrame:
    """Equal-width density histogram of an integer column, per ``group`` if given.

    Returns ``[group,] bin, bin_lo, bin_hi, count, density``. The range is min to max
    (min - 0.5 to max + 0.5 when they are equal); x falls in bin
    floor((x - lo) * bins / (hi - lo)), exact for integer values, and x = max in the
    last bin. Empty bins are included and the densities integrate to 1. Values are
    first reduced to (value, frequency), so binning and the join with the per-group
    range (one row per group, broadcast after its rows are counted) work on
    distinct values only.
    """
    key = group or "_group"
    if group is None:
        values = values.withColumn(key, F.lit(0))
    freq = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("f"))
    stats = freq.groupBy(key).agg(F.min(value).alias("lo"), F.max(value).alias("hi"),
                                  F.sum("f").alias("total"))
    lo, hi = F.col("lo"), F.col("hi")
    equal = lo == hi
    stats = stats.select(key, "lo", "hi", "total",
                         F.when(equal, lo - 0.5).otherwise(lo.cast("double")).alias("lo_f"),
                         (F.when(equal, F.lit(1.0)).otherwise((hi - lo).cast("double"))
                          / F.lit(float(bins))).alias("width"))
    x = F.col(value)
    bin_of = F.when(equal, F.lit(bins // 2)).otherwise(
        F.least(F.floor((x - lo) * F.lit(bins) / (hi - lo)), F.lit(bins - 1)))
    counts = (freq.join(broadcast_if_small(stats), key)
              .select(key, bin_of.cast("int").alias("bin"), "f")
              .groupBy(key, "bin").agg(F.sum("f").alias("count")))
    grid = stats.select(key, "lo_f", "width", "total",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    bin_lo = F.col("lo_f") + F.col("bin") * F.col("width")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    out = grid.join(counts, [key, "bin"], "left").select(
        key, "bin", bin_lo.alias("bin_lo"), (bin_lo + F.col("width")).alias("bin_hi"),
        count.alias("count"), (count / (F.col("total") * F.col("width"))).alias("density"))
    return out if group else out.drop(key)


def activity_histogram(activity: DataFrame, bins: int = 100) -> DataFrame:
    """Density histograms of n_ratings for each activity band: ``variant, bin, ...``."""
    bands = []
    for name, above, below in ACTIVITY_BANDS:
        cond = F.lit(True)
        if above is not None:
            cond = cond & (F.col("n_ratings") > above)
        if below is not None:
            cond = cond & (F.col("n_ratings") < below)
        bands.append(F.when(cond, F.lit(name)))
    tagged = activity.select(F.explode(F.array_compact(F.array(*bands))).alias("variant"), "n_ratings")
    return density_histogram(tagged, "n_ratings", bins, group="variant")


QUANTILE_PROBABILITIES = [0.5, 0.75, 0.9, 0.99, 0.999]


def approx_activity_quantiles(activity: DataFrame, probabilities: list[float] | None = None,
                              accuracy: int = 10000) -> DataFrame:
    """``p, n_ratings`` from a Greenwald-Khanna sketch; rank error at most U / accuracy."""
    ps = probabilities or QUANTILE_PROBABILITIES
    q = F.percentile_approx("n_ratings", F.array(*[F.lit(p) for p in ps]), accuracy)
    return (activity.agg(q.alias("q"))
            .select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"),
                                           F.col("q").alias("n_ratings"))).alias("z"))
            .select(F.col("z.p").alias("p"), F.col("z.n_ratings").cast("bigint").alias("n_ratings")))


def user_item_sets(clean: DataFrame) -> DataFrame:
    """``user_id, items``: the user's distinct items, sorted in byte order.

    Pairs are de-duplicated by a partial aggregate before the per-user collect, so
    repeated rows never reach the array.
    """
    pairs = clean.select("user_id", "item_id").distinct()
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("item_id")).alias("items"))


def user_history(clean: DataFrame) -> DataFrame:
    """``user_id, items, ratings``: parallel arrays over all rows, newest first.

    Order: ts descending, then item_id ascending, then rating ascending.
    """
    entry = F.struct((-F.col("ts")).alias("neg_ts"), F.col("item_id"), F.col("rating"))
    hist = clean.groupBy("user_id").agg(F.sort_array(F.collect_list(entry)).alias("h"))
    return hist.select("user_id", F.col("h.item_id").alias("items"), F.col("h.rating").alias("ratings"))
