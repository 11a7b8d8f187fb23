"""Rating jobs: validation, profiling, activity, filters, id maps, splits and preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import ids, months, products, profile
from starling.operators import ratings as ops
from starling.session import checkpoint, work_path
from starling.sources.ratings import read_raw_ratings_csv, read_split_csv, write_split_csv
from starling.sources.results import write_table
from starling.sources.tables import read_table

RAW_TABLE = "ratings_raw"


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, RAW_TABLE)


def _clean(spark: SparkSession, tables: str) -> DataFrame:
    return ops.clean_ratings(_raw(spark, tables))


def _active(spark: SparkSession, tables: str) -> DataFrame:
    return ops.active_user_ratings(_clean(spark, tables))


# --- validation ----------------------------------------------------------------------------

def validate_job(raw: DataFrame, output: str) -> DataFrame:
    """Write the typed clean table to ``output/clean`` and rejected rows to ``output/quarantine``."""
    spark = raw.sparkSession
    tagged = ops.with_rejection_reason(raw)
    write_table(ops.quarantine_of_tagged(tagged), f"{output}/quarantine")
    write_table(ops.clean_of_tagged(tagged), f"{output}/clean")
    return spark.read.parquet(f"{output}/clean")


def validate_files(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Entry point: headerless CSV exports -> clean and quarantine tables under ``output``."""
    return validate_job(read_raw_ratings_csv(spark, input_path), output)


def raw_ratings_validate(spark: SparkSession, tables: str) -> DataFrame:
    return validate_job(_raw(spark, tables), work_path(spark, "raw_ratings_validate"))


def ratings_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    return ops.quarantined_ratings(_raw(spark, tables))


# --- profiles and activity -------------------------------------------------------------------

def ratings_profile(spark: SparkSession, tables: str) -> DataFrame:
    return profile.ratings_profile(spark, _raw(spark, tables))


def approx_ratings_profile(spark: SparkSession, tables: str) -> DataFrame:
    return profile.approx_ratings_profile(_raw(spark, tables))


def user_activity(spark: SparkSession, tables: str) -> DataFrame:
    return profile.user_activity(_clean(spark, tables))


def item_activity(spark: SparkSession, tables: str) -> DataFrame:
    return profile.item_activity(_clean(spark, tables))


def activity_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return profile.activity_distribution(user_activity(spark, tables))


def users_activity_between(spark: SparkSession, tables: str) -> DataFrame:
    return profile.users_activity_between(user_activity(spark, tables), above=1, below=200)


def activity_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return profile.activity_histogram(user_activity(spark, tables))


def approx_activity_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return profile.approx_activity_quantiles(user_activity(spark, tables))


def user_item_sets(spark: SparkSession, tables: str) -> DataFrame:
    return profile.user_item_sets(_clean(spark, tables))


def user_history(spark: SparkSession, tables: str) -> DataFrame:
    return profile.user_history(_clean(spark, tables))


def item_history(spark: SparkSession, tables: str) -> DataFrame:
    return products.item_history(_clean(spark, tables))


def products_rated_together(spark: SparkSession, tables: str) -> DataFrame:
    return products.products_rated_together(_clean(spark, tables))


def reviewer_retention(spark: SparkSession, tables: str) -> DataFrame:
    return months.reviewer_retention(_clean(spark, tables))


def activity_report_job(raw: DataFrame, output: str) -> DataFrame:
    """Chart data of reviewer activity: the distribution and both density histograms.

    Each chart is written to its own folder under ``output`` (CSV with a header);
    returns all chart rows as ``chart, x, count, bin_lo, bin_hi, density``.
    """
    spark = raw.sparkSession
    activity = checkpoint(profile.user_activity(ops.clean_ratings(raw)))
    dist = profile.activity_distribution(activity).select(
        F.lit("distribution").alias("chart"), F.col("n_ratings").alias("x"), F.col("n_users").alias("count"),
        F.lit(None).cast("double").alias("bin_lo"), F.lit(None).cast("double").alias("bin_hi"),
        F.lit(None).cast("double").alias("density"))
    hist = profile.activity_histogram(activity).select(
        F.col("variant").alias("chart"), F.col("bin").cast("bigint").alias("x"), "count", "bin_lo", "bin_hi",
        "density")
    charts = checkpoint(dist.unionByName(hist))
    for chart in ["distribution"] + [name for name, _, _ in profile.ACTIVITY_BANDS]:
        (charts.where(F.col("chart") == chart).orderBy("x").coalesce(1)
         .write.mode("overwrite").option("header", "true").csv(f"{output}/{chart}"))
    return charts


def activity_report_files(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Entry point: headerless CSV exports -> one chart-data folder per chart under ``output``."""
    return activity_report_job(read_raw_ratings_csv(spark, input_path), output)


def activity_report(spark: SparkSession, tables: str) -> DataFrame:
    return activity_report_job(_raw(spark, tables), work_path(spark, "activity_report"))


# --- filters and current ratings -------------------------------------------------------------

def active_user_ratings(spark: SparkSession, tables: str) -> DataFrame:
    return _active(spark, tables)


def active_users_and_items(spark: SparkSession, tables: str) -> DataFrame:
    return ops.active_users_and_items(_clean(spark, tables))


def iterative_core_filter(spark: SparkSession, tables: str) -> DataFrame:
    return ops.iterative_core_filter(_clean(spark, tables))


def latest_rating_per_pair(spark: SparkSession, tables: str) -> DataFrame:
    return ops.latest_rating_per_pair(_clean(spark, tables))


# --- ids and splits --------------------------------------------------------------------------

def user_id_map(spark: SparkSession, tables: str) -> DataFrame:
    return ids.dense_id_map(_active(spark, tables), "user_id")


def item_id_map(spark: SparkSession, tables: str) -> DataFrame:
    return ids.dense_id_map(_active(spark, tables), "item_id")


def encoded_ratings(spark: SparkSession, tables: str) -> DataFrame:
    active = checkpoint(_active(spark, tables))
    maps = ids.dense_id_maps(active, ["user_id", "item_id"])
    return ids.encode_ids(active, maps["user_id"], maps["item_id"])


def hash_split(spark: SparkSession, tables: str) -> DataFrame:
    return ops.hash_split(_active(spark, tables)).select("user_id", "item_id", "rating", "is_test")


def distinct_test_users(spark: SparkSession, tables: str) -> DataFrame:
    return ops.distinct_test_users(hash_split(spark, tables))


def test_user_train_rows(spark: SparkSession, tables: str) -> DataFrame:
    return ops.test_user_train_rows(hash_split(spark, tables))


def latest_holdout(spark: SparkSession, tables: str) -> DataFrame:
    return ops.latest_holdout(_active(spark, tables))


def training_remainder(spark: SparkSession, tables: str) -> DataFrame:
    active = checkpoint(_active(spark, tables))
    return ops.training_remainder(active, ops.latest_holdout(active))


# --- preparation jobs ------------------------------------------------------------------------

def prepare_random(raw: DataFrame, seed: int = ops.DEFAULT_SEED, min_ratings: int = 3):
    """Validate, keep active users, hash-split on the original keys and encode ids.

    Returns ``(encoded, user_map, item_map, quarantine)``; ``encoded`` has
    ``user_id int, item_id int, rating, is_test``. One pair of maps serves both sides.
    """
    tagged = ops.with_rejection_reason(raw)
    active = checkpoint(ops.active_user_ratings(ops.clean_of_tagged(tagged), min_ratings))
    maps = ids.dense_id_maps(active, ["user_id", "item_id"])
    user_map, item_map = maps["user_id"], maps["item_id"]
    split = ops.hash_split(active, seed).select("user_id", "item_id", "rating", "is_test")
    encoded = ids.encode_ids(split, user_map, item_map)
    return encoded, user_map, item_map, ops.quarantine_of_tagged(tagged)


def prepare_latest(raw: DataFrame, one_in: int = 10, min_ratings: int = 3):
    """Validate, keep active users, hold out each user's newest tenth, encode ids.

    Test rows are the holdout (repeats kept); train rows are the distinct remaining
    triples. Returns ``(encoded, user_map, item_map, quarantine)``.
    """
    tagged = ops.with_rejection_reason(raw)
    active = checkpoint(ops.active_user_ratings(ops.clean_of_tagged(tagged), min_ratings))
    maps = ids.dense_id_maps(active, ["user_id", "item_id"])
    user_map, item_map = maps["user_id"], maps["item_id"]
    test = ops.latest_holdout(active, one_in)
    train = ops.training_remainder(active, test)
    both = (train.withColumn("is_test", F.lit(False))
            .unionByName(test.withColumn("is_test", F.lit(True))))
    return ids.encode_ids(both, user_map, item_map), user_map, item_map, ops.quarantine_of_tagged(tagged)


def write_prepared(encoded: DataFrame, user_map: DataFrame, item_map: DataFrame, quarantine: DataFrame,
                   output: str) -> DataFrame:
    """Write train/test CSV folders (with a header), both id maps and the quarantine.

    Each side is encoded as it is written, so no copy of all rows is kept. Returns the train and test rows as read back from the CSV folders.
    """
    spark = encoded.sparkSession
    write_split_csv(encoded.where(~F.col("is_test")), f"{output}/train")
    write_split_csv(encoded.where(F.col("is_test")), f"{output}/test")
    write_table(user_map, f"{output}/user_map")
    write_table(item_map, f"{output}/item_map")
    write_table(quarantine, f"{output}/quarantine")
    return read_prepared(spark, output)


def read_prepared(spark: SparkSession, output: str) -> DataFrame:
    """Train and test rows of a prepared folder: ``user_id, item_id, rating, is_test``."""
    train = read_split_csv(spark, f"{output}/train").withColumn("is_test", F.lit(False))
    test = read_split_csv(spark, f"{output}/test").withColumn("is_test", F.lit(True))
    return train.unionByName(test)


def prepare_ratings_files(spark: SparkSession, input_path: str, output: str, seed: int = ops.DEFAULT_SEED,
                          split: str = "random") -> DataFrame:
    """Entry point: headerless CSV exports -> train/test CSV folders, id maps, quarantine."""
    raw = read_raw_ratings_csv(spark, input_path)
    parts = prepare_random(raw, seed) if split == "random" else prepare_latest(raw)
    return write_prepared(*parts, output)


def prepare_ratings_random(spark: SparkSession, tables: str) -> DataFrame:
    return write_prepared(*prepare_random(_raw(spark, tables)), work_path(spark, "prepare_ratings_random"))


def prepare_ratings_latest(spark: SparkSession, tables: str) -> DataFrame:
    return write_prepared(*prepare_latest(_raw(spark, tables)), work_path(spark, "prepare_ratings_latest"))


# --- result SQL (DuckDB) ---------------------------------------------------------------

_CLEAN_CTE = r"""
clean AS (
  SELECT user_id, item_id, trim(rating)::DOUBLE AS rating, trim(ts)::BIGINT AS ts, src_file
  FROM ratings_raw
  WHERE user_id IS NOT NULL AND user_id <> '' AND item_id IS NOT NULL AND item_id <> ''
    AND regexp_full_match(coalesce(trim(rating), ''), '[+-]?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(trim(rating) AS DOUBLE) BETWEEN 1 AND 5
    AND regexp_full_match(coalesce(trim(ts), ''), '[0-9]+')
    AND TRY_CAST(trim(ts) AS BIGINT) IS NOT NULL),
activity AS (SELECT user_id, count(*)::BIGINT AS n_ratings FROM clean GROUP BY user_id),
active AS (
  SELECT user_id, item_id, rating, ts FROM clean
  WHERE user_id IN (SELECT user_id FROM activity WHERE n_ratings >= 3)),
split AS (
  SELECT user_id, item_id, rating,
         ('0x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8))::BIGINT / 4294967296 >= 0.9
           AS is_test
  FROM active)"""

# Clean ratings.
RAW_RATINGS_VALIDATE_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean"

# Rejected rows with the first failing rule.
RATINGS_QUARANTINE_SQL = f"""WITH {_CLEAN_CTE}
SELECT * FROM (
  SELECT user_id, item_id, rating, ts, src_file,
         CASE WHEN user_id IS NULL OR user_id = '' OR item_id IS NULL OR item_id = '' THEN 'missing_key'
              WHEN NOT (regexp_full_match(coalesce(trim(rating), ''), '[+-]?[0-9]+(\\.[0-9]+)?')
                        AND coalesce(TRY_CAST(trim(rating) AS DOUBLE) BETWEEN 1 AND 5, false)) THEN 'bad_rating'
              WHEN NOT (regexp_full_match(coalesce(trim(ts), ''), '[0-9]+')
                        AND TRY_CAST(trim(ts) AS BIGINT) IS NOT NULL) THEN 'bad_ts'
         END AS reason
  FROM ratings_raw) WHERE reason IS NOT NULL"""

# Raw profile, keys compared as stored.
RATINGS_PROFILE_SQL = """
WITH per_user AS (SELECT user_id, count(*) AS n FROM ratings_raw GROUP BY user_id)
SELECT coalesce(sum(n), 0)::BIGINT AS n_rows,
       (SELECT count(DISTINCT item_id) FROM ratings_raw)::BIGINT AS n_items,
       count(user_id)::BIGINT AS n_users,
       count(*) FILTER (WHERE user_id IS NOT NULL AND n = 1)::BIGINT AS n_single_rating_users,
       coalesce(sum(n) FILTER (WHERE user_id IS NOT NULL AND n >= 3), 0)::BIGINT AS n_rows_active
FROM per_user"""

USER_ACTIVITY_SQL = f"WITH {_CLEAN_CTE} SELECT user_id, n_ratings FROM activity"

ITEM_ACTIVITY_SQL = f"""WITH {_CLEAN_CTE}
SELECT item_id, count(*)::BIGINT AS n_ratings, count(DISTINCT user_id)::BIGINT AS n_users
FROM clean GROUP BY item_id"""

ACTIVITY_DISTRIBUTION_SQL = f"""WITH {_CLEAN_CTE}
SELECT n_ratings, count(*)::BIGINT AS n_users FROM activity GROUP BY n_ratings ORDER BY n_ratings"""

USERS_ACTIVITY_BETWEEN_SQL = f"""WITH {_CLEAN_CTE}
SELECT user_id, n_ratings FROM activity WHERE n_ratings > 1 AND n_ratings < 200"""

# 100-bin density histograms of activity for the two bands.
ACTIVITY_HISTOGRAM_SQL = f"""WITH {_CLEAN_CTE},
tagged AS (
  SELECT 'lt200' AS variant, n_ratings FROM activity WHERE n_ratings < 200
  UNION ALL
  SELECT 'gt1_lt200', n_ratings FROM activity WHERE n_ratings > 1 AND n_ratings < 200),
stats AS (
  SELECT variant, min(n_ratings) AS lo, max(n_ratings) AS hi, count(*) AS total FROM tagged GROUP BY variant),
geo AS (
  SELECT variant, lo, hi, total,
         CASE WHEN lo = hi THEN lo - 0.5 ELSE lo::DOUBLE END AS lo_f,
         CASE WHEN lo = hi THEN 1.0 ELSE (hi - lo)::DOUBLE END / 100 AS width FROM stats),
binned AS (
  SELECT t.variant,
         CASE WHEN g.lo = g.hi THEN 50 ELSE least(floor((t.n_ratings - g.lo) * 100 / (g.hi - g.lo)), 99) END AS bin,
         count(*) AS c
  FROM tagged t JOIN geo g USING (variant) GROUP BY ALL),
grid AS (SELECT variant, lo_f, width, total, unnest(range(0, 100)) AS bin FROM geo)
SELECT grid.variant, grid.bin::INTEGER AS bin, lo_f + grid.bin * width AS bin_lo,
       lo_f + grid.bin * width + width AS bin_hi, coalesce(c, 0)::BIGINT AS count,
       coalesce(c, 0) / (total * width) AS density
FROM grid LEFT JOIN binned ON grid.variant = binned.variant AND grid.bin = binned.bin"""

USER_ITEM_SETS_SQL = f"""WITH {_CLEAN_CTE}
SELECT user_id, list_sort(list(DISTINCT item_id)) AS items FROM clean GROUP BY user_id"""

USER_HISTORY_SQL = f"""WITH {_CLEAN_CTE}
SELECT user_id, list(item_id ORDER BY ts DESC, item_id, rating) AS items,
       list(rating ORDER BY ts DESC, item_id, rating) AS ratings
FROM clean GROUP BY user_id"""

ITEM_HISTORY_SQL = f"""WITH {_CLEAN_CTE}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY ts DESC, user_id, rating) AS pos, user_id, rating, ts
FROM clean"""

PRODUCTS_RATED_TOGETHER_SQL = f"""WITH {_CLEAN_CTE},
rated AS (SELECT DISTINCT user_id, item_id FROM clean),
shared AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*)::BIGINT AS n_shared
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY ALL HAVING count(*) >= 2)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY n_shared DESC, other_item_id)::INT AS rank,
       other_item_id, n_shared
FROM shared QUALIFY rank <= 10"""

ACTIVE_USER_RATINGS_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM active"

ACTIVE_USERS_AND_ITEMS_SQL = f"""WITH {_CLEAN_CTE}
SELECT user_id, item_id, rating, ts FROM clean
WHERE user_id IN (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) >= 2)
  AND item_id IN (SELECT item_id FROM clean GROUP BY item_id HAVING count(*) >= 2)"""

LATEST_RATING_PER_PAIR_SQL = f"""WITH {_CLEAN_CTE}
SELECT user_id, item_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts
FROM clean GROUP BY user_id, item_id"""

USER_ID_MAP_SQL = f"""WITH {_CLEAN_CTE}
SELECT user_id AS key, (row_number() OVER (ORDER BY user_id) - 1)::INTEGER AS id
FROM (SELECT DISTINCT user_id FROM active)"""

ITEM_ID_MAP_SQL = f"""WITH {_CLEAN_CTE}
SELECT item_id AS key, (row_number() OVER (ORDER BY item_id) - 1)::INTEGER AS id
FROM (SELECT DISTINCT item_id FROM active)"""

_MAPS_CTE = f"""{_CLEAN_CTE},
umap AS (SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1)::INTEGER AS uid
         FROM (SELECT DISTINCT user_id FROM active)),
imap AS (SELECT item_id, (row_number() OVER (ORDER BY item_id) - 1)::INTEGER AS iid
         FROM (SELECT DISTINCT item_id FROM active))"""

ENCODED_RATINGS_SQL = f"""WITH {_MAPS_CTE}
SELECT uid AS user_id, iid AS item_id, rating, ts FROM active JOIN umap USING (user_id) JOIN imap USING (item_id)"""

HASH_SPLIT_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM split"

DISTINCT_TEST_USERS_SQL = f"WITH {_CLEAN_CTE} SELECT DISTINCT user_id FROM split WHERE is_test"

TEST_USER_TRAIN_ROWS_SQL = f"""WITH {_CLEAN_CTE}
SELECT user_id, item_id, rating FROM split
WHERE NOT is_test AND user_id IN (SELECT user_id FROM split WHERE is_test)"""

_HOLDOUT_CTE = f"""{_CLEAN_CTE},
ordered AS (
  SELECT user_id, item_id, rating,
         row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_id, rating) AS pos,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM active),
holdout AS (SELECT user_id, item_id, rating FROM ordered WHERE pos <= n // 10)"""

LATEST_HOLDOUT_SQL = f"WITH {_HOLDOUT_CTE} SELECT * FROM holdout"

TRAINING_REMAINDER_SQL = f"""WITH {_HOLDOUT_CTE}
SELECT user_id, item_id, rating FROM active EXCEPT SELECT user_id, item_id, rating FROM holdout"""

PREPARE_RATINGS_RANDOM_SQL = f"""WITH {_MAPS_CTE}
SELECT uid AS user_id, iid AS item_id, rating, is_test
FROM split JOIN umap USING (user_id) JOIN imap USING (item_id)"""

PREPARE_RATINGS_LATEST_SQL = f"""WITH {_HOLDOUT_CTE},
umap AS (SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1)::INTEGER AS uid
         FROM (SELECT DISTINCT user_id FROM active)),
imap AS (SELECT item_id, (row_number() OVER (ORDER BY item_id) - 1)::INTEGER AS iid
         FROM (SELECT DISTINCT item_id FROM active)),
both_sides AS (
  SELECT user_id, item_id, rating, false AS is_test FROM (
    SELECT user_id, item_id, rating FROM active EXCEPT SELECT user_id, item_id, rating FROM holdout)
  UNION ALL
  SELECT user_id, item_id, rating, true FROM holdout)
SELECT uid AS user_id, iid AS item_id, rating, is_test
FROM both_sides JOIN umap USING (user_id) JOIN imap USING (item_id)"""

ACTIVITY_REPORT_SQL = f"""WITH {_CLEAN_CTE},
dist AS (SELECT n_ratings, count(*)::BIGINT AS n_users FROM activity GROUP BY n_ratings)
SELECT 'distribution' AS chart, n_ratings AS x, n_users AS count,
       NULL::DOUBLE AS bin_lo, NULL::DOUBLE AS bin_hi, NULL::DOUBLE AS density FROM dist
UNION ALL
SELECT variant, bin, count, bin_lo, bin_hi, density FROM ({ACTIVITY_HISTOGRAM_SQL.replace(f"WITH {_CLEAN_CTE},", "WITH ", 1)})"""

_MONTHS_CTE = f"""{_CLEAN_CTE},
dated AS (
  SELECT user_id, item_id, date_trunc('month', make_timestamp(ts * 1000000))::DATE AS month
  FROM clean WHERE ts > 0 AND ts < 253402300800)"""

# Reviewers of each first month who rate again in later months.
REVIEWER_RETENTION_SQL = f"""WITH {_MONTHS_CTE},
seen AS (SELECT DISTINCT user_id, month FROM dated),
joined AS (SELECT user_id, min(month) AS cohort FROM seen GROUP BY user_id),
sizes AS (SELECT cohort, count(*)::BIGINT AS n_cohort FROM joined GROUP BY cohort),
later AS (
  SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_later, count(*)::BIGINT AS n_active
  FROM seen JOIN joined USING (user_id) GROUP BY ALL)
SELECT cohort, months_later, n_active, n_cohort, n_active / n_cohort AS rate FROM later JOIN sizes USING (cohort)"""

# Each month's ten products with the most reviewers, with their ranks in the month before.
MONTHLY_CHART_SQL = f"""WITH {_MONTHS_CTE},
counts AS (SELECT month, item_id, count(DISTINCT user_id)::BIGINT AS n_users FROM dated GROUP BY month, item_id),
chart AS (
  SELECT *, (row_number() OVER (PARTITION BY month ORDER BY n_users DESC, item_id))::INTEGER AS rank
  FROM counts QUALIFY rank <= 10)
SELECT c.month, c.rank, c.item_id, c.n_users, p.rank AS previous_rank
FROM chart c LEFT JOIN chart p ON p.item_id = c.item_id AND p.month = (c.month - INTERVAL 1 MONTH)::DATE"""
