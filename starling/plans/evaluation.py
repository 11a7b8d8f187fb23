"""Evaluation jobs: stored recommendation lists, stand-in models and their metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.session import checkpoint, work_path
from starling.operators import evaluate as ev
from starling.operators import ratings as rops
from starling.plans.ratings import _CLEAN_CTE, _MAPS_CTE, _active, _raw, prepare_random
from starling.sources.recs import load_rec_lists
from starling.sources.tables import read_table

STORED_MAX_K = 10
POPULARITY_MAX_K = 5
POPULARITY_POOL = 50


def _split(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    split = checkpoint(rops.hash_split(_active(spark, tables)).select("user_id", "item_id", "rating", "is_test"))
    return split.where(~F.col("is_test")), split.where(F.col("is_test"))


def _prepared(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    encoded = checkpoint(prepare_random(_raw(spark, tables))[0])
    return encoded.where(~F.col("is_test")), encoded.where(F.col("is_test"))


def stored_lists_conversion_job(rec_lists: DataFrame, train: DataFrame, test: DataFrame,
                                max_k: int = STORED_MAX_K) -> DataFrame:
    """Conversion rate at k = 1..max_k of stored lists against a train/test split."""
    return ev.conversion_rate(ev.first_hits(ev.rec_lists_long(rec_lists), train, test), max_k)


def stored_recs_conversion_files(spark: SparkSession, lists_path: str, tables: str,
                                 max_k: int = STORED_MAX_K) -> DataFrame:
    """Entry point: stored lists from their folder, evaluated against the hash split of the ratings."""
    train, test = _split(spark, tables)
    return stored_lists_conversion_job(load_rec_lists(spark, lists_path), train, test, max_k)


def rec_lists_long(spark: SparkSession, tables: str) -> DataFrame:
    return ev.rec_lists_long(read_table(spark, tables, "rec_lists"))


def unseen_top_k(spark: SparkSession, tables: str) -> DataFrame:
    train, _ = _split(spark, tables)
    return ev.unseen_top_k(rec_lists_long(spark, tables), train, 10)


def first_hits(spark: SparkSession, tables: str) -> DataFrame:
    train, test = _split(spark, tables)
    return ev.first_hits(rec_lists_long(spark, tables), train, test)


def stored_recs_conversion_rate(spark: SparkSession, tables: str) -> DataFrame:
    train, test = _split(spark, tables)
    return stored_lists_conversion_job(read_table(spark, tables, "rec_lists"), train, test, STORED_MAX_K)


def stored_prediction_job(split: DataFrame, rec_lists: DataFrame, errors: str) -> DataFrame:
    """Ratings beside the stored model's predictions for them, with their ``is_test``.

    The mean squared error of train and of test rows is written to the folder ``errors``.
    """
    predicted = ev.rec_lists_long(rec_lists).withColumnRenamed("score", "prediction")
    pairs = checkpoint(ev.join_predictions(split, predicted)
                       .select("user_id", "item_id", "rating", "prediction", "is_test"))
    both = split.sparkSession.createDataFrame([(False,), (True,)], "is_test boolean")
    found = pairs.groupBy("is_test").agg(F.avg(ev.squared_error()).alias("mse"))
    both.join(found, "is_test", "left").coalesce(1).write.parquet(errors)
    return pairs


def stored_prediction_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Every rating that the stored lists predict, with its prediction."""
    split = rops.hash_split(_active(spark, tables)).select("user_id", "item_id", "rating", "is_test")
    return stored_prediction_job(split, read_table(spark, tables, "rec_lists"), work_path(spark, "prediction_errors"))


def popularity_conversion_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Conversion rate of the most-rated-items list given to every train user."""
    train, test = _prepared(spark, tables)
    pool = ev.most_rated_items(train, POPULARITY_POOL)
    return ev.conversion_rate(ev.shared_list_first_hits(pool, train, test), POPULARITY_MAX_K)


def item_mean_predictions(spark: SparkSession, tables: str) -> DataFrame:
    train, test = _prepared(spark, tables)
    return ev.item_mean_predictions(train, test)


def item_mean_mse(spark: SparkSession, tables: str) -> DataFrame:
    train, test = _prepared(spark, tables)
    return ev.item_mean_mse(train, test)


# --- result SQL (DuckDB) ---------------------------------------------------------------

_STORED_CTE = f"""{_CLEAN_CTE},
train AS (SELECT user_id, item_id, rating FROM split WHERE NOT is_test),
test AS (SELECT user_id, item_id, rating FROM split WHERE is_test),
recs AS (
  SELECT user_id, (generate_subscripts(recs, 1))::INTEGER AS rank, unnest(recs) AS r FROM rec_lists),
recs_long AS (SELECT user_id, rank, r.item_id AS item_id, r.score AS score FROM recs),
unseen AS (
  SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY rank))::INTEGER AS rank, item_id, score
  FROM recs_long ANTI JOIN train USING (user_id, item_id)),
users AS (SELECT DISTINCT user_id FROM test),
hits AS (
  SELECT users.user_id, min(u.rank)::INTEGER AS first_hit_rank
  FROM users LEFT JOIN (unseen u SEMI JOIN test USING (user_id, item_id)) u ON u.user_id = users.user_id
  GROUP BY users.user_id)"""

REC_LISTS_LONG_SQL = f"WITH {_STORED_CTE} SELECT user_id, rank, item_id, score FROM recs_long"
UNSEEN_TOP_K_SQL = f"WITH {_STORED_CTE} SELECT user_id, rank, item_id, score FROM unseen WHERE rank <= 10"
FIRST_HITS_SQL = f"WITH {_STORED_CTE} SELECT user_id, first_hit_rank FROM hits"
STORED_RECS_CONVERSION_RATE_SQL = f"""WITH {_STORED_CTE}
SELECT k::INTEGER AS k, count(first_hit_rank) FILTER (WHERE first_hit_rank <= k)::BIGINT AS hits,
       count(*)::BIGINT AS n_users,
       count(first_hit_rank) FILTER (WHERE first_hit_rank <= k) / count(*) AS rate
FROM range(1, 11) t(k) CROSS JOIN hits GROUP BY k ORDER BY k"""

_PREPARED_CTE = f"""{_MAPS_CTE},
enc AS (SELECT uid AS user_id, iid AS item_id, rating, is_test
        FROM split JOIN umap USING (user_id) JOIN imap USING (item_id)),
train AS (SELECT user_id, item_id, rating FROM enc WHERE NOT is_test),
test AS (SELECT user_id, item_id, rating FROM enc WHERE is_test),
means AS (SELECT item_id, avg(rating) AS prediction FROM train GROUP BY item_id),
preds AS (
  SELECT user_id, item_id, rating, prediction FROM test JOIN means USING (item_id)
  WHERE user_id IN (SELECT user_id FROM train))"""

ITEM_MEAN_PREDICTIONS_SQL = f"WITH {_PREPARED_CTE} SELECT * FROM preds"
ITEM_MEAN_MSE_SQL = f"""WITH {_PREPARED_CTE}
SELECT (SELECT avg((rating - prediction) ^ 2) FROM preds) AS test_mse,
       (SELECT count(*) FROM preds)::BIGINT AS n_scored,
       (SELECT avg((rating - prediction) ^ 2) FROM train JOIN means USING (item_id)) AS train_mse,
       (SELECT count(*) FROM train)::BIGINT AS n_train"""

POPULARITY_CONVERSION_RATE_SQL = f"""WITH {_PREPARED_CTE},
pool AS (
  SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS pos
  FROM train GROUP BY item_id QUALIFY pos <= 50),
unseen AS (
  SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY pos) AS pos
  FROM (SELECT * FROM (SELECT DISTINCT user_id FROM train) CROSS JOIN pool)
  ANTI JOIN train USING (user_id, item_id)),
hit AS (
  SELECT user_id, min(pos) AS pos FROM unseen SEMI JOIN test USING (user_id, item_id) GROUP BY user_id),
pop AS (SELECT count(DISTINCT user_id) AS n_users FROM test)
SELECT k::INTEGER AS k, count(pos)::BIGINT AS hits, n_users::BIGINT AS n_users, count(pos) / n_users AS rate
FROM range(1, 6) t(k) CROSS JOIN pop LEFT JOIN hit ON pos <= k GROUP BY k, n_users ORDER BY k"""
