"""Jobs that learn from stars: fair product scores and stars predicted from review words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.hashing import split_hash
from starling.operators import ratings as ops
from starling.operators import search
from starling.operators.least_squares import fair_item_scores, ridge_weights
from starling.operators.sizing import splittable
from starling.operators.terms import stop_words, term_file_terms
from starling.session import checkpoint, work_path
from starling.sources.ratings import read_raw_ratings_csv
from starling.sources.results import write_table
from starling.sources.reviews import read_reviews_json
from starling.sources.tables import read_table
from starling.sources.text import read_term_files

# Terms are never empty, so the intercept can be the weight of this one.
INTERCEPT = ""


def score_products_job(raw: DataFrame, output: str) -> DataFrame:
    """Score all products of raw ratings; writes ``output/quarantine`` (rejected rows) and ``output/scores``."""
    tagged = ops.with_rejection_reason(raw)
    write_table(ops.quarantine_of_tagged(tagged), f"{output}/quarantine")
    latest = checkpoint(ops.latest_rating_per_pair(ops.clean_of_tagged(tagged)).select("user_id", "item_id", "rating"))
    write_table(fair_item_scores(latest), f"{output}/scores")
    return raw.sparkSession.read.parquet(f"{output}/scores")


def score_products_files(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Entry point: headerless CSV exports -> product scores and rejected rows."""
    return score_products_job(read_raw_ratings_csv(spark, input_path), output)


def fair_product_scores(spark: SparkSession, tables: str) -> DataFrame:
    return score_products_job(read_table(spark, tables, "ratings_raw"), work_path(spark, "product_scores"))


def review_stars(reviews: DataFrame) -> DataFrame:
    """``doc_id, stars``: mean stars of each review document; values that are no stars from 1 to 5 don't count."""
    return (reviews.where(F.col("reviewer_id").isNotNull() & F.col("asin").isNotNull())
            .where(~F.isnan("overall") & F.col("overall").between(1, 5))
            .groupBy(F.concat(F.col("reviewer_id"), F.lit("-"), F.col("asin")).alias("doc_id"))
            .agg(F.avg("overall").alias("stars")))


def learn_stars_job(reviews: DataFrame, stop: DataFrame, output: str, seed: int = ops.DEFAULT_SEED,
                    threshold: float = ops.TEST_THRESHOLD) -> DataFrame:
    """Fit stars to the search weights of a review's terms and test the fit on held-out reviews.

    Writes ``output/weights`` (``term, weight``; the intercept has the empty term), ``output/predictions`` and
    ``output/errors`` (documents and mean squared error of train and test). Returns the predictions:
    ``doc_id, stars, prediction, is_test``, with a null prediction if no document is left to learn from.
    """
    spark = reviews.sparkSession
    weights, _ = search.build_index(search.reviews_to_documents(reviews), stop)
    index = search.l2_normalize(weights)
    stars = review_stars(reviews).withColumn("is_test", split_hash(seed, F.col("doc_id")) >= threshold)
    entries = checkpoint(index.join(splittable(stars), "doc_id"))
    documents = checkpoint(entries.select("doc_id", "stars", "is_test").distinct())
    features = entries.select(F.col("doc_id").alias("row"), F.col("term").alias("key"), F.col("weight").alias("value"), F.lit(1).alias("penalty"))
    features = features.unionByName(documents.select(
        F.col("doc_id").alias("row"), F.lit(INTERCEPT).alias("key"), F.lit(1.0).alias("value"), F.lit(0).alias("penalty")))
    train = documents.where(~F.col("is_test")).select(F.col("doc_id").alias("row"), F.col("stars").alias("target"))
    learned = ridge_weights(features, train)
    write_table(learned.select(F.col("key").alias("term"), F.col("x").alias("weight")), f"{output}/weights")
    learned = spark.read.parquet(f"{output}/weights").select(F.col("term").alias("key"), F.col("weight").alias("x"))
    fitted = features.join(learned, "key").groupBy(F.col("row").alias("doc_id")).agg(F.sum(F.col("value") * F.col("x")).alias("prediction"))
    write_table(documents.join(fitted, "doc_id", "left").select("doc_id", "stars", "prediction", "is_test"), f"{output}/predictions")
    predictions = spark.read.parquet(f"{output}/predictions")
    error = F.col("stars") - F.col("prediction")
    write_table(predictions.groupBy("is_test").agg(F.count(F.lit(1)).alias("n_documents"), F.avg(error * error).alias("mse")),
                f"{output}/errors")
    return predictions


def learn_stars_files(spark: SparkSession, reviews_path: str, stopwords_path: str, output: str) -> DataFrame:
    """Entry point: JSON reviews and a stop-word file -> word weights, predictions and errors; returns the errors."""
    stop = term_file_terms(read_term_files(spark, stopwords_path)).select("term")
    learn_stars_job(read_reviews_json(spark, reviews_path), stop, output)
    return spark.read.parquet(f"{output}/errors")


def stars_from_review_text(spark: SparkSession, tables: str) -> DataFrame:
    stop = stop_words(term_file_terms(read_table(spark, tables, "term_files")))
    return learn_stars_job(read_table(spark, tables, "reviews"), stop, work_path(spark, "stars"))
