"""Monthly best-seller charts that stay current while rating files arrive late and out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import ratings as ops
from starling.operators.months import month_number, monthly_chart, with_previous_rank
from starling.streaming.files import DEFAULT_MAX_FILES, rating_file_stream, run, write_batch
from starling.streaming.keyed import KeyedTable


def _raters(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{table_dir}/raters", "month int, item_id string, user_id string", F.col("month"))


def _charts(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{table_dir}/charts", "month int, rank int, item_id string, n_users bigint", F.col("month"))


def chart_ratings(spark: SparkSession, input_dir: str, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
                  n: int = 10, max_files: int = DEFAULT_MAX_FILES, available_now: bool = True):
    """Merge arriving export files into the charts of the months that their ratings are from.

    The table keeps who rated what in which month, so late files correct old months and
    repeated ratings change nothing. A batch rewrites only the months that it has ratings of.
    """
    raters, charts = _raters(spark, table_dir), _charts(spark, table_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = ops.with_rejection_reason(batch).persist()
        write_batch(ops.quarantine_of_tagged(tagged), quarantine_dir, batch_id)
        rows = (ops.clean_of_tagged(tagged).select(month_number(F.col("ts")).alias("month"), "item_id", "user_id")
                .where(F.col("month").isNotNull()))
        raters.merge(batch_id, rows, DataFrame.distinct)
        months = [r.month for r in rows.select("month").distinct().collect()]  # one per calendar month
        charts.merge(batch_id, monthly_chart(raters.read(months), n))
        tagged.unpersist()

    writer = rating_file_stream(spark, input_dir, max_files).writeStream.foreachBatch(process)
    return run(writer, checkpoint_dir, available_now)


def current_charts(spark: SparkSession, table_dir: str) -> DataFrame:
    """``month, rank, item_id, n_users, previous_rank`` over all files that have arrived."""
    return with_previous_rank(_charts(spark, table_dir).read())
