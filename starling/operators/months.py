"""Calendar months of ratings: best-seller charts and how many reviewers come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# First second of the year 10000; export tools write such times, and 0, where they have no date.
NO_DATE_FROM = 253402300800


def month_number(ts: Column) -> Column:
    """Months since January 1970 of epoch seconds, in UTC whatever the session's time zone; null without a real date."""
    dated = F.when((ts > 0) & (ts < NO_DATE_FROM), ts)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(dated / 86400).cast("int"))
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def first_day(month: Column) -> Column:
    """The first day of a month number."""
    return F.add_months(F.lit("1970-01-01").cast("date"), month)


def monthly_chart(raters: DataFrame, n: int = 10) -> DataFrame:
    """``month, rank, item_id, n_users``: each month's ``n`` products with the most reviewers, ties by id.

    ``raters`` has one row per ``month, item_id, user_id``.
    """
    counts = raters.groupBy("month", "item_id").agg(F.count(F.lit(1)).alias("n_users"))
    order = Window.partitionBy("month").orderBy(F.desc("n_users"), "item_id")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("month", "rank", "item_id", "n_users"))


def with_previous_rank(charts: DataFrame) -> DataFrame:
    """Charts under their months' first days, with each product's rank in the calendar month before."""
    before = charts.select((F.col("month") + 1).alias("month"), "item_id", F.col("rank").alias("previous_rank"))
    return (charts.join(before, ["month", "item_id"], "left")
            .select(first_day(F.col("month")).alias("month"), "rank", "item_id", "n_users", "previous_rank"))


def reviewer_retention(clean: DataFrame) -> DataFrame:
    """``cohort, months_later, n_active, n_cohort, rate``: reviewers by first month who rate again later.

    Rows are reduced to one per reviewer and month first; a reviewer has few of those, however many ratings.
    """
    active = (clean.select("user_id", month_number(F.col("ts")).alias("month")).where(F.col("month").isNotNull()).distinct())
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    counts = (active.withColumn("cohort", cohort).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_later"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    # every reviewer is active in the first month
    size = F.max("n_active").over(Window.partitionBy("cohort"))
    return (counts.withColumn("n_cohort", size)
            .select(first_day(F.col("cohort")).alias("cohort"), "months_later", "n_active", "n_cohort",
                    (F.col("n_active") / F.col("n_cohort")).alias("rate")))
