"""Result writers for small ranked outputs and intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv_rows(df: DataFrame, path: str, order_by: str, columns: list[str]) -> None:
    """Write a small ranked result as one headerless CSV file of ``columns`` in ``order_by`` order."""
    (df.orderBy(order_by).coalesce(1).select(*columns)
       .write.mode("overwrite").option("header", "false").csv(path))


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
