"""Intermediate tables of multi-pass jobs, kept in the shared checkpoint folder."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starling.session import work_path
from starling.sources import folders
from starling.sources.folders import open_folder

class _Made(threading.local):
    """Folders made since each unfinished ``settled`` call of this thread began, innermost last."""

    def __init__(self):
        self.calls: list[list[str]] = []


_made = _Made()


def table_path(spark: SparkSession, name: str) -> str:
    """A new folder below ``spark.checkpoint.dir``, deleted by the ``settled`` call that it is made in."""
    path = work_path(spark, name)
    if _made.calls:
        _made.calls[-1].append(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return it read back.

    Every executor can read the table, so losing one never loses the rows, and later
    passes start from it instead of repeating the work behind ``df``.
    """
    spark = df.sparkSession
    path = table_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """The stored result of ``make``; tables that ``make`` stored on its way there are deleted.

    Nothing else may read those tables afterwards. Calls in several threads don't touch each other's tables.
    """
    path = table_path(spark, name)
    _made.calls.append([])
    try:
        df = make()
        df.write.parquet(path)
    finally:
        for passed in _made.calls.pop():
            folders.delete(spark, passed)
    return spark.read.schema(df.schema).parquet(path)
