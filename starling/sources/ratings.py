"""Rating exports (headerless CSV, all strings) and train/test split files (CSV with a header)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of one export line, in file order. Everything is read as a string so
# that validation, not the reader, decides what is a bad value.
EXPORT_COLUMNS = ["user_id", "item_id", "rating", "ts"]
RAW_RATING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])

# Train and test files: user id, item id, rating, taken by position.
SPLIT_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("item_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
])

# Keep every byte of a field. Reading: no trimming, an empty unquoted field is null
# and a quoted empty field ("") is the empty string; a line with missing fields
# reads them as null (validation then sets the row aside) rather than failing the
# job, and extra fields are dropped. Writing: no trimming, null as an empty
# unquoted field and the empty string quoted, so the two stay apart.
CSV_READ_EXACT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                  "nullValue": "\u0000", "emptyValue": "", "mode": "PERMISSIVE"}
CSV_WRITE_EXACT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                   "nullValue": "", "emptyValue": '""'}


def read_raw_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read export files; ``src_file`` is the name of the file each row came from."""
    return (spark.read.schema(RAW_RATING_SCHEMA)
            .options(**CSV_READ_EXACT).option("header", "false")
            .csv(path)
            .withColumn("src_file", F.col("_metadata.file_name")))


def write_raw_ratings_csv(df: DataFrame, path: str) -> None:
    """Write rating rows as headerless export CSV with values kept exactly."""
    (df.select(*EXPORT_COLUMNS).write.mode("overwrite")
       .options(**CSV_WRITE_EXACT).option("header", "false").csv(path))


def read_split_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a train or test folder written by :func:`write_split_csv`; columns by position."""
    return (spark.read.schema(SPLIT_SCHEMA).option("header", "true")
            .option("enforceSchema", "true").option("mode", "FAILFAST").csv(path))


def write_split_csv(df: DataFrame, path: str) -> None:
    """Write user id, item id, rating with a header line."""
    df.select("user_id", "item_id", "rating").write.mode("overwrite").option("header", "true").csv(path)
