"""Readers and writers. Every reader declares its schema; none infers one."""

from starling.sources.tables import read_table
from starling.sources.ratings import (
    RAW_RATING_SCHEMA, SPLIT_SCHEMA, read_raw_ratings_csv, read_split_csv, write_split_csv,
)
from starling.sources.results import write_csv_rows, write_table

__all__ = [
    "read_table", "RAW_RATING_SCHEMA", "SPLIT_SCHEMA", "read_raw_ratings_csv", "read_split_csv",
    "write_split_csv",
    
    "write_csv_rows", "write_table",
]
