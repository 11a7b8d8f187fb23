"""Whole jobs: read inputs, compose operators, write outputs.

Each module has job functions taking explicit input and output paths (used by
``python -m starling.cli``) and functions of ``(spark, tables)`` that run the same
job over a folder of Parquet tables (``<tables>/<name>.parquet``) and return the
result as a DataFrame. Module-level ``*_SQL`` constants state, in DuckDB's dialect
over the same tables, what several of those functions return; the tests compare
the two.
"""
