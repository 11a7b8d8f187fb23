"""Comparison of Spark results with DuckDB statements of the same results, as multisets with float tolerance."""

from __future__ import annotations

import math

import duckdb

TABLES = ["ratings_raw", "reviews", "text_lines", "term_files", "rec_lists", "documents"]


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, f"{x:.6g}" if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(left, right) -> str | None:
    """None when the two row lists are equal as multisets, else a short description."""
    a = sorted((tuple(_norm(x) for x in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y):
            return f"{x} against {y}"
    return None


def duck(tables: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


def assert_matches_sql(df, con, sql):
    result = con.execute(sql)
    columns = [c[0] for c in result.description]
    assert df.columns == columns
    problem = same_rows([tuple(r) for r in df.collect()], result.fetchall())
    assert problem is None, problem
