"""Comparable rows of DataFrames and of DuckDB results."""

from __future__ import annotations

TABLES = ["click_lines", "buy_lines", "products", "reviews", "tweet_objects", "word_totals"]


def norm(v):
    """Comparable form of a result value (floats rounded, nested values as tuples)."""
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(df):
    return sorted((tuple(norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
