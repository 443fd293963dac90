"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("accidents", "vehicles", "casualties", "code_labels", "documents")


def duckdb_rows(sql: str, base_path: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_path, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def assert_matches(df, sql: str, base_path: str, digits: int = 6) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset; return the row count."""
    cols, expected = duckdb_rows(sql, base_path)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    left = Counter(tuple(_norm(v, digits) for v in r) for r in got)
    right = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    if left != right:
        only_spark = list((left - right).elements())[:5]
        only_sql = list((right - left).elements())[:5]
        raise AssertionError(
            f"{len(got)} vs {len(expected)} rows; only in Spark: {only_spark}; "
            f"only in SQL: {only_sql}")
    return len(got)
