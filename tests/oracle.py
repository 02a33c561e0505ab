"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("service_requests", "permit_filings", "property_values", "zip_areas", "zip_boundaries")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float, absolute: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=absolute)
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, rel: float = 1e-9, absolute: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows and columns."""
    con = duck(tables_dir)
    cur = con.execute(sql)
    exp_cols = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert list(spark_df.columns) == exp_cols, (spark_df.columns, exp_cols)
    assert len(got) == len(expected), f"{len(got)} rows from Spark, {len(expected)} from SQL"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel, absolute) for a, b in zip(g, e)), f"\nspark: {g}\nsql:   {e}"
    return len(got)
