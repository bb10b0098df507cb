"""Helpers shared by the tests: DuckDB views over the raw tables and an
order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from grantline.schemas import RAW_TABLES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(raw_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(raw_dir: str, sql: str):
    con = duck_for(raw_dir)
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def assert_same(df, raw_dir: str, sql: str):
    """The Spark result equals the SQL result, as multisets of rows, columns in order."""
    cols, expected = duck_rows(raw_dir, sql)
    assert df.columns == cols
    got = normalized(spark_rows(df))
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
