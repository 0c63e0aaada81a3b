"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

STORES = ("incident", "thread", "submissions", "ledger", "page_events", "dispatches", "heartbeats",
          "source_control", "workers", "fetch_calls", "raw_pages", "manifest_log", "landing")


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for name in STORES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(int(v)) if v == v.to_integral_value() else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df, cols):
    return [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def assert_same(df, root: str, sql: str):
    cols, expected = duck(root, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = sorted(spark_rows(df, cols), key=rows_key)
    want = sorted([tuple(norm(v) for v in r) for r in expected], key=rows_key)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
