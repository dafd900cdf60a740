"""Comparing a job's rows with a SQL statement run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_py"):
        return _norm(v.as_py())
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def sql_rows(root: str, sql: str) -> Counter:
    con = duck(root)
    return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())


def assert_same(df, root: str, sql: str) -> None:
    got, want = rows_of(df), sql_rows(root, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"extra {extra}; missing {missing}")
