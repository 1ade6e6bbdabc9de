"""Multiset comparison of a Spark result with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from playlog.schemas import CONFIG_COLUMNS, LOG_COLUMNS


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in [*LOG_COLUMNS, *CONFIG_COLUMNS]:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(root: str, sql: str) -> Counter:
    con = duck(root)
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, root: str, sql: str, columns: list[str] | None = None):
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    got = rows_of_spark(df)
    want = rows_of_sql(root, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(got.values())} rows vs {sum(want.values())} expected; "
        f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}")
    return sum(got.values())
