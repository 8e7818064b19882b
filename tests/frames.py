"""Helpers to compare query results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("bronze_events", "bronze_appends", "topic_messages", "consumer_commits", "dag_runs")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        d = v.astimezone(dt.timezone.utc) - _EPOCH
        return ("ts", (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, float):
        return ("float", "nan" if math.isnan(v) else v)
    return v


def duckdb_rows(sql: str, tables: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def assert_same_rows(df, sql: str, tables: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables)
    assert s_cols == d_cols
    only_spark = s_rows - d_rows
    only_duck = d_rows - s_rows
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])


def bag(df) -> Counter:
    """The rows of ``df`` as a multiset, with NaN equal to NaN and NULLs allowed."""
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())
