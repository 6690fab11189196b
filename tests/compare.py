"""Order-insensitive comparison of Spark rows with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    cols = df.columns
    return cols, Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(tables_dir: str, sql: str, cols: list[str], views: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in views:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{tables_dir}/{v}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark: {only_a}\nonly in reference: {only_b}"
