"""Helpers to compare Spark results with rows from another engine."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Row


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def multiset(rows) -> Counter:
    return Counter(norm(r) for r in rows)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark: {only_a}\nonly in sql: {only_b}"


def duckdb_rows(tables_dir: str, sql: str, tables: list[str]):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
