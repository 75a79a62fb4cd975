"""Comparing Spark results with DuckDB SQL formulations over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("web_events", "redelivered_events", "course_events", "content_taxonomy", "event_name_map", "funnel_stages")


def duck(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, sql: str, root: str, ignore_columns=()) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck(sql, root)
    d_rows = [tuple(_norm(x) for x in r) for r in d_rows]
    assert s_cols == d_cols, (s_cols, d_cols)
    if ignore_columns:
        keep = [i for i, c in enumerate(s_cols) if c not in ignore_columns]
        s_rows = [tuple(r[i] for i in keep) for r in s_rows]
        d_rows = [tuple(r[i] for i in keep) for r in d_rows]
    sc, dc = Counter(s_rows), Counter(d_rows)
    only_s = list((sc - dc).elements())[:5]
    only_d = list((dc - sc).elements())[:5]
    msg = f"rows differ: spark-only {only_s}, sql-only {only_d} (spark {len(s_rows)}, sql {len(d_rows)})"
    assert sc == dc, msg[:3000]
    return len(s_rows)


def sql_file(module_file: str, name: str) -> str:
    with open(os.path.join(os.path.dirname(module_file), f"{name}.sql")) as f:
        return f.read()
