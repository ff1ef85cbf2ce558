"""Compare a Spark result with DuckDB running a SQL statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["flights", "airlines", "airports", "text_lines", "songs"]


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, con, sql: str, digits: int = 6):
    """(ok, message): same columns, same multiset of rows after rounding floats."""
    got = [tuple(r) for r in spark_df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = cur.fetchall()
    if names != spark_df.columns:
        return False, f"columns differ: spark {spark_df.columns} duckdb {names}"
    a, b = rows_of(got, digits), rows_of(want, digits)
    if a == b:
        return True, f"{len(got)} rows"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, f"spark {len(got)} rows, duckdb {len(want)}; spark only {only_a}; duckdb only {only_b}"
