"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["branches", "pos_orders", "order_pages", "fetch_attempts", "fetch_runs", "events", "nation"]


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows, cols=None) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def same_rows(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    cols, expected = duck(data_dir, sql)
    got = spark_df.select(*cols).collect()
    a, b = normalise(got), normalise(expected)
    if a == b:
        return True, ""
    extra = [r for r in a if r not in b][:3]
    missing = [r for r in b if r not in a][:3]
    return False, f"spark={len(a)} duckdb={len(b)} only_spark={extra} only_duckdb={missing}"
