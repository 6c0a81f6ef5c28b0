"""Compare a Spark result with DuckDB reference SQL over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["vehicle_reports", "poll_payloads", "trips", "shapes", "stops", "roads", "trace_responses"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    """Plain, comparable Python values: rounded floats, dicts for structs."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of_spark(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(spark_rows, duck_rows, limit: int = 5):
    """Rows only on one side (as multisets), a few of each."""
    from collections import Counter
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b, sum((a - b).values()), sum((b - a).values())
