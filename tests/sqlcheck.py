"""Compare a DataFrame with DuckDB reference SQL over the same source tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("frames", "log_files", "lookup_requests", "lake_columns")


def duck(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("i", v)
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    return ("o", v)


def rows_of(df) -> tuple[list[str], list[tuple]]:
    import os
    os.environ.setdefault("TZ", "UTC")
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, sf_dir: str, sql: str) -> str | None:
    """None when equal as multisets (columns by position); else a short description."""
    s_cols, s_rows = rows_of(df)
    d_cols, d_rows = duck(sf_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=repr)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:3]
    only_d = [r for r in b if r not in sa][:3]
    return f"rows differ: spark {len(a)} duck {len(b)}; only spark {only_s}; only duck {only_d}"
