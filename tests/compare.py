"""Compare a DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["topic_messages", "listen_events", "page_view_events", "auth_events", "songs",
          "state_codes", "metric_samples"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, digits=6):
    return sorted([tuple(_norm(v, digits) for v in r) for r in df.collect()], key=_key)


def rows_of_duck(con, sql, digits=6):
    rel = con.sql(sql)
    out = []
    for r in rel.fetchall():
        vals = []
        for v in r:
            if isinstance(v, dict) and set(v.keys()) == {"key", "value"}:
                v = dict(zip(v["key"], v["value"]))
            vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return sorted(out, key=_key), rel.columns


def assert_same(df, con, sql, digits=6):
    """The DataFrame and the statement give the same rows (as multisets) and columns."""
    expected, cols = rows_of_duck(con, sql, digits)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    actual = rows_of_spark(df, digits)
    if actual != expected:
        a, e = set(actual), set(expected)
        missing = list(e - a)[:5]
        extra = list(a - e)[:5]
        raise AssertionError(
            f"rows differ: spark {len(actual)} vs sql {len(expected)}; "
            f"missing {missing}; extra {extra}")
