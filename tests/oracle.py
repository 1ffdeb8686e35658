"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "telemetry", "topic_records", "diag_files", "service_logs", "can_frames",
    "can_catalog", "trip_scores", "object_listing",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits) if v != v.to_integral_value() else int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return [tuple(norm(r[i]) for i in idx) for r in rows]


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    got = Counter(spark_rows(df, columns))
    want = Counter(duck_rows(con, sql, columns))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
