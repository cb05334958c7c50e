"""Compare a Spark job's result with a SQL statement run in DuckDB over the same logs."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["user_behavior", "ad_clicks", "marketing_events", "login_events", "order_events", "receipts",
          "sensor_readings", "route_controls", "text_lines", "log_lines"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(r[c] for c in cols) for r in df.collect()]


def diff(spark_df, sql: str, base: str, limit: int = 5) -> str | None:
    """None when equal (as bags, same column names); else a short description."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(sql, base)
    if scols != dcols:
        return f"columns differ: spark {scols} vs sql {dcols}"
    a, b = normalise(srows), normalise(drows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:limit]
    only_d = [r for r in b if r not in sa][:limit]
    return f"rows differ: spark {len(a)} vs sql {len(b)}; only spark {only_s}; only sql {only_d}"
