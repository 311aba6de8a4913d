"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["market_prices", "trader_prices", "weekly_releases", "county_centroids", "forecast_template"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", None)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0", None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", str(v))


def _key(row):
    return tuple((k, round(x, 4) if isinstance(x, float) else x) if k == "f" else (k, x if x is not None else "") for k, x in row)


def _close(a, b, rel=1e-7, abs_=1e-6):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def compare(spark_rows, duck_rows, columns) -> list[str]:
    """Differences between two row multisets (empty when they agree)."""
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    errs = []
    if len(s) != len(d):
        errs.append(f"row count {len(s)} != {len(d)}")
    for a, b in zip(s, d):
        if not all(_close(x, y) for x, y in zip(a, b)):
            errs.append(f"spark {a} != duckdb {b}")
            if len(errs) > 5:
                break
    return errs


def spark_vs_sql(df, con, sql: str) -> list[str]:
    rows = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    names = [c[0] for c in res.description]
    drows = res.fetchall()
    errs = []
    if names != df.columns:
        errs.append(f"columns {df.columns} != {names}")
    return errs + compare(rows, drows, df.columns)
