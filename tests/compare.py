"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["responses", "band_rows", "album_rows", "track_rows", "failed_album_rows", "wh_countries", "wh_bands", "fetch_log"]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return (4, str(v.astimezone(dt.timezone.utc).replace(tzinfo=None)))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (1, float(v)) if abs(v) < 2**53 else (1, v)
    return (4, str(v))


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(a, b) -> tuple[bool, str]:
    na = sorted(tuple(_norm(v) for v in r) for r in a)
    nb = sorted(tuple(_norm(v) for v in r) for r in b)
    if na == nb:
        return True, ""
    only_a = [r for r in na if r not in nb][:5]
    only_b = [r for r in nb if r not in na][:5]
    return False, f"{len(na)} vs {len(nb)} rows; only spark: {only_a}; only sql: {only_b}"
