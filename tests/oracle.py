"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["reservations", "reservation_lines", "reservation_changes"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6):
    return [tuple(_norm(v, places) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def sql_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False, places: int = 6):
    cols, expected = sql_rows(tables_dir, sql)
    got = df.collect()
    assert df.columns == cols, (df.columns, cols)
    a = normalise(got, places)
    b = normalise(expected, places)
    assert len(a) == len(b), (len(a), len(b))
    if not ordered:
        a = sorted(a, key=sort_key)
        b = sorted(b, key=sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i}: spark {x} != duckdb {y}"
