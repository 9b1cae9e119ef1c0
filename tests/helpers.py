"""Shared comparison helpers for tests."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb

PROJECT_TABLES = ["user_behavior", "behavior_lines", "behavior_messages", "access_lines", "sensor_readings",
                  "sensor_lines", "text_lines"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    return ("v", v)


def rows_of_spark(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql, cols):
    res = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return sorted(tuple(_norm(v) for v in r) for r in res)


def assert_same(df, con, sql):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql, df.columns)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
