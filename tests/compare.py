"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("usage_events", "events", "session_records", "event_feed_lines")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        return ("num", round(v, 6)) if not math.isnan(v) else ("nan",)
    if isinstance(v, int):
        return ("num", float(v))
    if v is None:
        return ("null",)
    return ("str", str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, folder: str, sql: str) -> int:
    cols, expected = duckdb_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalized(got), normalized(expected)
    if a != b:
        missing = [r for r in b if r not in set(a)][:5]
        extra = [r for r in a if r not in set(b)][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; missing {missing}; extra {extra}")
    return len(a)
