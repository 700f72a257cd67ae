"""Small hand-built event and session tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM[:SS[.ffffff]]``."""
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M"):
        try:
            return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)
        except ValueError:
            continue
    raise ValueError(text)


def events(spark: SparkSession, rows: list[tuple[str | None, str | None]]) -> DataFrame:
    data = [(u, at(t) if t is not None else None) for u, t in rows]
    return spark.createDataFrame(data, "user string, event_timestamp timestamp")


def day_events(spark: SparkSession, times: list[str], user: str = "u1", day: str = "2019-03-01") -> DataFrame:
    return events(spark, [(user, f"{day} {t}") for t in times])


def naive(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def session_rows(df: DataFrame) -> list[tuple]:
    """``(start, end, hours, status)`` as ``HH:MM[:SS.fff]`` strings, in start order."""
    out = []
    for r in df.orderBy("user", "session_start_timestamp").collect():
        out.append((_clock(r.session_start_timestamp), _clock(r.session_end_timestamp), r.session_active_time, r.cohort_status))
    return out


def _clock(ts: dt.datetime) -> str:
    ts = naive(ts)
    text = ts.strftime("%H:%M")
    if ts.second or ts.microsecond:
        text += ts.strftime(":%S")
    if ts.microsecond:
        text += f".{ts.microsecond // 1000:03d}"
    return text
