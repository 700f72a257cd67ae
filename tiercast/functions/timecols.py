"""Time arithmetic on epoch milliseconds.

All session logic works on ``LONG`` epoch milliseconds, so that day, week and
hour buckets are UTC by construction and never depend on the session time
zone, and so that comparisons run on plain longs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MS_PER_SECOND = 1_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

_EPOCH_NTZ = "1970-01-01 00:00:00"


def floordiv(col: Column, n: int) -> Column:
    """Integer division rounding toward minus infinity, as a LONG."""
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("long")


def epoch_millis(col: Column, data_type: T.DataType) -> Column:
    """Epoch milliseconds of a timestamp column, finer digits dropped toward the past.

    A ``TIMESTAMP_NTZ`` value is read as UTC wall-clock time.
    """
    if isinstance(data_type, T.TimestampNTZType):
        return F.timestamp_diff("MILLISECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), col)
    return F.unix_millis(col)


def utc_day(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond value, as days since 1970-01-01."""
    return floordiv(ms, MS_PER_DAY).cast("int")


def day_to_date(day: Column) -> Column:
    return F.date_from_unix_date(day)


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return day_to_date(utc_day(ms))


def to_timestamp(ms: Column) -> Column:
    """TIMESTAMP instant of an epoch-millisecond value."""
    return F.timestamp_millis(ms)


def utc_wall_clock(ms: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ of epoch milliseconds, for zone-free formatting."""
    return F.timestamp_add("MILLISECOND", ms, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def whole_hours_between(start_ms: Column, end_ms: Column) -> Column:
    """Elapsed whole hours from start to end, rounded down, as INT."""
    return floordiv(end_ms - start_ms, MS_PER_HOUR).cast("int")


def utc_hour(ms: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return floordiv(F.pmod(ms, F.lit(MS_PER_DAY)), MS_PER_HOUR).cast("int")


def iso_week(date: Column) -> Column:
    """ISO-8601 week number, 1 to 53; weeks begin on Monday."""
    return F.weekofyear(date)


def iso_year(date: Column) -> Column:
    """ISO-8601 week-numbering year: 2025-12-29 belongs to 2026."""
    return F.extract(F.lit("YEAROFWEEK"), date).cast("int")
