"""Per-user running totals over sessions in start order.

Both windows are partitioned by user only.  A user has at most a handful of
sessions per day, so even a dominant account's partition stays small: the
events were already reduced to sessions before this exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.timecols import MS_PER_DAY

TRAILING_DAYS = 30


def _by_start():
    return Window.partitionBy("user").orderBy("start")


def running_usage(sessions: DataFrame) -> DataFrame:
    """Adds ``running_sessions`` and ``running_hours``, this session included.

    Totals never reset; a zero-hour session still counts as a session, and
    hours are summed after each session's own rounding down.
    """
    w = _by_start().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sessions.withColumn("running_sessions", F.count(F.lit(1)).over(w).cast("int")).withColumn(
        "running_hours", F.sum("hours").over(w).cast("int")
    )


def trailing_session_count(sessions: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Adds ``trailing_sessions``: the user's session starts in ``(start - days, start]``.

    A session exactly ``days`` earlier is outside the window.
    """
    span = days * MS_PER_DAY
    w = _by_start().rangeBetween(-(span - 1), 0)
    return sessions.withColumn("trailing_sessions", F.count(F.lit(1)).over(w).cast("int"))
