"""Anchor-based sessions per user and UTC calendar day.

Within one user-day, the earliest event time anchors the first session; the
first time at least ``span`` after the current anchor anchors the next one,
whatever the gaps between neighbouring events.  A session runs from its
anchor to the day's last time before the next anchor.  Gap-based
sessionization (``session_window`` or lag-and-cumulative-sum) answers a
different question and is not used.

Plan shape: the events are hash-partitioned once by ``(user, day)``.  That
spreads even a dominant account over as many tasks as it has active days,
and every later step (the anchor windows, the per-session aggregate) reuses
that partitioning without another exchange.  Each anchor is a whole-partition
``min`` over the user-day, which Spark's window operator streams from a
spillable buffer; no user-day is ever materialised as an in-memory array.  A
day holds at most ``ceil(24h / span)`` anchors (5 for the 5-hour rule), so
the chain has that many window steps.  ``sessionize`` reduces the input to
distinct times first (partially, before the shuffle), so copies of one event
never pile up in one task; ``assign_anchors`` keeps every row, since callers
tag events with it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.timecols import MS_PER_DAY, MS_PER_HOUR, day_to_date, to_timestamp, whole_hours_between

DEFAULT_SPAN_HOURS = 5


def max_sessions_per_day(span_ms: int) -> int:
    """Most anchors that fit in one day when anchors are at least ``span_ms`` apart."""
    return math.ceil(MS_PER_DAY / span_ms)


def assign_anchors(
    events: DataFrame, max_span_hours: float = DEFAULT_SPAN_HOURS, keys: tuple[str, ...] = ("user", "day")
) -> DataFrame:
    """Adds ``start``, the anchor (epoch ms) of the session each event time falls in.

    ``events`` needs ``t`` and the grouping ``keys`` (a user-day by default;
    callers may add keys, such as a version, that split a user-day further).
    Other columns are carried along.
    """
    span = int(round(max_span_hours * MS_PER_HOUR))
    if span <= 0:
        raise ValueError("max_span_hours must be positive")
    n_anchors = max_sessions_per_day(span)
    w = Window.partitionBy(*keys)
    t = F.col("t")
    x = events.withColumn("a0", F.min(t).over(w))
    for k in range(1, n_anchors):
        prev = F.col(f"a{k - 1}")
        x = x.withColumn(f"a{k}", F.min(F.when(t >= prev + span, t)).over(w))
    # The session of a time is that of the latest anchor at or before it.
    anchor = F.coalesce(
        *[F.when(t >= F.col(f"a{k}"), F.col(f"a{k}")) for k in range(n_anchors - 1, 0, -1)],
        F.col("a0"),
    )
    return x.withColumn("start", anchor).drop(*[f"a{k}" for k in range(n_anchors)])


def sessionize(
    events: DataFrame, max_span_hours: float = DEFAULT_SPAN_HOURS, keys: tuple[str, ...] = ("user", "day")
) -> DataFrame:
    """Split ``user, t, day`` event times into sessions.

    Returns ``user, day, start, end, hours`` (plus any extra ``keys``):
    ``start`` and ``end`` are epoch milliseconds of the session's first and
    last event, ``hours`` the whole hours between them, rounded down.  One
    row per session.
    """
    # Distinct times first: a hash aggregate with map-side combining, so that
    # repeated rows (however many copies of one event) shrink before any
    # user-day is gathered into one task for the anchor windows.
    return sessions_of_times(events.select(*keys, "t").distinct(), max_span_hours, keys)


def sessions_of_times(
    times: DataFrame, max_span_hours: float = DEFAULT_SPAN_HOURS, keys: tuple[str, ...] = ("user", "day")
) -> DataFrame:
    """``sessionize`` for times that are distinct already, or nearly so."""
    anchored = assign_anchors(times, max_span_hours, keys)
    sessions = anchored.groupBy(*keys, "start").agg(F.max("t").alias("end"))
    return sessions.withColumn("hours", whole_hours_between(F.col("start"), F.col("end")))


def session_table(sessions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The public session layout: ``user, session_start_timestamp, session_end_timestamp,
    session_active_time`` followed by ``extra`` columns unchanged."""
    return sessions.select(
        "user",
        to_timestamp(F.col("start")).alias("session_start_timestamp"),
        to_timestamp(F.col("end")).alias("session_end_timestamp"),
        F.col("hours").alias("session_active_time"),
        *extra,
    )


def session_dates(sessions: DataFrame) -> DataFrame:
    """Adds the UTC ``date`` of each session's start."""
    return sessions.withColumn("date", day_to_date(F.col("day")))
