"""Tier-labelled sessions and the tier reports built on them.

``*_from_tables(spark, folder)`` functions read the named tables of a data
folder; the other functions take and return DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.timecols import MS_PER_DAY, day_to_date, floordiv
from tiercast.operators.events import event_times, shared_events_times
from tiercast.operators.labels import label_sessions
from tiercast.operators.reports import cohort_distribution, latest_status, latest_status_per_period
from tiercast.operators.sessionize import session_table, sessionize
from tiercast.sources.tables import session_records, shared_events, usage_events

SESSION_COLUMNS = (
    "user",
    "session_start_timestamp",
    "session_end_timestamp",
    "session_active_time",
    "cohort_status",
)


def labelled_sessions(events: DataFrame, lookback_days: int | None = None) -> DataFrame:
    """``user, day, start, end, hours, running_sessions, running_hours, cohort_status``
    from ``user, t, day`` event times."""
    return label_sessions(sessionize(events), lookback_days=lookback_days)


def session_information(events: DataFrame, lookback_days: int | None = None) -> DataFrame:
    """The session table: each session with its whole hours and its tier."""
    return session_table(labelled_sessions(events, lookback_days), extra=("cohort_status",))


def usage_event_times(spark: SparkSession, folder: str) -> DataFrame:
    return event_times(usage_events(spark, folder))


def shared_event_times(spark: SparkSession, folder: str) -> DataFrame:
    return shared_events_times(shared_events(spark, folder))


def records_as_sessions(records: DataFrame) -> DataFrame:
    """Handed-over session rows in the internal layout, labels kept as given.

    ``start`` and ``end`` are epoch microseconds here, so that ordering by end
    keeps the table's full precision; ``day`` is the UTC day of the start.
    """
    start = F.unix_micros(records["session_start_timestamp"])
    return records.select(
        records["user"].cast("string").alias("user"),
        start.alias("start"),
        F.unix_micros(records["session_end_timestamp"]).alias("end"),
        records["session_active_time"].alias("hours"),
        records["cohort_status"].alias("cohort_status"),
    ).withColumn("day", floordiv(F.col("start"), MS_PER_DAY * 1000).cast("int"))


def in_date_range(report: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return report.where(F.col("date").between(F.lit(first), F.lit(last)))


def user_daily_status(sessions: DataFrame) -> DataFrame:
    """``user, date, cohort_status, sessions``: per user and start date, the tier of the
    latest-ending session and the number of sessions."""
    keyed = sessions.select("user", "start", "end", "cohort_status", "day")
    latest = latest_status_per_period(keyed, ["day"], F.count(F.lit(1)).cast("int").alias("sessions"))
    return latest.select(
        "user", day_to_date(F.col("day")).alias("date"), "cohort_status", "sessions"
    )


# --- runners over a data folder -------------------------------------------------


def session_information_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return session_information(usage_event_times(spark, folder))


def session_information_trailing_30d_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return session_information(usage_event_times(spark, folder), lookback_days=30)


def daily_cohort_distribution_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_distribution(labelled_sessions(usage_event_times(spark, folder)), "day")


def weekly_cohort_distribution_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_distribution(labelled_sessions(usage_event_times(spark, folder)), "week")


def weekly_cohort_distribution_by_year_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_distribution(labelled_sessions(usage_event_times(spark, folder)), "week_by_year")


def monthly_cohort_distribution_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_distribution(labelled_sessions(usage_event_times(spark, folder)), "month")


def daily_cohort_distribution_trailing_30d_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_distribution(labelled_sessions(usage_event_times(spark, folder), lookback_days=30), "day")


def weekly_cohort_distribution_trailing_30d_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_distribution(labelled_sessions(usage_event_times(spark, folder), lookback_days=30), "week")


# The reporting window of the range report: December 2025 and January 2026.
RANGE_FIRST_DATE = dt.date(2025, 12, 1)
RANGE_LAST_DATE = dt.date(2026, 1, 31)


def daily_cohort_distribution_range_from_tables(
    spark: SparkSession, folder: str, first: dt.date = RANGE_FIRST_DATE, last: dt.date = RANGE_LAST_DATE
) -> DataFrame:
    """Tiers are earned over the whole history up to ``last``, so the scan skips only later
    events; the first date filters the small report, after the running totals."""
    events = usage_events(spark, folder)
    after = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    # Null times stay, so that they fail the run as they do in every report.
    events = events.where(events["event_timestamp"].isNull() | (events["event_timestamp"] < F.lit(after)))
    report = cohort_distribution(labelled_sessions(event_times(events)), "day")
    return in_date_range(report, first, last)


def user_daily_status_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return user_daily_status(labelled_sessions(usage_event_times(spark, folder)))


def daily_cohort_distribution_from_sessions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_distribution(records_as_sessions(session_records(spark, folder)), "day")


def weekly_cohort_distribution_from_sessions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_distribution(records_as_sessions(session_records(spark, folder)), "week")


def latest_status_per_day_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and start date of handed-over sessions, the label of the latest-ending one."""
    sessions = records_as_sessions(session_records(spark, folder)).select("user", "start", "end", "cohort_status", "day")
    latest = sessions.groupBy("user", "day").agg(latest_status().alias("cohort_status"))
    return latest.select("user", day_to_date(F.col("day")).alias("date"), "cohort_status")


def shared_events_session_information_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return session_information(shared_event_times(spark, folder))


def shared_events_daily_cohort_distribution_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_distribution(labelled_sessions(shared_event_times(spark, folder)), "day")


def shared_events_weekly_cohort_distribution_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_distribution(labelled_sessions(shared_event_times(spark, folder)), "week")


def status_counts(labelled: DataFrame) -> DataFrame:
    """``cohort_status, sessions``: sessions per tier, for tiers that occur."""
    return labelled.groupBy("cohort_status").agg(F.count(F.lit(1)).cast("long").alias("sessions"))


def status_counts_both_rules(sessions: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Sessions per tier under the all-time rule and under the trailing-window rule."""
    from tiercast.functions.tiers import TIERS, classify_tier
    from tiercast.operators.usage import running_usage, trailing_session_count

    x = trailing_session_count(running_usage(sessions), lookback_days)
    x = x.select(
        classify_tier(F.col("running_sessions"), F.col("running_hours")).alias("all_time"),
        classify_tier(F.col("trailing_sessions"), F.col("running_hours")).alias("trailing"),
    )
    tiers = x.sparkSession.createDataFrame([(t,) for t in TIERS], "cohort_status string")
    counted = x.select(
        F.explode(F.array(F.struct(F.col("all_time").alias("s"), F.lit(1).alias("a"), F.lit(0).alias("b")),
                          F.struct(F.col("trailing").alias("s"), F.lit(0).alias("a"), F.lit(1).alias("b")))).alias("v")
    ).groupBy(F.col("v.s").alias("cohort_status")).agg(
        F.sum("v.a").cast("long").alias("all_time_sessions"), F.sum("v.b").cast("long").alias("trailing_sessions")
    )
    return tiers.join(F.broadcast(counted), "cohort_status", "left").select(
        "cohort_status",
        F.coalesce("all_time_sessions", F.lit(0)).cast("long").alias("all_time_sessions"),
        F.coalesce("trailing_sessions", F.lit(0)).cast("long").alias("trailing_sessions"),
    )
