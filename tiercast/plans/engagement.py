"""Engagement analytics over labelled sessions.

Every report here starts from one sessionization and one set of running
totals; the per-user steps reuse the by-user partitioning of the running
totals, and the per-period steps are partially aggregated before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.functions.tiers import TIER_COLUMNS, TIERS
from tiercast.functions.tiers import classify_tier
from tiercast.functions.timecols import (
    MS_PER_DAY,
    MS_PER_HOUR,
    day_to_date,
    epoch_millis,
    iso_week,
    iso_year,
    to_timestamp,
    utc_day,
    utc_hour,
)
from tiercast.operators.events import event_times
from tiercast.operators.reports import tier_at_latest
from tiercast.operators.usage import trailing_session_count
from tiercast.operators.sessionize import session_table, sessionize
from tiercast.plans.session_reports import labelled_sessions, usage_event_times
from tiercast.sources.tables import usage_events

SPAN_MS = 5 * MS_PER_HOUR


def _by_start():
    return Window.partitionBy("user").orderBy("start")


def short_gap_session_boundaries(sessions: DataFrame, pause_ms: int = SPAN_MS) -> DataFrame:
    """Boundaries drawn although the user paused less than ``pause_ms``."""
    w = _by_start()
    x = sessions.withColumn("prev_end", F.lag("end").over(w)).withColumn("prev_day", F.lag("day").over(w))
    x = x.where(F.col("prev_end").isNotNull() & ((F.col("start") - F.col("prev_end")) < pause_ms))
    return x.select(
        "user",
        to_timestamp(F.col("start")).alias("session_start_timestamp"),
        to_timestamp(F.col("prev_end")).alias("previous_end"),
        (F.col("start") - F.col("prev_end")).alias("gap_ms"),
        (F.col("day") == F.col("prev_day")).alias("same_day"),
    )


def weekly_engagement_totals(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Sessions, distinct users, credited hours and events per ISO year and week.

    Sessions never cross midnight and every event lies in a session, so an
    event belongs to the week of its own UTC day: events are counted
    straight from the log without joining them to sessions.
    """
    sdate = day_to_date(F.col("day"))
    per_week = sessions.groupBy(iso_year(sdate).alias("iso_year"), iso_week(sdate).alias("week")).agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        (F.count_distinct("user") + F.max(F.col("user").isNull().cast("int"))).cast("long").alias("_u"),
        F.sum("hours").cast("long").alias("active_hours"),
    )
    edate = day_to_date(F.col("day"))
    per_week_events = events.groupBy(iso_year(edate).alias("iso_year"), iso_week(edate).alias("week")).agg(
        F.count_distinct("event_id").cast("long").alias("events")
    )
    return per_week.join(per_week_events, ["iso_year", "week"], "left").select(
        "iso_year", "week", "sessions", F.col("_u").alias("users"), "active_hours",
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
    )


def daily_first_time_users(events: DataFrame) -> DataFrame:
    """New users per UTC date: a user's first session starts at their earliest event."""
    first = events.groupBy("user").agg(F.min("day").alias("day"))
    return first.groupBy(day_to_date(F.col("day")).alias("date")).agg(F.count(F.lit(1)).cast("int").alias("new_users"))


def top_users_by_active_hours(sessions: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with the most credited hours (then most sessions, then user)."""
    per_user = sessions.groupBy("user").agg(
        F.sum("hours").cast("int").alias("active_hours"), F.count(F.lit(1)).cast("int").alias("sessions")
    )
    order = [F.col("active_hours").desc(), F.col("sessions").desc(), F.col("user").asc_nulls_last()]
    top = per_user.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("user_rank"), "user", "active_hours", "sessions")


def user_engagement_summary(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("user").agg(
        F.count(F.lit(1)).cast("int").alias("sessions"),
        F.sum("hours").cast("int").alias("active_hours"),
        F.count_distinct("day").cast("int").alias("active_days"),
        to_timestamp(F.min("start")).alias("first_session_start"),
        to_timestamp(F.max("start")).alias("last_session_start"),
        tier_at_latest(F.col("start"), F.col("cohort_status")).alias("current_status"),
    )


def cohort_transitions(labelled: DataFrame) -> DataFrame:
    prev = F.lag("cohort_status").over(_by_start())
    x = labelled.withColumn("from_status", prev)
    x = x.where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("cohort_status")))
    return x.select(
        "user",
        to_timestamp(F.col("start")).alias("session_start_timestamp"),
        F.col("running_sessions").alias("session_number"),
        "from_status",
        F.col("cohort_status").alias("to_status"),
    )


def _first_reach(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("user", "cohort_status").agg(
        F.min("start").alias("first_start"), F.min("running_sessions").alias("session_number")
    )


def first_tier_reach(labelled: DataFrame) -> DataFrame:
    return _first_reach(labelled).select(
        "user", "cohort_status", to_timestamp(F.col("first_start")).alias("first_reached"), "session_number"
    )


def tier_reach_latency(labelled: DataFrame) -> DataFrame:
    """Days from a user's first session to their first session in each tier."""
    reach = _first_reach(labelled)
    user_first = F.min("first_start").over(Window.partitionBy("user"))
    latency = reach.withColumn("days", (F.col("first_start") - user_first) / F.lit(float(MS_PER_DAY)))
    return latency.groupBy("cohort_status").agg(
        F.count(F.lit(1)).cast("long").alias("users"),
        F.min("days").alias("min_days"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
    )


def carried_forward_daily_population(labelled: DataFrame) -> DataFrame:
    """Tier population as of each date, users carried under their latest tier.

    Computed from changes instead of from every (user, date) pair: a user
    adds one to their tier on each active date where it differs from their
    previous one and removes one from the previous tier.  The per-date
    deltas (four tiers × dates) are summed cumulatively over a date spine,
    so the work grows with sessions, not with users × dates.
    """
    daily = labelled.groupBy("user", "day").agg(tier_at_latest(F.col("start"), F.col("cohort_status")).alias("status"))
    prev = F.lag("status").over(Window.partitionBy("user").orderBy("day"))
    x = daily.withColumn("prev", prev)
    changed = F.col("prev").isNull() | (F.col("prev") != F.col("status"))
    # One row per user-day: +1 for the new tier and -1 for the old one on a
    # change, a null tier otherwise (so every active day is present).
    moves = F.array(
        F.struct(F.when(changed, F.col("status")).alias("tier"), F.lit(1).alias("delta")),
        F.struct(F.when(changed, F.col("prev")).alias("tier"), F.lit(-1).alias("delta")),
    )
    moved = x.select("day", F.inline(moves))
    # Every active day appears in ``deltas`` (unchanged users add a null tier).
    # Each active day then stands for itself and the inactive days up to the
    # next one, so the running sums cover every date without a separate spine.
    deltas = moved.groupBy("day").agg(
        *[F.sum(F.when(F.col("tier") == t, F.col("delta")).otherwise(0)).alias(t) for t in TIERS]
    )
    by_day = Window.orderBy("day")
    nxt = F.coalesce(F.lead("day").over(by_day) - 1, F.col("day"))
    filled = deltas.withColumn("_last", nxt).select("*", F.explode(F.sequence(F.col("day"), F.col("_last"))).alias("date_day"))
    running = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.col("date_day") == F.col("day")
    return filled.select(
        day_to_date(F.col("date_day")).alias("date"),
        *[F.sum(F.when(own, F.col(t)).otherwise(0)).over(running).cast("int").alias(c) for t, c in zip(TIERS, TIER_COLUMNS)],
    )


def session_length_histogram(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(day_to_date(F.col("day")).alias("date"), F.col("hours").alias("session_active_time")).agg(
        F.count(F.lit(1)).cast("long").alias("sessions")
    )


def sessions_per_user_day_histogram(sessions: DataFrame) -> DataFrame:
    per_day = sessions.groupBy("user", "day").agg(F.count(F.lit(1)).cast("int").alias("sessions_per_day"))
    return per_day.groupBy("sessions_per_day").agg(F.count(F.lit(1)).cast("long").alias("user_days"))


def hourly_session_starts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy(utc_hour(F.col("start")).alias("hour"), "cohort_status").agg(
        F.count(F.lit(1)).cast("long").alias("sessions")
    )


def trailing_vs_all_time_label_changes(labelled: DataFrame, days: int = 30) -> DataFrame:
    x = trailing_session_count(labelled, days)
    trailing = classify_tier(F.col("trailing_sessions"), F.col("running_hours"))
    x = x.withColumn("trailing_status", trailing).where(F.col("trailing_status") != F.col("cohort_status"))
    return x.select(
        "user",
        to_timestamp(F.col("start")).alias("session_start_timestamp"),
        F.col("cohort_status").alias("all_time_status"),
        "trailing_status",
    )


SAMPLE_SEED = 20190601
SAMPLE_FRACTION = 0.01
_SAMPLE_BUCKETS = 1_000_000


def session_sample_by_user(labelled: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Every session of a repeatable sample of users.

    A user is kept when a seeded hash of the user key falls below the
    fraction, so the choice is independent for each user and the same on
    every run and partitioning; the null user hashes like any other key.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col("user"), F.lit("")), F.col("user").isNull()), F.lit(_SAMPLE_BUCKETS))
    kept = labelled.where(bucket < int(round(fraction * _SAMPLE_BUCKETS)))
    return session_table(kept, extra=("cohort_status",))


# --- runners over a data folder -------------------------------------------------


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_sessions(usage_event_times(spark, folder))


def short_gap_session_boundaries_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return short_gap_session_boundaries(sessionize(usage_event_times(spark, folder)))


def weekly_engagement_totals_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    raw = usage_events(spark, folder)
    t = epoch_millis(raw["event_timestamp"], raw.schema["event_timestamp"].dataType)
    event_days = raw.select(raw["event_id"], utc_day(t).alias("day"))
    return weekly_engagement_totals(sessionize(event_times(raw)), event_days)


def daily_first_time_users_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return daily_first_time_users(usage_event_times(spark, folder))


def top_users_by_active_hours_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_users_by_active_hours(sessionize(usage_event_times(spark, folder)))


def user_engagement_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return user_engagement_summary(_labelled(spark, folder))


def cohort_transitions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_transitions(_labelled(spark, folder))


def first_tier_reach_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return first_tier_reach(_labelled(spark, folder))


def tier_reach_latency_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return tier_reach_latency(_labelled(spark, folder))


def carried_forward_daily_population_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return carried_forward_daily_population(_labelled(spark, folder))


def session_length_histogram_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return session_length_histogram(sessionize(usage_event_times(spark, folder)))


def sessions_per_user_day_histogram_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return sessions_per_user_day_histogram(sessionize(usage_event_times(spark, folder)))


def hourly_session_starts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_session_starts(_labelled(spark, folder))


def trailing_vs_all_time_label_changes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return trailing_vs_all_time_label_changes(_labelled(spark, folder))


def session_sample_by_user_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return session_sample_by_user(_labelled(spark, folder))

