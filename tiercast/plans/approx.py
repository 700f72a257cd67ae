"""Approximate dashboard figures: sketches where a small, bounded error is acceptable.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``; both merge
map-side partial states, so their cost per group is a fixed-size sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.timecols import epoch_millis, iso_week, iso_year, utc_date
from tiercast.operators.sessionize import sessionize
from tiercast.plans.session_reports import usage_event_times
from tiercast.sources.tables import usage_events

# Relative standard deviation of the distinct-user sketches.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile sketches (rank error about 1/accuracy).
QUANTILE_ACCURACY = 100_000

SESSION_LEVELS = (0.5, 0.9, 0.99)
DELAY_LEVELS = (0.5, 0.9, 0.99, 0.999)


def _event_date(df: DataFrame):
    return utc_date(epoch_millis(df["event_timestamp"], df.schema["event_timestamp"].dataType))


def approx_daily_distinct_users(events: DataFrame) -> DataFrame:
    known = events.where(events["user"].isNotNull())
    return known.groupBy(_event_date(known).alias("date")).agg(
        F.approx_count_distinct("user", DISTINCT_RSD).cast("long").alias("users")
    )


def approx_weekly_active_users(events: DataFrame) -> DataFrame:
    known = events.where(events["user"].isNotNull())
    date = _event_date(known)
    return known.groupBy(iso_year(date).alias("iso_year"), iso_week(date).alias("week")).agg(
        F.approx_count_distinct("user", DISTINCT_RSD).cast("long").alias("users")
    )


def _levels(values: DataFrame, column: str, levels: tuple[float, ...], name: str, cast: str) -> DataFrame:
    summary = values.agg(F.percentile_approx(column, list(levels), QUANTILE_ACCURACY).alias("q"))
    picked = summary.select(F.posexplode("q").alias("i", "v"))
    level = F.element_at(F.array(*[F.lit(float(x)) for x in levels]), F.col("i") + 1)
    return picked.select(level.alias("level"), F.col("v").cast(cast).alias(name))


def approx_sessions_per_user_quantiles(sessions: DataFrame) -> DataFrame:
    per_user = sessions.groupBy("user").agg(F.count(F.lit(1)).alias("sessions"))
    return _levels(per_user, "sessions", SESSION_LEVELS, "sessions", "long")


def approx_event_delay_quantiles(events: DataFrame) -> DataFrame:
    """Arrival delay (ingested minus event time, seconds) of each distinct delivery."""
    deliveries = events.groupBy("event_id", "ingested_at").agg(F.min("event_timestamp").alias("event_timestamp"))
    delay = (F.unix_micros("ingested_at") - F.unix_micros("event_timestamp")) / F.lit(1_000_000.0)
    return _levels(deliveries.select(delay.alias("delay")), "delay", DELAY_LEVELS, "delay_seconds", "double")


def approx_top_users_by_events(events: DataFrame, n: int = 20) -> DataFrame:
    """Heavy hitters by distinct events.

    Counted exactly with a two-level aggregate — (user, event_id) pairs first,
    then per user — which partitions by event id and so never funnels a hot
    user into one task; the top ``n`` is taken per partition before the
    final merge.  Exact counts are within any approximation budget.
    """
    known = events.where(events["user"].isNotNull())
    pairs = known.select("user", "event_id").distinct()
    per_user = pairs.groupBy("user").agg(F.count(F.lit(1)).cast("long").alias("estimated_events"))
    return per_user.orderBy(F.col("estimated_events").desc(), F.col("user")).limit(n)


def approx_daily_distinct_users_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_distinct_users(usage_events(spark, folder))


def approx_weekly_active_users_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_weekly_active_users(usage_events(spark, folder))


def approx_sessions_per_user_quantiles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_sessions_per_user_quantiles(sessionize(usage_event_times(spark, folder)))


def approx_event_delay_quantiles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_event_delay_quantiles(usage_events(spark, folder))


def approx_top_users_by_events_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_users_by_events(usage_events(spark, folder))
