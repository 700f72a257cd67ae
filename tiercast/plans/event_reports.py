"""Event-level reports: projections, timelines, delivery quality and event-to-session links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.functions.keys import normalized_key
from tiercast.functions.timecols import MS_PER_DAY, epoch_millis, to_timestamp, utc_date, utc_day
from tiercast.operators.dedup import first_deliveries
from tiercast.operators.events import event_times, project_events
from tiercast.operators.sessionize import session_table, sessionize
from tiercast.operators.timeline import user_day_timeline
from tiercast.operators.usage import running_usage, trailing_session_count
from tiercast.plans.session_reports import labelled_sessions, usage_event_times
from tiercast.sources.tables import usage_events


def project_events_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return project_events(usage_events(spark, folder))


def user_day_timeline_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return user_day_timeline(usage_event_times(spark, folder))


def sessionize_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return session_table(sessionize(usage_event_times(spark, folder)))


def running_usage_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    usage = running_usage(sessionize(usage_event_times(spark, folder)))
    return session_table(usage, extra=("running_sessions", "running_hours"))


def trailing_session_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    counted = trailing_session_count(sessionize(usage_event_times(spark, folder)))
    return session_table(counted, extra=("trailing_sessions",))


def dedup_event_deliveries(events: DataFrame) -> DataFrame:
    """One row per event_id: its earliest-ingested row, all columns as they are."""
    return first_deliveries(events, "event_id", "ingested_at").select(*events.columns)


def dedup_event_deliveries_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_event_deliveries(usage_events(spark, folder))


def duplicate_user_millisecond_events(events: DataFrame) -> DataFrame:
    """Distinct events of one user sharing a millisecond, flagged when it is the
    user's last millisecond of that UTC day."""
    t = epoch_millis(events["event_timestamp"], events.schema["event_timestamp"].dataType)
    base = events.select(events["user"], events["event_id"], t.alias("t")).withColumn("day", utc_day(F.col("t")))
    per_ms = base.groupBy("user", "day", "t").agg(F.count_distinct("event_id").alias("events"))
    day_last = F.max("t").over(Window.partitionBy("user", "day"))
    flagged = per_ms.withColumn("last_of_day", F.col("t") == day_last)
    return flagged.where(F.col("events") >= 2).select(
        "user", to_timestamp(F.col("t")).alias("event_ms"), F.col("events").cast("long"), "last_of_day"
    )


def duplicate_user_millisecond_events_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_user_millisecond_events(usage_events(spark, folder))


def event_quality_daily(events: DataFrame) -> DataFrame:
    """Daily volume, repeats, re-deliveries, lost identities and late arrivals.

    Rows equal in (event_id, ingested_at) are copies, so a three-level
    aggregate (copy group, event, day) gives every figure with map-side
    combining at each level and no whole-row hashing.
    """
    t = epoch_millis(events["event_timestamp"], events.schema["event_timestamp"].dataType)
    late = (F.unix_micros(events["ingested_at"]) - F.unix_micros(events["event_timestamp"])) >= MS_PER_DAY * 1000
    base = events.select(
        utc_date(t).alias("date"),
        events["event_id"],
        events["ingested_at"],
        events["user"].isNull().cast("long").alias("null_user"),
        late.cast("long").alias("late"),
    )
    copies = base.groupBy("date", "event_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("null_user").alias("null_user"), F.sum("late").alias("late")
    )
    per_event = copies.groupBy("date", "event_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("null_user").alias("null_user"),
        F.sum("late").alias("late"),
    )
    return per_event.groupBy("date").agg(
        F.sum("rows").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("events"),
        (F.sum("rows") - F.sum("deliveries")).cast("long").alias("repeated_rows"),
        F.count_if(F.col("deliveries") > 1).cast("long").alias("redelivered_events"),
        F.sum("null_user").cast("long").alias("null_user_rows"),
        F.sum("late").cast("long").alias("late_rows"),
    )


def event_quality_daily_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return event_quality_daily(usage_events(spark, folder))


def user_key_variants(events: DataFrame) -> DataFrame:
    """Raw user keys whose normalised form is shared with another raw key.

    The normalisation UDF runs once per distinct key, after Spark has
    reduced the log to one row per key with its distinct event count.
    """
    per_user = (
        events.where(events["user"].isNotNull())
        .groupBy("user")
        .agg(F.count_distinct("event_id").cast("long").alias("events"))
        .withColumn("normalized_key", normalized_key(F.col("user")))
    )
    shared = F.count(F.lit(1)).over(Window.partitionBy("normalized_key"))
    return per_user.withColumn("_n", shared).where(F.col("_n") >= 2).select("user", "normalized_key", "events")


def user_key_variants_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return user_key_variants(usage_events(spark, folder))


def first_delivery_times(events: DataFrame) -> DataFrame:
    """``event_id, user, t, day`` plus ``event_type`` of each event's earliest delivery."""
    first = first_deliveries(events.select("event_id", "user", "event_timestamp", "event_type", "ingested_at"))
    t = epoch_millis(first["event_timestamp"], first.schema["event_timestamp"].dataType)
    return first.select(
        "event_id", first["user"].cast("string").alias("user"), t.alias("t"), "event_type"
    ).withColumn("day", utc_day(F.col("t")))


def with_session_start(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Adds ``start``, the latest start in ``sessions`` at or before each event's ``t`` on its user-day.

    A user-day has at most five sessions, so its starts fit one small row, and
    the events of a dominant user-day can be spread over many tasks.
    """
    starts = sessions.groupBy(F.col("user").alias("_user"), F.col("day").alias("_day")).agg(F.collect_list("start").alias("_starts"))
    joined = events.join(starts, F.col("user").eqNullSafe(F.col("_user")) & (F.col("day") == F.col("_day")))
    start = F.array_max(F.filter("_starts", lambda s: s <= F.col("t")))
    return joined.select(*events.columns, start.alias("start"))


def event_session_assignment(events: DataFrame) -> DataFrame:
    """Each event's millisecond time and the start of the session containing it.

    Events are taken from their earliest delivery; sessions are those of all
    deliveries, as in the session table.
    """
    placed = with_session_start(first_delivery_times(events), sessionize(event_times(events)))
    return placed.select(
        "event_id",
        "user",
        to_timestamp(F.col("t")).alias("event_ms"),
        to_timestamp(F.col("start")).alias("session_start_timestamp"),
    )


def event_session_assignment_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return event_session_assignment(usage_events(spark, folder))


def event_type_mix_by_cohort(events: DataFrame) -> DataFrame:
    """Events per (tier of their session, event type).

    Events are counted per (session, type) first, at most a dozen rows per
    session, and only those counts are joined to the session table's tiers.
    """
    times = event_times(events)
    placed = with_session_start(first_delivery_times(events), sessionize(times))
    per_type = placed.groupBy("user", "start", "event_type").agg(F.count(F.lit(1)).alias("events"))
    tiers = labelled_sessions(times).select(F.col("user").alias("_user"), F.col("start").alias("_start"), "cohort_status")
    same_session = F.col("user").eqNullSafe(F.col("_user")) & (F.col("start") == F.col("_start"))
    labelled = per_type.join(tiers, same_session)
    return labelled.groupBy("cohort_status", "event_type").agg(F.sum("events").cast("long").alias("events"))


def event_type_mix_by_cohort_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return event_type_mix_by_cohort(usage_events(spark, folder))
