"""Checks of handed-over session tables before they are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.functions.tiers import classify_tier, is_tier
from tiercast.functions.timecols import MS_PER_HOUR, floordiv
from tiercast.sources.tables import session_records


def cohort_status_validation(records: DataFrame) -> DataFrame:
    """Every row, repeats included, whose label is not exactly AU, EU, PU or UPU."""
    return records.where(~is_tier(records["cohort_status"])).select(*records.columns)


def assert_valid_statuses(records: DataFrame) -> None:
    """Raise when any row carries an unknown label; reports on the table must not run."""
    bad = cohort_status_validation(records).limit(1).collect()
    if bad:
        raise ValueError(f"session table holds a cohort status that is not a tier: {bad[0]['cohort_status']!r}")


def session_hours_audit(records: DataFrame) -> DataFrame:
    """Distinct rows whose credited hours differ from the elapsed whole hours."""
    elapsed = F.unix_micros(records["session_end_timestamp"]) - F.unix_micros(records["session_start_timestamp"])
    expected = floordiv(elapsed, MS_PER_HOUR * 1000).cast("int")
    x = records.distinct().withColumn("expected_hours", expected)
    return x.where(~F.col("session_active_time").eqNullSafe(F.col("expected_hours")))


def session_status_audit(records: DataFrame) -> DataFrame:
    """Distinct rows whose label differs from the tier their own running totals give.

    Handed-over tables put no bound on one user's rows, so the running totals
    are a two-level prefix sum rather than one window per user: rows are
    bucketed by the UTC hour of their start (the bucket order agrees with the
    row order), each (user, hour) gets its count and hour total, an exclusive
    prefix over those small per-bucket rows gives each bucket's offset, and
    the running values inside a bucket come from a window over that bucket
    only.  No task ever holds more than one user-hour of rows.
    """
    order = ["session_start_timestamp", "session_end_timestamp", "cohort_status", "session_active_time"]
    rows = records.distinct().withColumn(
        "_bucket", floordiv(F.unix_micros(F.col("session_start_timestamp")), MS_PER_HOUR * 1000)
    )
    per_bucket = rows.groupBy("user", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("session_active_time").alias("_h")
    )
    before = Window.partitionBy("user").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        F.col("user").alias("_user"),
        F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_h").over(before), F.lit(0)).alias("_h0"),
    )
    inside = Window.partitionBy("user", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.withColumn("_n1", F.count(F.lit(1)).over(inside)).withColumn("_h1", F.sum("session_active_time").over(inside))
    cond = running["user"].eqNullSafe(offsets["_user"]) & (running["_bucket"] == offsets["_b"])
    joined = running.join(offsets, cond)
    recomputed = classify_tier(F.col("_n0") + F.col("_n1"), F.col("_h0") + F.col("_h1"))
    out = joined.withColumn("recomputed_status", recomputed)
    return out.where(~F.col("cohort_status").eqNullSafe(F.col("recomputed_status"))).select(*records.columns, "recomputed_status")


def cohort_status_validation_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_status_validation(session_records(spark, folder))


def session_hours_audit_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return session_hours_audit(session_records(spark, folder))


def session_status_audit_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return session_status_audit(session_records(spark, folder))
