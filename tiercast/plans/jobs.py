"""The batch jobs: events in, the session table and both tier reports out.

Each run writes into a folder that must not exist yet, so a run never
deletes anything and a failed run leaves earlier outputs untouched;
:mod:`tiercast.plans.report_runs` publishes whole runs to readers.  The labelled
sessions are checkpointed once to the shared checkpoint folder and every
output is written from that copy, so the events are sessionized exactly
once and a lost executor never forces a recomputation from the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.text import parse_event_time_millis
from tiercast.functions.tiers import TIER_COLUMNS
from tiercast.functions.timecols import to_timestamp
from tiercast.operators.events import event_times
from tiercast.operators.reports import cohort_distribution
from tiercast.plans.exports import write_session_csv
from tiercast.plans.session_reports import SESSION_COLUMNS, labelled_sessions
from tiercast.runtime import new_run_folder, shared_dir
from tiercast.sources.csv_io import csv_lines, read_text_csv, write_single_csv
from tiercast.sources.feed import event_feed_rejects, load_event_feed
from tiercast.sources.tables import event_feed_lines, usage_events

SESSION_FOLDER = "sessionInformation"
DAILY_FOLDER = "dayByDayVisualisation"
WEEKLY_FOLDER = "weeklyVisualisation"
QUARANTINE_FOLDER = "quarantine"


def checkpointed_sessions(events: DataFrame) -> DataFrame:
    shared_dir(events.sparkSession)
    return labelled_sessions(events).checkpoint(eager=True)


def write_report_csv(report: DataFrame, key: str, path: str) -> None:
    cols = [key, *TIER_COLUMNS]
    fields = [F.col(key).cast("string"), *[F.col(c) for c in TIER_COLUMNS]]
    write_single_csv(csv_lines(report, fields).select("line", key), cols, path, [key])


def read_session_csv(spark: SparkSession, path: str) -> DataFrame:
    """The written session file as the typed session table (empty user as null)."""
    raw = read_text_csv(spark, path, list(SESSION_COLUMNS))
    return raw.select(
        F.when(raw["user"] == "", F.lit(None)).otherwise(raw["user"]).alias("user"),
        to_timestamp(parse_event_time_millis(raw["session_start_timestamp"])).alias("session_start_timestamp"),
        to_timestamp(parse_event_time_millis(raw["session_end_timestamp"])).alias("session_end_timestamp"),
        raw["session_active_time"].cast("int").alias("session_active_time"),
        raw["cohort_status"].alias("cohort_status"),
    )


def cohort_report_job(lines: DataFrame, output_path: str, legacy_format: bool = False) -> dict[str, str]:
    """Landing-feed lines to three headed text outputs plus a quarantine table.

    ``sessionInformation`` (one file), ``dayByDayVisualisation`` (one file in
    date order) and ``weeklyVisualisation`` (one file in ISO-week order, its
    key column named ``month``) are written under ``output_path``; lines
    whose time cannot be read go to ``quarantine`` with file and line number.
    Returns the folder of each output.
    """
    out = {name: f"{output_path.rstrip('/')}/{name}" for name in (SESSION_FOLDER, DAILY_FOLDER, WEEKLY_FOLDER, QUARANTINE_FOLDER)}
    event_feed_rejects(lines).write.mode("errorifexists").parquet(out[QUARANTINE_FOLDER])
    sessions = checkpointed_sessions(event_times(load_event_feed(lines)))
    write_session_csv(sessions, out[SESSION_FOLDER], legacy_format)
    write_report_csv(cohort_distribution(sessions, "day", ordered=False), "date", out[DAILY_FOLDER])
    write_report_csv(cohort_distribution(sessions, "week", ordered=False), "month", out[WEEKLY_FOLDER])
    return out


def cohort_report_job_from_csv(spark: SparkSession, input_path: str, output_path: str) -> dict[str, str]:
    """The same job over headed CSV event files; fields are found by header name.

    Each row's file becomes its ``source_file``; Spark's CSV reader does not
    report line numbers, so rows are numbered by position within the read.
    """
    raw = read_text_csv(spark, input_path)
    lines = raw.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.monotonically_increasing_id().alias("line_number"),
        *[raw[c] for c in ("event_timestamp", "event_type", "user")],
        (raw["device"] if "device" in raw.columns else F.lit(None).cast("string")).alias("device"),
    )
    return cohort_report_job(lines, output_path)


def usage_report_job(events: DataFrame, output_path: str) -> dict[str, str]:
    """The typed event log to three Parquet tables: sessions, daily and weekly reports.

    Reports are written as one ordered file each (one row per period).
    """
    out = {name: f"{output_path.rstrip('/')}/{name}" for name in (SESSION_FOLDER, DAILY_FOLDER, WEEKLY_FOLDER)}
    sessions = checkpointed_sessions(event_times(events))
    table = sessions.select(
        "user",
        to_timestamp(F.col("start")).alias("session_start_timestamp"),
        to_timestamp(F.col("end")).alias("session_end_timestamp"),
        F.col("hours").alias("session_active_time"),
        "cohort_status",
    )
    table.write.mode("errorifexists").parquet(out[SESSION_FOLDER])
    cohort_distribution(sessions, "day").coalesce(1).write.mode("errorifexists").parquet(out[DAILY_FOLDER])
    cohort_distribution(sessions, "week").coalesce(1).write.mode("errorifexists").parquet(out[WEEKLY_FOLDER])
    return out


def cohort_report_job_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = cohort_report_job(event_feed_lines(spark, folder), new_run_folder(spark, "cohort_report_job"))
    return read_session_csv(spark, out[SESSION_FOLDER])


def usage_report_job_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = usage_report_job(usage_events(spark, folder), new_run_folder(spark, "usage_report_job"))
    return spark.read.parquet(out[SESSION_FOLDER])

