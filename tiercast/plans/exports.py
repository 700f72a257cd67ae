"""The session table as headed comma-separated text: one file, or several written in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.text import format_millis
from tiercast.runtime import new_run_folder
from tiercast.sources.csv_io import csv_lines, read_lines, write_csv_parts, write_single_csv
from tiercast.plans.session_reports import SESSION_COLUMNS, labelled_sessions, usage_event_times


def session_lines(labelled: DataFrame, legacy_format: bool = False) -> DataFrame:
    """``line`` per session (plus ``user, start`` for ordering), fields in table order."""
    fields = [
        F.col("user"),
        format_millis(F.col("start"), legacy_format),
        format_millis(F.col("end"), legacy_format),
        F.col("hours"),
        F.col("cohort_status"),
    ]
    return csv_lines(labelled.select("user", "start", "end", "hours", "cohort_status"), fields).select("line", "user", "start")


def write_session_csv(labelled: DataFrame, path: str, legacy_format: bool = False) -> None:
    """One headed file; each user's lines in start order."""
    write_single_csv(session_lines(labelled, legacy_format), list(SESSION_COLUMNS), path, ["user", "start"])


def write_session_csv_parts(labelled: DataFrame, path: str) -> None:
    """Several headed files, one per task; a user's lines stay in start order within one file."""
    write_csv_parts(session_lines(labelled), list(SESSION_COLUMNS), path)


def _export(spark: SparkSession, folder: str, legacy_format: bool, job: str) -> DataFrame:
    path = f"{new_run_folder(spark, job)}/sessionInformation"
    write_session_csv(labelled_sessions(usage_event_times(spark, folder)), path, legacy_format)
    return read_lines(spark, path, list(SESSION_COLUMNS))


def session_csv_export_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _export(spark, folder, False, "session_csv_export")


def legacy_session_csv_export_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _export(spark, folder, True, "legacy_session_csv_export")
