"""Published runs of the report job.

Every run writes the session table and both tier reports into a folder of its
own.  A record in ``published/`` names that folder; it is written last, so
readers, who go through the records, only ever see whole runs.  Earlier runs
stay readable, and a run that stopped part-way is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.tiers import TIER_COLUMNS
from tiercast.operators.events import event_times
from tiercast.operators.reports import cohort_distribution
from tiercast.plans.exports import write_session_csv, write_session_csv_parts
from tiercast.plans.jobs import (
    DAILY_FOLDER,
    SESSION_FOLDER,
    WEEKLY_FOLDER,
    checkpointed_sessions,
    read_session_csv,
    write_report_csv,
)
from tiercast.runtime import new_run_folder
from tiercast.sources.csv_io import read_text_csv
from tiercast.sources.tables import usage_events

OUTPUTS = (SESSION_FOLDER, DAILY_FOLDER, WEEKLY_FOLDER)
RECORD_SCHEMA = "run_number int, folder string, published_at timestamp"


class ReportRuns:
    """The runs published under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def records(self) -> list:
        """``run_number, folder, published_at`` of every published run, oldest first."""
        # An empty table of the same layout makes the folder readable before the first run.
        self.spark.createDataFrame([], RECORD_SCHEMA).coalesce(1).write.mode("ignore").parquet(f"{self.root}/published/run=0")
        return self.spark.read.schema(RECORD_SCHEMA).parquet(f"{self.root}/published").select("run_number", "folder", "published_at").orderBy("run_number").collect()

    def current_number(self) -> int | None:
        """The newest published run, or None before the first."""
        records = self.records()
        return records[-1].run_number if records else None

    def publish(self, events: DataFrame, one_session_file: bool = False) -> int:
        """Run the job over typed events and make it the current run; returns its number.

        The session table becomes several headed text files, or one on
        request, and each report one headed file in period order.  If two
        runs end at once, the second to publish fails and changes nothing.
        """
        folder = f"runs/{uuid.uuid4().hex}"
        sessions = checkpointed_sessions(event_times(events))
        write_sessions = write_session_csv if one_session_file else write_session_csv_parts
        write_sessions(sessions, f"{self.root}/{folder}/{SESSION_FOLDER}")
        write_report_csv(cohort_distribution(sessions, "day", ordered=False), "date", f"{self.root}/{folder}/{DAILY_FOLDER}")
        write_report_csv(cohort_distribution(sessions, "week", ordered=False), "month", f"{self.root}/{folder}/{WEEKLY_FOLDER}")
        number = (self.current_number() or 0) + 1
        record = self.spark.createDataFrame([(number, folder, dt.datetime.now(dt.timezone.utc))], RECORD_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/published/run={number}")
        return number

    def read(self, output: str, run_number: int | None = None) -> DataFrame:
        """One of ``OUTPUTS`` as a typed table, by default of the current run."""
        folders = {r.run_number: r.folder for r in self.records()}
        number = max(folders, default=None) if run_number is None else run_number
        if number not in folders:
            raise LookupError("no run is published yet" if run_number is None else f"run {run_number} is not published")
        path = f"{self.root}/{folders[number]}/{output}"
        if output == SESSION_FOLDER:
            return read_session_csv(self.spark, path)
        key, kind = ("date", "date") if output == DAILY_FOLDER else ("month", "int")
        raw = read_text_csv(self.spark, path)
        return raw.select(raw[key].cast(kind).alias(key), *[raw[c].cast("int").alias(c) for c in TIER_COLUMNS])


def published_row_counts(runs: ReportRuns) -> DataFrame:
    """``run_number, output, row_count, is_current`` of every published run, counted from the written files."""
    numbers = [r.run_number for r in runs.records()]
    counts = [
        runs.read(output, number).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(number).alias("run_number"), F.lit(output).alias("output"), "row_count", F.lit(number == numbers[-1]).alias("is_current")
        )
        for number in numbers
        for output in OUTPUTS
    ]
    return reduce(DataFrame.unionByName, counts)


# The first run sees what had arrived by the end of 2025; the second sees everything.
FIRST_RUN_BEFORE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def published_report_runs_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    events = usage_events(spark, folder)
    runs = ReportRuns(spark, new_run_folder(spark, "report_runs"))
    runs.publish(events.where(events["ingested_at"] < F.lit(FIRST_RUN_BEFORE)))
    runs.publish(events)
    return published_row_counts(runs)
