"""The text landing feed: lines of headed comma-separated files, typed by name.

Lines arrive as rows ``source_file, line_number`` plus one text column per
field of the file's header.  Fields are bound by column name, never by
position, and no type is inferred from the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.text import empty_as_null, parse_event_time_millis, time_text_problem
from tiercast.functions.timecols import to_timestamp

LINE_KEY = ("source_file", "line_number")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_number): a file loaded twice repeats identical lines."""
    return lines.dropDuplicates(list(LINE_KEY))


def with_event_millis(lines: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    return lines.withColumn("_t", parse_event_time_millis(lines[time_col]))


def load_event_feed(lines: DataFrame, user_col: str = "user", time_col: str = "event_timestamp") -> DataFrame:
    """Typed events of the lines whose event time is valid."""
    parsed = with_event_millis(distinct_lines(lines), time_col)
    return parsed.where(F.col("_t").isNotNull()).select(
        "source_file",
        "line_number",
        empty_as_null(parsed[user_col]).alias("user"),
        to_timestamp(F.col("_t")).alias("event_timestamp"),
        empty_as_null(parsed["event_type"]).alias("event_type"),
        empty_as_null(parsed["device"]).alias("device"),
    )


def event_feed_rejects(lines: DataFrame, user_col: str = "user", time_col: str = "event_timestamp") -> DataFrame:
    """The lines whose event time cannot be read, with the raw text and a reason."""
    parsed = with_event_millis(distinct_lines(lines), time_col)
    return parsed.where(F.col("_t").isNull()).select(
        "source_file",
        "line_number",
        parsed[time_col].alias("raw_event_timestamp"),
        parsed[user_col].alias("user"),
        time_text_problem(parsed[time_col]).alias("reason"),
    )


def feed_file_summary(lines: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """Per landing file: lines, repeated loads, valid and rejected lines, event-time span."""
    per_line = lines.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.first(time_col).alias("text")
    )
    per_line = per_line.withColumn("_t", parse_event_time_millis(F.col("text")))
    return per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.max("copies").cast("long").alias("loads"),
        F.count("_t").cast("long").alias("valid_lines"),
        F.count_if(F.col("_t").isNull()).cast("long").alias("rejected_lines"),
        to_timestamp(F.min("_t")).alias("first_event"),
        to_timestamp(F.max("_t")).alias("last_event"),
    )
