"""Reports over the landing feed's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiercast.sources.feed import event_feed_rejects, feed_file_summary, load_event_feed
from tiercast.sources.tables import event_feed_lines


def load_event_feed_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return load_event_feed(event_feed_lines(spark, folder))


def event_feed_rejects_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return event_feed_rejects(event_feed_lines(spark, folder))


def feed_file_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return feed_file_summary(event_feed_lines(spark, folder))
