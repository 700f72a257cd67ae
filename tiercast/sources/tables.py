"""Parquet tables of a data folder, read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``.  Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def usage_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "usage_events")


def session_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "session_records")


def event_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_feed_lines")


def shared_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "events")
