"""Per user-day event timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.timecols import day_to_date, to_timestamp


def user_day_timeline(events: DataFrame) -> DataFrame:
    """``user, date, first_event, last_event, distinct_times`` from ``user, t, day``.

    A plain aggregate: the min and max are combined map-side, and the
    distinct count is planned by Spark as a two-level aggregate keyed by the
    time itself, so no user-day is gathered in one place.
    """
    agg = events.groupBy("user", "day").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count_distinct("t").alias("distinct_times")
    )
    return agg.select(
        "user",
        day_to_date(F.col("day")).alias("date"),
        to_timestamp(F.col("first")).alias("first_event"),
        to_timestamp(F.col("last")).alias("last_event"),
        F.col("distinct_times").cast("long"),
    )
