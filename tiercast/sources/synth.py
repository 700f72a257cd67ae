"""A seeded, distributed generator of event tables for load tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.timecols import to_timestamp

DEFAULT_START = dt.date(2019, 6, 1)
DEFAULT_END = dt.date(2019, 7, 1)


def _epoch_ms(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def generate_events(
    spark: SparkSession,
    n_events: int = 999,
    n_users: int = 5,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """``user, event_timestamp`` rows: users uniform over ``u1..u<n_users>``, times uniform
    over ``[start, end)`` at millisecond precision.

    Every value is a hash of the seed and the row id, so the table is the same
    for any partitioning and can be as large as the cluster can write.
    """
    lo, hi = _epoch_ms(start), _epoch_ms(end)
    if hi <= lo or n_users < 1 or n_events < 0:
        raise ValueError("need start < end, at least one user and a non-negative row count")
    ids = spark.range(0, n_events, 1, partitions) if partitions else spark.range(0, n_events)
    user = F.concat(F.lit("u"), (F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("user")), F.lit(n_users)) + 1).cast("string"))
    t = F.lit(lo) + F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("time")), F.lit(hi - lo))
    return ids.select(user.alias("user"), to_timestamp(t).alias("event_timestamp"))
