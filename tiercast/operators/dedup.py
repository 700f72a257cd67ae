"""One row per event out of a log with repeated rows and re-deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_deliveries(df: DataFrame, key: str = "event_id", order: str = "ingested_at") -> DataFrame:
    """The row of each ``key`` with the least ``order``, all columns unchanged.

    A grouped ``min_by`` rather than a ranking window: the aggregate is
    partially evaluated before the shuffle, so even a key delivered millions
    of times is reduced map-side instead of landing whole in one task.
    """
    others = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in others])
    picked = df.groupBy(key).agg(F.min_by(row, F.col(order)).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in others])
