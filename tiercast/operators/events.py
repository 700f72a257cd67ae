"""Reading the user and event time out of an event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.timecols import epoch_millis, to_timestamp, utc_day


def _time_millis(df: DataFrame, time_col: str):
    col = df[time_col]
    millis = epoch_millis(col, df.schema[time_col].dataType)
    return F.when(col.isNull(), F.raise_error(F.lit(f"null event time in column {time_col}"))).otherwise(millis)


def event_times(
    df: DataFrame, user_col: str = "user", time_col: str = "event_timestamp", extra: tuple[str, ...] = ()
) -> DataFrame:
    """Events as ``user STRING, t LONG (epoch ms), day INT (UTC day number)``, after any ``extra`` columns.

    Columns are bound by name through ``df[name]``, so a missing column is an
    analysis error rather than a silent fallback such as ``current_user()``.
    The user is cast to text unchanged; a null event time fails the run.
    Repeated rows are kept: every consumer of this frame is insensitive to them.
    """
    user = df[user_col].cast("string")
    t = _time_millis(df, time_col)
    return df.select(*[df[c] for c in extra], user.alias("user"), t.alias("t")).withColumn("day", utc_day(F.col("t")))


def project_events(df: DataFrame, user_col: str = "user", time_col: str = "event_timestamp") -> DataFrame:
    """``user STRING, event_timestamp TIMESTAMP`` with times cut to whole milliseconds.

    One row per input row.  The user text is kept as it is (no trimming, case
    folding or normalisation); a null time or a missing column fails the run.
    """
    user = df[user_col].cast("string")
    t = _time_millis(df, time_col)
    return df.select(user.alias("user"), to_timestamp(t).alias("event_timestamp"))


def shared_events_times(df: DataFrame, user_col: str = "user_id", time_col: str = "ts") -> DataFrame:
    """Event times of a table keyed by a numeric user id and a UTC wall-clock time.

    The id becomes its plain decimal text (null stays the null user).
    """
    renamed = df.select(df[user_col].cast("string").alias("user"), df[time_col].alias("event_timestamp"))
    return event_times(renamed)
