"""Engagement tier of every session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.tiers import ENGAGED_HOURS, POWER_SESSIONS, ULTRA_SESSIONS, classify_tier
from tiercast.operators.usage import running_usage, trailing_session_count


def label_sessions(
    sessions: DataFrame,
    lookback_days: int | None = None,
    engaged_hours: int = ENGAGED_HOURS,
    power_sessions: int = POWER_SESSIONS,
    ultra_sessions: int = ULTRA_SESSIONS,
) -> DataFrame:
    """Adds running totals and ``cohort_status``.

    By default the session count behind PU and UPU is all-time.  With
    ``lookback_days`` it counts only the user's sessions starting in the last
    that many days up to this one (hours stay all-time), so a user can drop
    back to a lower tier.
    """
    labelled = running_usage(sessions)
    count = F.col("running_sessions")
    if lookback_days is not None:
        labelled = trailing_session_count(labelled, lookback_days)
        count = F.col("trailing_sessions")
    return labelled.withColumn(
        "cohort_status",
        classify_tier(count, F.col("running_hours"), engaged_hours, power_sessions, ultra_sessions),
    )
