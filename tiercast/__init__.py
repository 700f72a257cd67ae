"""tiercast: session and engagement-tier analytics on Spark DataFrames.

Events (user, time) are split into sessions per user and UTC day, each
session anchored on its first event; sessions carry the user's running
totals and an engagement tier (AU, EU, PU, UPU); reports count the users
of each tier per day, ISO week or month.  Every transformation is a plain
DataFrame function built from Spark's own expressions.
"""

from tiercast.functions.tiers import TIERS, classify_tier, checked_tier
from tiercast.operators.events import event_times, project_events
from tiercast.operators.sessionize import sessionize, session_table
from tiercast.operators.usage import running_usage, trailing_session_count
from tiercast.operators.labels import label_sessions
from tiercast.operators.reports import (
    cohort_counts,
    cohort_distribution,
    latest_status_per_period,
)

__all__ = [
    "TIERS",
    "classify_tier",
    "checked_tier",
    "event_times",
    "project_events",
    "sessionize",
    "session_table",
    "running_usage",
    "trailing_session_count",
    "label_sessions",
    "latest_status_per_period",
    "cohort_counts",
    "cohort_distribution",
]
