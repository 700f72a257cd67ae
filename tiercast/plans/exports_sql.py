"""Reference SQL (DuckDB dialect) for the session exports and the batch jobs."""

from __future__ import annotations

from tiercast.plans.feed_reports_sql import _PARSED
from tiercast.plans.session_reports_sql import USAGE_EVENT_TIMES, labelled_sessions_ctes, session_information_sql

_FIELD = """CASE WHEN {v} IS NULL THEN '' WHEN regexp_matches({v}, '[,"\\r\\n]')
     THEN '"' || replace({v}, '"', '""') || '"' ELSE {v} END"""
_TIME = "strftime(epoch_ms({v}), '%Y-%m-%d %H:%M:%S.%g')"
_LEGACY_TIME = "regexp_replace(" + _TIME + ", '0{{1,2}}$', '')"


def _lines_sql(time_format: str) -> str:
    fields = [
        _FIELD.format(v="u"),
        time_format.format(v="s"),
        time_format.format(v="e"),
        "CAST(hrs AS VARCHAR)",
        _FIELD.format(v="status"),
    ]
    return labelled_sessions_ctes(USAGE_EVENT_TIMES) + "\nSELECT " + " || ',' || ".join(fields) + " AS line FROM lab"


SESSION_CSV_EXPORT_SQL = _lines_sql(_TIME)
LEGACY_SESSION_CSV_EXPORT_SQL = _lines_sql(_LEGACY_TIME)

FEED_EVENT_TIMES = "SELECT * FROM (" + _PARSED + "\nSELECT nullif(\"user\", '') AS u, t FROM v WHERE t IS NOT NULL)"

COHORT_REPORT_JOB_SQL = session_information_sql(FEED_EVENT_TIMES)
USAGE_REPORT_JOB_SQL = session_information_sql(USAGE_EVENT_TIMES)
