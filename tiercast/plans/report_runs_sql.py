"""Reference SQL (DuckDB dialect) for the published runs of the report job."""

from __future__ import annotations

from tiercast.plans.session_reports_sql import USAGE_EVENT_TIMES, labelled_sessions_ctes


def _counts(run_number: int, is_current: str, rows: str) -> str:
    return f"""SELECT * FROM ({labelled_sessions_ctes(USAGE_EVENT_TIMES + rows)},
days AS (SELECT DISTINCT d, weekofyear(DATE '1970-01-01' + CAST(d AS INTEGER)) AS w FROM lab)
SELECT {run_number} AS run_number, output, row_count, {is_current} AS is_current
FROM (SELECT 'sessionInformation' AS output, count(*) AS row_count FROM lab
      UNION ALL SELECT 'dayByDayVisualisation', count(DISTINCT d) FROM days
      UNION ALL SELECT 'weeklyVisualisation', count(DISTINCT w) FROM days))"""


PUBLISHED_REPORT_RUNS_SQL = (
    _counts(1, "false", " WHERE ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'") + "\nUNION ALL\n" + _counts(2, "true", "")
)
