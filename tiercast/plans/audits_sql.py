"""Reference SQL (DuckDB dialect) for the session-table audits."""

from __future__ import annotations

_COLS = """"user", session_start_timestamp AT TIME ZONE 'UTC' AS session_start_timestamp,
       session_end_timestamp AT TIME ZONE 'UTC' AS session_end_timestamp, session_active_time, cohort_status"""

COHORT_STATUS_VALIDATION_SQL = f"""
SELECT {_COLS} FROM session_records
WHERE cohort_status IS NULL OR cohort_status NOT IN ('AU', 'EU', 'PU', 'UPU')"""

SESSION_HOURS_AUDIT_SQL = f"""
SELECT {_COLS}, expected_hours FROM (
    SELECT DISTINCT *, CAST((epoch_us(session_end_timestamp) - epoch_us(session_start_timestamp)) // 3600000000 AS INTEGER)
           AS expected_hours
    FROM session_records
) WHERE session_active_time IS DISTINCT FROM expected_hours"""

SESSION_STATUS_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM session_records),
r AS (
    SELECT *,
        count(*) OVER w AS n, sum(session_active_time) OVER w AS h
    FROM d
    WINDOW w AS (PARTITION BY "user" ORDER BY session_start_timestamp, session_end_timestamp, cohort_status,
                 session_active_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
t AS (
    SELECT *, CASE WHEN n >= 100 THEN 'UPU' WHEN n >= 40 THEN 'PU' WHEN h >= 5 THEN 'EU' ELSE 'AU' END AS recomputed_status
    FROM r
)
SELECT {_COLS}, recomputed_status FROM t WHERE cohort_status IS DISTINCT FROM recomputed_status"""
