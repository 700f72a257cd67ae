"""Reference SQL (DuckDB dialect) for the session jobs and tier reports.

Each statement reads the tables as views under their own names and states
the result independently of the Spark plan: anchors come from a recursive
query (the least time at least five hours after the previous anchor), not
from a window chain.  Tests compare the Spark results with these.
"""

from __future__ import annotations

# Event-time sources: (u, t) with t in epoch milliseconds.
USAGE_EVENT_TIMES = 'SELECT "user" AS u, epoch_us(event_timestamp) // 1000 AS t FROM usage_events'
SHARED_EVENT_TIMES = "SELECT CAST(user_id AS VARCHAR) AS u, epoch_us(ts) // 1000 AS t FROM events"

_TIER = """CASE WHEN {n} >= 100 THEN 'UPU' WHEN {n} >= 40 THEN 'PU'
            WHEN {h} >= 5 THEN 'EU' ELSE 'AU' END"""


def labelled_sessions_ctes(event_times: str) -> str:
    """CTEs ending in ``lab(u, d, s, e, hrs, n, h, k, status, status30)``."""
    return f"""
WITH RECURSIVE ev AS (
    SELECT DISTINCT u, t, t // 86400000 AS d FROM ({event_times})
),
anchor(u, d, a) AS (
    SELECT u, d, min(t) FROM ev GROUP BY u, d
    UNION ALL
    SELECT x.u, x.d, min(e.t)
    FROM anchor x JOIN ev e ON e.u IS NOT DISTINCT FROM x.u AND e.d = x.d AND e.t >= x.a + 18000000
    GROUP BY x.u, x.d
),
bounds AS (
    SELECT u, d, a, lead(a) OVER (PARTITION BY u, d ORDER BY a) AS nxt FROM anchor
),
sess AS (
    SELECT b.u, b.d, b.a AS s, max(e.t) AS e
    FROM bounds b JOIN ev e ON e.u IS NOT DISTINCT FROM b.u AND e.d = b.d
         AND e.t >= b.a AND (b.nxt IS NULL OR e.t < b.nxt)
    GROUP BY b.u, b.d, b.a
),
tot AS (
    SELECT u, d, s, e, CAST((e - s) // 3600000 AS INTEGER) AS hrs,
           count(*) OVER (PARTITION BY u ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n,
           sum((e - s) // 3600000) OVER (PARTITION BY u ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h,
           count(*) OVER (PARTITION BY u ORDER BY s RANGE BETWEEN 2591999999 PRECEDING AND CURRENT ROW) AS k
    FROM sess
),
lab AS (
    SELECT *, {_TIER.format(n="n", h="h")} AS status, {_TIER.format(n="k", h="h")} AS status30 FROM tot
)"""


def session_information_sql(event_times: str, status: str = "status") -> str:
    return labelled_sessions_ctes(event_times) + f"""
SELECT u AS "user", epoch_ms(s) AS session_start_timestamp, epoch_ms(e) AS session_end_timestamp,
       hrs AS session_active_time, {status} AS cohort_status
FROM lab"""


_COUNTS = """CAST(count(*) FILTER (WHERE st = 'AU') AS INTEGER) AS active_user,
       CAST(count(*) FILTER (WHERE st = 'EU') AS INTEGER) AS engaged_user,
       CAST(count(*) FILTER (WHERE st = 'PU') AS INTEGER) AS power_user,
       CAST(count(*) FILTER (WHERE st = 'UPU') AS INTEGER) AS ultra_power_user"""

_PERIODS = {
    "day": ("DATE '1970-01-01' + CAST(d AS INTEGER) AS date", "date"),
    "week": ("CAST(weekofyear(DATE '1970-01-01' + CAST(d AS INTEGER)) AS INTEGER) AS month", "month"),
    "week_by_year": (
        "CAST(isoyear(DATE '1970-01-01' + CAST(d AS INTEGER)) AS INTEGER) AS iso_year, "
        "CAST(weekofyear(DATE '1970-01-01' + CAST(d AS INTEGER)) AS INTEGER) AS week",
        "iso_year, week",
    ),
    "month": (
        "CAST(year(DATE '1970-01-01' + CAST(d AS INTEGER)) AS INTEGER) AS year, "
        "CAST(month(DATE '1970-01-01' + CAST(d AS INTEGER)) AS INTEGER) AS month",
        "year, month",
    ),
}


def cohort_distribution_sql(event_times: str, period: str = "day", status: str = "status", where: str = "") -> str:
    cols, keys = _PERIODS[period]
    return labelled_sessions_ctes(event_times) + f""",
keyed AS (SELECT {cols}, u, s, e, {status} AS st FROM lab),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY {keys}, u ORDER BY e DESC, s DESC, st DESC) AS rn FROM keyed
)
SELECT {keys}, {_COUNTS}
FROM ranked WHERE rn = 1 {where}
GROUP BY {keys} ORDER BY {keys}"""


SESSION_INFORMATION_SQL = session_information_sql(USAGE_EVENT_TIMES)
SESSION_INFORMATION_TRAILING_30D_SQL = session_information_sql(USAGE_EVENT_TIMES, status="status30")
DAILY_COHORT_DISTRIBUTION_SQL = cohort_distribution_sql(USAGE_EVENT_TIMES, "day")
WEEKLY_COHORT_DISTRIBUTION_SQL = cohort_distribution_sql(USAGE_EVENT_TIMES, "week")
WEEKLY_COHORT_DISTRIBUTION_BY_YEAR_SQL = cohort_distribution_sql(USAGE_EVENT_TIMES, "week_by_year")
MONTHLY_COHORT_DISTRIBUTION_SQL = cohort_distribution_sql(USAGE_EVENT_TIMES, "month")
DAILY_COHORT_DISTRIBUTION_TRAILING_30D_SQL = cohort_distribution_sql(USAGE_EVENT_TIMES, "day", status="status30")
WEEKLY_COHORT_DISTRIBUTION_TRAILING_30D_SQL = cohort_distribution_sql(USAGE_EVENT_TIMES, "week", status="status30")
DAILY_COHORT_DISTRIBUTION_RANGE_SQL = cohort_distribution_sql(
    USAGE_EVENT_TIMES, "day", where="AND date BETWEEN DATE '2025-12-01' AND DATE '2026-01-31'"
)
SHARED_EVENTS_SESSION_INFORMATION_SQL = session_information_sql(SHARED_EVENT_TIMES)
SHARED_EVENTS_DAILY_COHORT_DISTRIBUTION_SQL = cohort_distribution_sql(SHARED_EVENT_TIMES, "day")
SHARED_EVENTS_WEEKLY_COHORT_DISTRIBUTION_SQL = cohort_distribution_sql(SHARED_EVENT_TIMES, "week")

USER_DAILY_STATUS_SQL = labelled_sessions_ctes(USAGE_EVENT_TIMES) + """
SELECT u AS "user", DATE '1970-01-01' + CAST(d AS INTEGER) AS date,
       arg_max(status, e) AS cohort_status, CAST(count(*) AS INTEGER) AS sessions
FROM lab GROUP BY u, d"""

# Handed-over sessions keep their own labels.
_RECORDS = """
WITH rec AS (
    SELECT "user" AS u, epoch_us(session_start_timestamp) AS s, epoch_us(session_end_timestamp) AS e,
           cohort_status AS st, epoch_us(session_start_timestamp) // 86400000000 AS d
    FROM session_records
)"""


def records_distribution_sql(period: str) -> str:
    cols, keys = _PERIODS[period]
    return _RECORDS + f""",
keyed AS (SELECT {cols}, u, s, e, st FROM rec),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY {keys}, u ORDER BY e DESC, s DESC, st DESC) AS rn FROM keyed
)
SELECT {keys}, {_COUNTS}
FROM ranked WHERE rn = 1 GROUP BY {keys} ORDER BY {keys}"""


DAILY_COHORT_DISTRIBUTION_FROM_SESSIONS_SQL = records_distribution_sql("day")
WEEKLY_COHORT_DISTRIBUTION_FROM_SESSIONS_SQL = records_distribution_sql("week")
LATEST_STATUS_PER_DAY_SQL = _RECORDS + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY u, d ORDER BY e DESC, s DESC, st DESC) AS rn FROM rec)
SELECT u AS "user", DATE '1970-01-01' + CAST(d AS INTEGER) AS date, st AS cohort_status FROM ranked WHERE rn = 1"""
