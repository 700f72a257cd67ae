"""Reference SQL (DuckDB dialect) for the engagement analytics."""

from __future__ import annotations

from tiercast.plans.session_reports_sql import USAGE_EVENT_TIMES, labelled_sessions_ctes

_LAB = labelled_sessions_ctes(USAGE_EVENT_TIMES)
_DATE = "DATE '1970-01-01' + CAST({d} AS INTEGER)"

SHORT_GAP_SESSION_BOUNDARIES_SQL = _LAB + """,
g AS (SELECT *, lag(e) OVER (PARTITION BY u ORDER BY s) AS pe, lag(d) OVER (PARTITION BY u ORDER BY s) AS pd FROM lab)
SELECT u AS "user", epoch_ms(s) AS session_start_timestamp, epoch_ms(pe) AS previous_end,
       s - pe AS gap_ms, d = pd AS same_day
FROM g WHERE pe IS NOT NULL AND s - pe < 18000000"""

WEEKLY_ENGAGEMENT_TOTALS_SQL = _LAB + f""",
sw AS (
    SELECT CAST(isoyear({_DATE.format(d="d")}) AS INTEGER) AS iso_year, CAST(weekofyear({_DATE.format(d="d")}) AS INTEGER) AS week,
           count(*) AS sessions, count(DISTINCT coalesce(u, chr(1) || 'null')) AS users, CAST(sum(hrs) AS BIGINT) AS active_hours
    FROM lab GROUP BY ALL
),
ew AS (
    SELECT CAST(isoyear({_DATE.format(d="epoch_us(event_timestamp) // 86400000000")}) AS INTEGER) AS iso_year,
           CAST(weekofyear({_DATE.format(d="epoch_us(event_timestamp) // 86400000000")}) AS INTEGER) AS week,
           count(DISTINCT event_id) AS events
    FROM usage_events GROUP BY ALL
)
SELECT sw.iso_year, sw.week, sw.sessions, sw.users, sw.active_hours, coalesce(ew.events, 0) AS events
FROM sw LEFT JOIN ew ON sw.iso_year = ew.iso_year AND sw.week = ew.week"""

DAILY_FIRST_TIME_USERS_SQL = _LAB + f""",
f AS (SELECT u, min(s) AS s FROM lab GROUP BY u)
SELECT {_DATE.format(d="s // 86400000")} AS date, CAST(count(*) AS INTEGER) AS new_users FROM f GROUP BY ALL"""

TOP_USERS_BY_ACTIVE_HOURS_SQL = _LAB + """,
pu AS (SELECT u, CAST(sum(hrs) AS INTEGER) AS active_hours, CAST(count(*) AS INTEGER) AS sessions FROM lab GROUP BY u),
r AS (SELECT *, row_number() OVER (ORDER BY active_hours DESC, sessions DESC, u ASC NULLS LAST) AS rk FROM pu)
SELECT CAST(rk AS INTEGER) AS user_rank, u AS "user", active_hours, sessions FROM r WHERE rk <= 100"""

USER_ENGAGEMENT_SUMMARY_SQL = _LAB + """
SELECT u AS "user", CAST(count(*) AS INTEGER) AS sessions, CAST(sum(hrs) AS INTEGER) AS active_hours,
       CAST(count(DISTINCT d) AS INTEGER) AS active_days, epoch_ms(min(s)) AS first_session_start,
       epoch_ms(max(s)) AS last_session_start, arg_max(status, s) AS current_status
FROM lab GROUP BY u"""

COHORT_TRANSITIONS_SQL = _LAB + """,
g AS (SELECT *, lag(status) OVER (PARTITION BY u ORDER BY s) AS ps FROM lab)
SELECT u AS "user", epoch_ms(s) AS session_start_timestamp, CAST(n AS INTEGER) AS session_number,
       ps AS from_status, status AS to_status
FROM g WHERE ps IS NOT NULL AND ps <> status"""

FIRST_TIER_REACH_SQL = _LAB + """
SELECT u AS "user", status AS cohort_status, epoch_ms(min(s)) AS first_reached, CAST(min(n) AS INTEGER) AS session_number
FROM lab GROUP BY u, status"""

TIER_REACH_LATENCY_SQL = _LAB + """,
fr AS (SELECT u, status, min(s) AS fs FROM lab GROUP BY u, status),
uf AS (SELECT u, min(s) AS f0 FROM lab GROUP BY u),
lat AS (SELECT fr.status, (fr.fs - uf.f0) / 86400000.0 AS days FROM fr JOIN uf ON fr.u IS NOT DISTINCT FROM uf.u)
SELECT status AS cohort_status, count(*) AS users, min(days) AS min_days, avg(days) AS mean_days, max(days) AS max_days
FROM lat GROUP BY status"""

CARRIED_FORWARD_DAILY_POPULATION_SQL = _LAB + f""",
days AS (SELECT range AS d FROM range((SELECT min(d) FROM lab), (SELECT max(d) FROM lab) + 1)),
latest AS (
    SELECT days.d, x.u, arg_max(x.status, x.s) AS st
    FROM days JOIN lab x ON x.d <= days.d GROUP BY days.d, x.u
)
SELECT {_DATE.format(d="d")} AS date,
       CAST(count(*) FILTER (WHERE st = 'AU') AS INTEGER) AS active_user,
       CAST(count(*) FILTER (WHERE st = 'EU') AS INTEGER) AS engaged_user,
       CAST(count(*) FILTER (WHERE st = 'PU') AS INTEGER) AS power_user,
       CAST(count(*) FILTER (WHERE st = 'UPU') AS INTEGER) AS ultra_power_user
FROM latest GROUP BY d"""

SESSION_LENGTH_HISTOGRAM_SQL = _LAB + f"""
SELECT {_DATE.format(d="d")} AS date, hrs AS session_active_time, count(*) AS sessions FROM lab GROUP BY ALL"""

SESSIONS_PER_USER_DAY_HISTOGRAM_SQL = _LAB + """
SELECT CAST(c AS INTEGER) AS sessions_per_day, count(*) AS user_days FROM (SELECT u, d, count(*) AS c FROM lab GROUP BY u, d)
GROUP BY c"""

HOURLY_SESSION_STARTS_SQL = _LAB + """
SELECT CAST((s % 86400000) // 3600000 AS INTEGER) AS hour, status AS cohort_status, count(*) AS sessions FROM lab GROUP BY ALL"""

TRAILING_VS_ALL_TIME_LABEL_CHANGES_SQL = _LAB + """
SELECT u AS "user", epoch_ms(s) AS session_start_timestamp, status AS all_time_status, status30 AS trailing_status
FROM lab WHERE status <> status30"""
