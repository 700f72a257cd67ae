"""Reference SQL (DuckDB dialect) for active users, retention and tier flows.

Windows are counted here by joining every date with the days it covers, and
tier flows by comparing every user's state in each pair of weeks.
"""

from __future__ import annotations

from tiercast.plans.session_reports_sql import USAGE_EVENT_TIMES, labelled_sessions_ctes

_ACTIVE = f"""active AS (SELECT DISTINCT coalesce('u' || u, 'null') AS u, t // 86400000 AS d FROM ({USAGE_EVENT_TIMES}))"""
_DATE = "DATE '1970-01-01' + CAST({} AS INTEGER)"

ROLLING_ACTIVE_USERS_SQL = f"""
WITH {_ACTIVE},
dates AS (SELECT unnest(range((SELECT min(d) FROM active), (SELECT max(d) FROM active) + 1)) AS d)
SELECT {_DATE.format("x.d")} AS date,
       CAST(count(DISTINCT a.u) FILTER (WHERE a.d = x.d) AS INTEGER) AS daily_users,
       CAST(count(DISTINCT a.u) FILTER (WHERE a.d > x.d - 7) AS INTEGER) AS weekly_users,
       CAST(count(DISTINCT a.u) AS INTEGER) AS monthly_users
FROM dates x JOIN active a ON a.d BETWEEN x.d - 29 AND x.d GROUP BY x.d"""

WEEKLY_RETENTION_SQL = f"""
WITH {_ACTIVE},
weeks AS (SELECT DISTINCT u, CAST(date_trunc('week', {_DATE.format("d")}) AS DATE) AS w FROM active),
firsts AS (SELECT u, min(w) AS f FROM weeks GROUP BY u)
SELECT f AS first_week, CAST((w - f) // 7 AS INTEGER) AS weeks_later,
       CAST((SELECT count(*) FROM firsts c WHERE c.f = firsts.f) AS INTEGER) AS cohort_users,
       CAST(count(*) AS INTEGER) AS active_users
FROM weeks JOIN firsts USING (u) GROUP BY f, w"""

WEEKLY_TIER_FLOWS_SQL = labelled_sessions_ctes(USAGE_EVENT_TIMES) + f""",
tiers AS (
    SELECT coalesce('u' || u, 'null') AS u, CAST(date_trunc('week', {_DATE.format("d")}) AS DATE) AS w, arg_max(status, e) AS st FROM lab GROUP BY ALL
),
weeks AS (SELECT DISTINCT w FROM tiers UNION SELECT DISTINCT w + 7 FROM tiers WHERE w < (SELECT max(w) FROM tiers)),
users AS (SELECT u, min(w) AS f FROM tiers GROUP BY u),
moves AS (
    SELECT weeks.w, coalesce(p.st, CASE WHEN weeks.w = f THEN 'NEW' ELSE 'AWAY' END) AS a, coalesce(c.st, 'AWAY') AS b
    FROM weeks JOIN users ON weeks.w >= f
    LEFT JOIN tiers c ON c.u = users.u AND c.w = weeks.w
    LEFT JOIN tiers p ON p.u = users.u AND p.w = weeks.w - 7
)
SELECT CAST(isoyear(w) AS INTEGER) AS iso_year, CAST(weekofyear(w) AS INTEGER) AS week, a AS from_status, b AS to_status, CAST(count(*) AS INTEGER) AS users
FROM moves WHERE NOT (a = 'AWAY' AND b = 'AWAY') GROUP BY ALL"""
