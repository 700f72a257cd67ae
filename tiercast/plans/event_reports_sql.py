"""Reference SQL (DuckDB dialect) for the event-level reports."""

from __future__ import annotations

from tiercast.plans.session_reports_sql import USAGE_EVENT_TIMES, labelled_sessions_ctes

PROJECT_EVENTS_SQL = """
SELECT "user", make_timestamp(epoch_us(event_timestamp) // 1000 * 1000) AS event_timestamp FROM usage_events"""

USER_DAY_TIMELINE_SQL = f"""
WITH ev AS (SELECT u, t, t // 86400000 AS d FROM ({USAGE_EVENT_TIMES}))
SELECT u AS "user", DATE '1970-01-01' + CAST(d AS INTEGER) AS date, epoch_ms(min(t)) AS first_event,
       epoch_ms(max(t)) AS last_event, count(DISTINCT t) AS distinct_times
FROM ev GROUP BY u, d"""

_SESSION_COLS = """u AS "user", epoch_ms(s) AS session_start_timestamp, epoch_ms(e) AS session_end_timestamp,
       hrs AS session_active_time"""

SESSIONIZE_SQL = labelled_sessions_ctes(USAGE_EVENT_TIMES) + f"""
SELECT {_SESSION_COLS} FROM lab"""

RUNNING_USAGE_SQL = labelled_sessions_ctes(USAGE_EVENT_TIMES) + f"""
SELECT {_SESSION_COLS}, CAST(n AS INTEGER) AS running_sessions, CAST(h AS INTEGER) AS running_hours FROM lab"""

TRAILING_SESSION_COUNT_SQL = labelled_sessions_ctes(USAGE_EVENT_TIMES) + f"""
SELECT {_SESSION_COLS}, CAST(k AS INTEGER) AS trailing_sessions FROM lab"""

_NAIVE = "{c} AT TIME ZONE 'UTC' AS {c}"

DEDUP_EVENT_DELIVERIES_SQL = f"""
SELECT event_id, "user", {_NAIVE.format(c="event_timestamp")}, event_type, device, app_version, page_path,
       search_text, {_NAIVE.format(c="ingested_at")}
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM usage_events)
WHERE rn = 1"""

DUPLICATE_USER_MILLISECOND_EVENTS_SQL = """
WITH ev AS (SELECT "user" AS u, event_id, epoch_us(event_timestamp) // 1000 AS t FROM usage_events),
per_ms AS (SELECT u, t, count(DISTINCT event_id) AS n FROM ev GROUP BY u, t),
day_last AS (SELECT u, t // 86400000 AS d, max(t) AS last_t FROM ev GROUP BY u, t // 86400000)
SELECT p.u AS "user", epoch_ms(p.t) AS event_ms, p.n AS events, p.t = l.last_t AS last_of_day
FROM per_ms p JOIN day_last l ON p.u IS NOT DISTINCT FROM l.u AND p.t // 86400000 = l.d
WHERE p.n >= 2"""

EVENT_QUALITY_DAILY_SQL = """
WITH r AS (
    SELECT DATE '1970-01-01' + CAST(epoch_us(event_timestamp) // 86400000000 AS INTEGER) AS date, *
    FROM usage_events
),
redelivered AS (
    SELECT date, count(*) AS n FROM (
        SELECT date, event_id FROM r GROUP BY date, event_id HAVING count(DISTINCT ingested_at) > 1
    ) GROUP BY date
),
whole AS (SELECT date, count(*) AS n FROM (SELECT DISTINCT * FROM r) GROUP BY date)
SELECT r.date, count(*) AS row_count, count(DISTINCT event_id) AS events,
       count(*) - any_value(whole.n) AS repeated_rows,
       coalesce(any_value(redelivered.n), 0) AS redelivered_events,
       count(*) FILTER (WHERE "user" IS NULL) AS null_user_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_timestamp) >= 86400000000) AS late_rows
FROM r JOIN whole ON r.date = whole.date LEFT JOIN redelivered ON r.date = redelivered.date
GROUP BY r.date"""

_FIRST = """
first AS (
    SELECT event_id, "user" AS fu, epoch_us(event_timestamp) // 1000 AS ft, event_type
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM usage_events)
    WHERE rn = 1
),
placed AS (
    SELECT f.event_id, f.fu, f.ft, f.event_type, b.a
    FROM first f JOIN bounds b ON f.fu IS NOT DISTINCT FROM b.u AND f.ft // 86400000 = b.d
         AND f.ft >= b.a AND (b.nxt IS NULL OR f.ft < b.nxt)
)"""

EVENT_SESSION_ASSIGNMENT_SQL = labelled_sessions_ctes(USAGE_EVENT_TIMES) + "," + _FIRST + """
SELECT event_id, fu AS "user", epoch_ms(ft) AS event_ms, epoch_ms(a) AS session_start_timestamp FROM placed"""

EVENT_TYPE_MIX_BY_COHORT_SQL = labelled_sessions_ctes(USAGE_EVENT_TIMES) + "," + _FIRST + """
SELECT l.status AS cohort_status, p.event_type, count(*) AS events
FROM placed p JOIN lab l ON p.fu IS NOT DISTINCT FROM l.u AND p.a = l.s
GROUP BY l.status, p.event_type"""
