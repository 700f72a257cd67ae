"""Reference SQL (DuckDB dialect) for the landing-feed reports."""

from __future__ import annotations

# Per distinct line: the time text trimmed of blanks and tabs, and its epoch ms when valid.
_PARSED = r"""
WITH l AS (SELECT DISTINCT ON (source_file, line_number) * FROM event_feed_lines),
p AS (
    SELECT *, trim(event_timestamp, ' ' || chr(9)) AS s FROM l
),
v AS (
    SELECT *,
        CASE WHEN regexp_full_match(coalesce(s, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              AND try_strptime(substr(s, 1, 10), '%Y-%m-%d') IS NOT NULL
              AND CAST(substr(s, 12, 2) AS INTEGER) <= 23 AND CAST(substr(s, 15, 2) AS INTEGER) <= 59
              AND CAST(substr(s, 18, 2) AS INTEGER) <= 59
             THEN epoch_ms(CAST(substr(s, 1, 19) AS TIMESTAMP))
                  + CAST(rpad(substr(regexp_extract(s, '\.([0-9]{1,6})$', 1), 1, 3), 3, '0') AS INTEGER)
        END AS t
    FROM p
)"""

LOAD_EVENT_FEED_SQL = _PARSED + """
SELECT source_file, line_number, nullif("user", '') AS "user", epoch_ms(t) AS event_timestamp,
       nullif(event_type, '') AS event_type, nullif(device, '') AS device
FROM v WHERE t IS NOT NULL"""

EVENT_FEED_REJECTS_SQL = _PARSED + """
SELECT source_file, line_number, event_timestamp AS raw_event_timestamp, "user",
       CASE WHEN event_timestamp IS NULL OR s = '' THEN 'missing' ELSE 'malformed' END AS reason
FROM v WHERE t IS NULL"""

FEED_FILE_SUMMARY_SQL = _PARSED.replace(
    "SELECT DISTINCT ON (source_file, line_number) * FROM event_feed_lines",
    "SELECT source_file, line_number, count(*) AS copies, any_value(event_timestamp) AS event_timestamp "
    "FROM event_feed_lines GROUP BY source_file, line_number",
) + """
SELECT source_file, count(*) AS lines, max(copies) AS loads, count(t) AS valid_lines,
       count(*) - count(t) AS rejected_lines, epoch_ms(min(t)) AS first_event, epoch_ms(max(t)) AS last_event
FROM v GROUP BY source_file"""
