"""Reference SQL (DuckDB dialect) for published-versus-final daily counts: a brute-force
recomputation of the daily report once per cut-off date."""

from __future__ import annotations

LATE_ARRIVAL_REPORT_REVISIONS_SQL = """
WITH RECURSIVE raw AS (
    SELECT "user" AS u, epoch_us(event_timestamp) // 1000 AS t, epoch_us(event_timestamp) // 86400000000 AS d,
           epoch_us(ingested_at) // 86400000000 AS i
    FROM usage_events
),
dates AS (SELECT DISTINCT d AS k FROM raw UNION SELECT 99999999 AS k),
ev AS (
    SELECT DISTINCT k.k, r.u, r.t, r.d FROM dates k JOIN raw r ON r.d <= k.k AND r.i <= k.k + 1
),
anchor(k, u, d, a) AS (
    SELECT k, u, d, min(t) FROM ev GROUP BY k, u, d
    UNION ALL
    SELECT x.k, x.u, x.d, min(e.t)
    FROM anchor x JOIN ev e ON e.k = x.k AND e.u IS NOT DISTINCT FROM x.u AND e.d = x.d AND e.t >= x.a + 18000000
    GROUP BY x.k, x.u, x.d
),
bounds AS (SELECT *, lead(a) OVER (PARTITION BY k, u, d ORDER BY a) AS nxt FROM anchor),
sess AS (
    SELECT b.k, b.u, b.d, b.a AS s, max(e.t) AS e
    FROM bounds b JOIN ev e ON e.k = b.k AND e.u IS NOT DISTINCT FROM b.u AND e.d = b.d AND e.t >= b.a
         AND (b.nxt IS NULL OR e.t < b.nxt)
    GROUP BY b.k, b.u, b.d, b.a
),
tot AS (
    SELECT k, u, d, s, e,
           count(*) OVER (PARTITION BY k, u ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n,
           sum((e - s) // 3600000) OVER (PARTITION BY k, u ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h
    FROM sess
),
lab AS (
    SELECT *, CASE WHEN n >= 100 THEN 'UPU' WHEN n >= 40 THEN 'PU' WHEN h >= 5 THEN 'EU' ELSE 'AU' END AS st FROM tot
),
pub AS (
    SELECT k AS d, st, count(*) AS c FROM (
        SELECT k, u, arg_max(st, e) AS st FROM lab WHERE d = k AND k < 99999999 GROUP BY k, u
    ) GROUP BY k, st
),
fin AS (
    SELECT d, st, count(*) AS c FROM (
        SELECT d, u, arg_max(st, e) AS st FROM lab WHERE k = 99999999 GROUP BY d, u
    ) GROUP BY d, st
)
SELECT DATE '1970-01-01' + CAST(coalesce(p.d, f.d) AS INTEGER) AS date, coalesce(p.st, f.st) AS cohort_status,
       CAST(coalesce(p.c, 0) AS INTEGER) AS published_users, CAST(coalesce(f.c, 0) AS INTEGER) AS final_users
FROM pub p FULL JOIN fin f ON p.d = f.d AND p.st = f.st"""

# The weekly form: one brute-force recomputation per ISO week, over the rows
# ingested by the end of the Monday after the week (its Sunday k plus one day).
LATE_ARRIVAL_REPORT_REVISIONS_WEEKLY_SQL = """
WITH RECURSIVE raw AS (
    SELECT "user" AS u, epoch_us(event_timestamp) // 1000 AS t, epoch_us(event_timestamp) // 86400000000 AS d,
           epoch_us(ingested_at) // 86400000000 AS i
    FROM usage_events
),
wk AS (SELECT *, d + 6 - (((d + 3) % 7) + 7) % 7 AS w FROM raw),
weeks AS (SELECT DISTINCT w AS k FROM wk UNION SELECT 99999999 AS k),
ev AS (
    SELECT DISTINCT k.k, r.u, r.t, r.d, r.w FROM weeks k JOIN wk r ON r.w <= k.k AND r.i <= k.k + 1
),
anchor(k, u, d, a) AS (
    SELECT k, u, d, min(t) FROM ev GROUP BY k, u, d
    UNION ALL
    SELECT x.k, x.u, x.d, min(e.t)
    FROM anchor x JOIN ev e ON e.k = x.k AND e.u IS NOT DISTINCT FROM x.u AND e.d = x.d AND e.t >= x.a + 18000000
    GROUP BY x.k, x.u, x.d
),
bounds AS (SELECT *, lead(a) OVER (PARTITION BY k, u, d ORDER BY a) AS nxt FROM anchor),
sess AS (
    SELECT b.k, b.u, b.d, any_value(e.w) AS w, b.a AS s, max(e.t) AS e
    FROM bounds b JOIN ev e ON e.k = b.k AND e.u IS NOT DISTINCT FROM b.u AND e.d = b.d AND e.t >= b.a
         AND (b.nxt IS NULL OR e.t < b.nxt)
    GROUP BY b.k, b.u, b.d, b.a
),
tot AS (
    SELECT k, u, w, s, e,
           count(*) OVER (PARTITION BY k, u ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n,
           sum((e - s) // 3600000) OVER (PARTITION BY k, u ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h
    FROM sess
),
lab AS (
    SELECT *, CASE WHEN n >= 100 THEN 'UPU' WHEN n >= 40 THEN 'PU' WHEN h >= 5 THEN 'EU' ELSE 'AU' END AS st FROM tot
),
pub AS (
    SELECT k AS w, st, count(*) AS c FROM (
        SELECT k, u, arg_max(st, e) AS st FROM lab WHERE w = k AND k < 99999999 GROUP BY k, u
    ) GROUP BY k, st
),
fin AS (
    SELECT w, st, count(*) AS c FROM (
        SELECT w, u, arg_max(st, e) AS st FROM lab WHERE k = 99999999 GROUP BY w, u
    ) GROUP BY w, st
),
joined AS (
    SELECT DATE '1970-01-01' + CAST(coalesce(p.w, f.w) AS INTEGER) AS sunday, coalesce(p.st, f.st) AS cohort_status,
           CAST(coalesce(p.c, 0) AS INTEGER) AS published_users, CAST(coalesce(f.c, 0) AS INTEGER) AS final_users
    FROM pub p FULL JOIN fin f ON p.w = f.w AND p.st = f.st
)
SELECT CAST(isoyear(sunday) AS INTEGER) AS iso_year, CAST(weekofyear(sunday) AS INTEGER) AS week, cohort_status,
       published_users, final_users
FROM joined"""
