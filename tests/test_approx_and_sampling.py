"""Sketch-based reports within their error budgets, key variants and the user sample,
each checked against an exact brute-force answer."""

import math
import unicodedata

import pytest

from tests.compare import duckdb_rows
from tiercast.functions.keys import normalize_key
from tiercast.plans import approx, engagement, event_reports
from tiercast.plans import session_reports_sql as sq


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_daily_distinct_users(spark, folder):
    got = {r.date: r.users for r in approx.approx_daily_distinct_users_from_tables(spark, folder).collect()}
    _, exact = duckdb_rows(folder, """
        SELECT DATE '1970-01-01' + CAST(epoch_us(event_timestamp) // 86400000000 AS INTEGER) AS d, count(DISTINCT "user")
        FROM usage_events WHERE "user" IS NOT NULL GROUP BY d""")
    assert set(got) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(got[d] - n) <= max(2, 0.05 * n)


def test_weekly_active_users(spark, folder):
    got = {(r.iso_year, r.week): r.users for r in approx.approx_weekly_active_users_from_tables(spark, folder).collect()}
    _, exact = duckdb_rows(folder, """
        WITH x AS (SELECT DATE '1970-01-01' + CAST(epoch_us(event_timestamp) // 86400000000 AS INTEGER) AS d, "user"
                   FROM usage_events WHERE "user" IS NOT NULL)
        SELECT isoyear(d), weekofyear(d), count(DISTINCT "user") FROM x GROUP BY ALL""")
    assert set(got) == {(y, w) for y, w, _ in exact}
    for y, w, n in exact:
        assert abs(got[(y, w)] - n) <= max(2, 0.05 * n)


def _rank_ok(sorted_values, value, level, tolerance):
    n = len(sorted_values)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - level * n) <= tolerance * n + 1 for p in positions)


def test_sessions_per_user_quantiles(spark, folder):
    rows = approx.approx_sessions_per_user_quantiles_from_tables(spark, folder).collect()
    _, counts = duckdb_rows(folder, sq.labelled_sessions_ctes(sq.USAGE_EVENT_TIMES) + "\nSELECT count(*) FROM lab GROUP BY u")
    c = sorted(n for (n,) in counts)
    assert [r.level for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert _rank_ok(c, r.sessions, r.level, 0.01)


def test_event_delay_quantiles(spark, folder):
    rows = approx.approx_event_delay_quantiles_from_tables(spark, folder).collect()
    _, delays = duckdb_rows(folder, """
        SELECT DISTINCT event_id, ingested_at, (epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1e6 FROM usage_events""")
    d = sorted(x for _, _, x in delays)
    assert [r.level for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert _rank_ok(d, r.delay_seconds, r.level, 0.001)


def test_top_users_by_events(spark, folder):
    rows = approx.approx_top_users_by_events_from_tables(spark, folder).collect()
    _, exact = duckdb_rows(folder, 'SELECT "user", count(DISTINCT event_id) FROM usage_events WHERE "user" IS NOT NULL GROUP BY 1')
    _, (total,) = duckdb_rows(folder, "SELECT count(DISTINCT event_id) FROM usage_events")
    counts = dict(exact)
    t = sorted(counts.values(), reverse=True)[19]
    n = total[0]
    assert len(rows) == 20 and len({r.user for r in rows}) == 20
    for r in rows:
        assert abs(r.estimated_events - counts[r.user]) <= 0.001 * n
        assert counts[r.user] >= t - 0.002 * n
    returned = {r.user for r in rows}
    assert all(u in returned for u, c in counts.items() if c > t + 0.002 * n)


def test_key_normalisation_rule():
    assert normalize_key("  U10000042 ") == "u10000042"
    assert normalize_key("ｕ10000042") == "u10000042"
    assert normalize_key("000000123") == "123" and normalize_key("0000") == "0"
    assert normalize_key("u007") == "u007"
    assert normalize_key("٠١٢") == unicodedata.normalize("NFKC", "٠١٢")


def test_user_key_variants_brute_force(spark, folder):
    got = {(r.user, r.normalized_key, r.events) for r in event_reports.user_key_variants_from_tables(spark, folder).collect()}
    _, rows = duckdb_rows(folder, 'SELECT "user", count(DISTINCT event_id) FROM usage_events WHERE "user" IS NOT NULL GROUP BY 1')
    keyed = {}
    for user, events in rows:
        keyed.setdefault(normalize_key(user), []).append((user, events))
    expected = {(u, k, e) for k, members in keyed.items() if len(members) >= 2 for u, e in members}
    assert got == expected and expected


def test_user_sample_is_repeatable_and_whole(spark, folder):
    a = engagement.session_sample_by_user_from_tables(spark, folder)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    rows_b = sorted(map(tuple, engagement.session_sample_by_user_from_tables(spark, folder).repartition(3).collect()), key=str)
    assert rows_a == rows_b
    _, users = duckdb_rows(folder, 'SELECT count(DISTINCT coalesce("user", chr(1))) FROM usage_events')
    u = users[0][0]
    k = len({r[0] for r in rows_a})
    assert abs(k - 0.01 * u) <= 3 * math.sqrt(0.0099 * u) + 1
    kept = {r[0] for r in rows_a}
    full = [tuple(r) for r in spark.createDataFrame(rows_a, a.schema).collect()]
    from tiercast.plans.session_reports import session_information_from_tables

    every = [tuple(r) for r in session_information_from_tables(spark, folder).collect() if r.user in kept]
    assert sorted(full, key=str) == sorted(every, key=str)
