"""Active users, retention and tier flows: reference SQL and small hand-built cases."""

import datetime as dt

import pytest

from tests.compare import assert_same
from tests.rows import events
from tiercast.operators.events import event_times
from tiercast.plans import activity as a
from tiercast.plans import activity_sql as q
from tiercast.plans.session_reports import labelled_sessions

CASES = [
    (a.rolling_active_users_from_tables, q.ROLLING_ACTIVE_USERS_SQL),
    (a.weekly_retention_from_tables, q.WEEKLY_RETENTION_SQL),
    (a.weekly_tier_flows_from_tables, q.WEEKLY_TIER_FLOWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert assert_same(query(spark, path), path, sql) > 0


def test_windows_over_gaps(spark):
    days = ["2025-01-01", "2025-01-08", "2025-01-08", "2025-01-16", "2025-03-01"]
    rows = events(spark, [(None, f"{d} 10:00") for d in days] + [("u", "2025-01-02 09:00")])
    got = {r.date: (r.daily_users, r.weekly_users, r.monthly_users) for r in a.rolling_active_users(event_times(rows)).collect()}
    assert len(got) == 60
    for date, counts in got.items():
        active = lambda user_days, n: int(any(0 <= (date - dt.date.fromisoformat(d)).days < n for d in user_days))
        assert counts == tuple(active(days, n) + active(["2025-01-02"], n) for n in (1, 7, 30)), date


def test_flows_across_a_year_change(spark):
    rows = events(spark, [("x", "2025-12-24 10:00"), ("x", "2025-12-30 10:00"), ("x", "2026-01-13 10:00"), ("y", "2026-01-20 10:00")])
    got = {tuple(r) for r in a.weekly_tier_flows(labelled_sessions(event_times(rows))).collect()}
    assert got == {
        (2025, 52, "NEW", "AU", 1), (2026, 1, "AU", "AU", 1), (2026, 2, "AU", "AWAY", 1),
        (2026, 3, "AWAY", "AU", 1), (2026, 4, "AU", "AWAY", 1), (2026, 4, "NEW", "AU", 1),
    }


@pytest.mark.parametrize("report", [a.rolling_active_users, a.weekly_retention, lambda t: a.weekly_tier_flows(labelled_sessions(t))])
def test_no_events(spark, report):
    assert report(event_times(events(spark, []))).count() == 0
