"""Event-level reports against independent DuckDB statements."""

import pytest

from tests.compare import assert_same
from tiercast.plans import event_reports as er
from tiercast.plans import event_reports_sql as q

CASES = [
    (er.project_events_from_tables, q.PROJECT_EVENTS_SQL),
    (er.user_day_timeline_from_tables, q.USER_DAY_TIMELINE_SQL),
    (er.sessionize_from_tables, q.SESSIONIZE_SQL),
    (er.running_usage_from_tables, q.RUNNING_USAGE_SQL),
    (er.trailing_session_count_from_tables, q.TRAILING_SESSION_COUNT_SQL),
    (er.dedup_event_deliveries_from_tables, q.DEDUP_EVENT_DELIVERIES_SQL),
    (er.duplicate_user_millisecond_events_from_tables, q.DUPLICATE_USER_MILLISECOND_EVENTS_SQL),
    (er.event_quality_daily_from_tables, q.EVENT_QUALITY_DAILY_SQL),
    (er.event_session_assignment_from_tables, q.EVENT_SESSION_ASSIGNMENT_SQL),
    (er.event_type_mix_by_cohort_from_tables, q.EVENT_TYPE_MIX_BY_COHORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert assert_same(fn(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, fn, sql):
    assert assert_same(fn(spark, odd), odd, sql) > 0
