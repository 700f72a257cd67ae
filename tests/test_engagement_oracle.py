"""Engagement analytics and session-table audits against DuckDB statements."""

import pytest

from tests.compare import assert_same
from tiercast.plans import audits as au
from tiercast.plans import audits_sql as aq
from tiercast.plans import engagement as en
from tiercast.plans import engagement_sql as q

CASES = [
    (en.short_gap_session_boundaries_from_tables, q.SHORT_GAP_SESSION_BOUNDARIES_SQL),
    (en.weekly_engagement_totals_from_tables, q.WEEKLY_ENGAGEMENT_TOTALS_SQL),
    (en.daily_first_time_users_from_tables, q.DAILY_FIRST_TIME_USERS_SQL),
    (en.top_users_by_active_hours_from_tables, q.TOP_USERS_BY_ACTIVE_HOURS_SQL),
    (en.user_engagement_summary_from_tables, q.USER_ENGAGEMENT_SUMMARY_SQL),
    (en.cohort_transitions_from_tables, q.COHORT_TRANSITIONS_SQL),
    (en.first_tier_reach_from_tables, q.FIRST_TIER_REACH_SQL),
    (en.tier_reach_latency_from_tables, q.TIER_REACH_LATENCY_SQL),
    (en.carried_forward_daily_population_from_tables, q.CARRIED_FORWARD_DAILY_POPULATION_SQL),
    (en.session_length_histogram_from_tables, q.SESSION_LENGTH_HISTOGRAM_SQL),
    (en.sessions_per_user_day_histogram_from_tables, q.SESSIONS_PER_USER_DAY_HISTOGRAM_SQL),
    (en.hourly_session_starts_from_tables, q.HOURLY_SESSION_STARTS_SQL),
    (en.trailing_vs_all_time_label_changes_from_tables, q.TRAILING_VS_ALL_TIME_LABEL_CHANGES_SQL),
    (au.cohort_status_validation_from_tables, aq.COHORT_STATUS_VALIDATION_SQL),
    (au.session_hours_audit_from_tables, aq.SESSION_HOURS_AUDIT_SQL),
    (au.session_status_audit_from_tables, aq.SESSION_STATUS_AUDIT_SQL),
]
EMPTY_OK = {"cohort_status_validation_from_tables"}


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    n = assert_same(fn(spark, sf001), sf001, sql)
    assert n > 0 or fn.__name__ in EMPTY_OK


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, fn, sql):
    n = assert_same(fn(spark, odd), odd, sql)
    assert n > 0 or fn.__name__ in EMPTY_OK
