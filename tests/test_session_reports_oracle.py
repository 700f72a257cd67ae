"""Session jobs and tier reports against independent DuckDB statements."""

import pytest

from tests.compare import assert_same
from tiercast.plans import session_reports as sr
from tiercast.plans import session_reports_sql as q

CASES = [
    (sr.session_information_from_tables, q.SESSION_INFORMATION_SQL),
    (sr.daily_cohort_distribution_from_tables, q.DAILY_COHORT_DISTRIBUTION_SQL),
    (sr.weekly_cohort_distribution_from_tables, q.WEEKLY_COHORT_DISTRIBUTION_SQL),
    (sr.weekly_cohort_distribution_by_year_from_tables, q.WEEKLY_COHORT_DISTRIBUTION_BY_YEAR_SQL),
    (sr.monthly_cohort_distribution_from_tables, q.MONTHLY_COHORT_DISTRIBUTION_SQL),
    (sr.daily_cohort_distribution_range_from_tables, q.DAILY_COHORT_DISTRIBUTION_RANGE_SQL),
    (sr.session_information_trailing_30d_from_tables, q.SESSION_INFORMATION_TRAILING_30D_SQL),
    (sr.daily_cohort_distribution_trailing_30d_from_tables, q.DAILY_COHORT_DISTRIBUTION_TRAILING_30D_SQL),
    (sr.weekly_cohort_distribution_trailing_30d_from_tables, q.WEEKLY_COHORT_DISTRIBUTION_TRAILING_30D_SQL),
    (sr.user_daily_status_from_tables, q.USER_DAILY_STATUS_SQL),
    (sr.latest_status_per_day_from_tables, q.LATEST_STATUS_PER_DAY_SQL),
    (sr.shared_events_session_information_from_tables, q.SHARED_EVENTS_SESSION_INFORMATION_SQL),
    (sr.shared_events_daily_cohort_distribution_from_tables, q.SHARED_EVENTS_DAILY_COHORT_DISTRIBUTION_SQL),
    (sr.shared_events_weekly_cohort_distribution_from_tables, q.SHARED_EVENTS_WEEKLY_COHORT_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert assert_same(fn(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("fn,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_reference_sql_on_odd_rows(spark, odd, fn, sql):
    assert assert_same(fn(spark, odd), odd, sql) > 0
