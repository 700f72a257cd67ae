"""Published-versus-final daily counts against a brute-force recomputation per cut-off."""

import pytest

from tests.compare import assert_same
from tiercast.plans import revisions
from tiercast.plans import revisions_sql as q


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same(revisions.late_arrival_report_revisions_from_tables(spark, folder), folder,
                       q.LATE_ARRIVAL_REPORT_REVISIONS_SQL) > 0


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_weekly_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same(revisions.late_arrival_report_revisions_weekly_from_tables(spark, folder), folder,
                       q.LATE_ARRIVAL_REPORT_REVISIONS_WEEKLY_SQL) > 0


def test_weekly_publishes_after_the_next_monday(spark):
    from tests.rows import at

    # Made-up arrivals in ISO week 2025-W02 (Mon 2025-01-06 .. Sun 2025-01-12).
    rows = [
        (1, "u1", at("2025-01-06 10:00"), at("2025-01-06 10:00")),
        (2, "u1", at("2025-01-12 20:00"), at("2025-01-13 23:59")),  # arrives Monday after: in the first report
        (3, "u2", at("2025-01-07 10:00"), at("2025-01-14 00:00")),  # arrives Tuesday after: only in the final report
        (4, "u2", at("2025-01-07 10:00"), at("2025-01-15 00:00")),  # a later re-delivery of the same time
    ]
    df = spark.createDataFrame(rows, "event_id bigint, user string, event_timestamp timestamp, ingested_at timestamp")
    got = {(r.iso_year, r.week, r.cohort_status): (r.published_users, r.final_users)
           for r in revisions.late_arrival_report_revisions_weekly(df).collect()}
    assert got == {(2025, 2, "AU"): (1, 2)}


def test_late_event_changes_published_counts(spark):
    from tests.rows import at

    # Made-up arrivals: u1's second event of 2025-01-01 arrives three days late.
    rows = [
        (1, "u1", at("2025-01-01 00:00"), at("2025-01-01 00:01")),
        (2, "u1", at("2025-01-01 06:00"), at("2025-01-04 00:00")),
        (3, "u2", at("2025-01-02 10:00"), at("2025-01-02 10:00")),
    ]
    df = spark.createDataFrame(rows, "event_id bigint, user string, event_timestamp timestamp, ingested_at timestamp")
    got = {(str(r.date), r.cohort_status): (r.published_users, r.final_users)
           for r in revisions.late_arrival_report_revisions(df).collect()}
    assert got == {("2025-01-01", "AU"): (1, 1), ("2025-01-02", "AU"): (1, 1)}
