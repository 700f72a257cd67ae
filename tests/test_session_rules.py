"""The session, tier and report rules on literal rows."""

import datetime as dt

import pytest

from tests.rows import at, day_events, events, naive, session_rows
from tiercast.operators.events import event_times, project_events
from tiercast.operators.reports import cohort_distribution
from tiercast.plans.session_reports import labelled_sessions, records_as_sessions, session_information


def sessions_of(spark, times, **kw):
    return session_rows(session_information(event_times(day_events(spark, times)), **kw))


def test_four_hours_is_one_session(spark):
    assert sessions_of(spark, ["10:00", "14:00"]) == [("10:00", "14:00", 4, "AU")]


def test_lone_event(spark):
    assert sessions_of(spark, ["10:00"]) == [("10:00", "10:00", 0, "AU")]


def test_exactly_five_hours_splits(spark):
    assert sessions_of(spark, ["10:00", "15:00"]) == [("10:00", "10:00", 0, "AU"), ("15:00", "15:00", 0, "AU")]


def test_just_under_five_hours_stays(spark):
    assert sessions_of(spark, ["10:00", "14:59:59.999"]) == [("10:00", "14:59:59.999", 4, "AU")]


def test_anchor_rule_not_gap_rule(spark):
    got = sessions_of(spark, ["00:00", "04:00", "08:00", "12:00"])
    assert got == [("00:00", "04:00", 4, "AU"), ("08:00", "12:00", 4, "EU")]


def test_anchor_moves_the_grid(spark):
    got = sessions_of(spark, ["00:00", "09:00", "11:00"])
    assert got == [("00:00", "00:00", 0, "AU"), ("09:00", "11:00", 2, "AU")]


def test_midnight_cuts(spark):
    df = events(spark, [("u1", "2019-03-01 23:50"), ("u1", "2019-03-02 00:10")])
    got = session_rows(session_information(event_times(df)))
    assert [(s, e, h) for s, e, h, _ in got] == [("23:50", "23:50", 0), ("00:10", "00:10", 0)]


def test_five_sessions_a_day_at_most(spark):
    got = sessions_of(spark, ["00:00", "05:00", "10:00", "15:00", "20:00"])
    assert len(got) == 5 and all(h == 0 for _, _, h, _ in got)


def test_sub_millisecond_digits_are_dropped_first(spark):
    got = sessions_of(spark, ["10:00:00.000900", "15:00:00.000100"])
    assert got == [("10:00", "10:00", 0, "AU"), ("15:00", "15:00", 0, "AU")]


def test_repeated_last_time_gives_one_session(spark):
    assert sessions_of(spark, ["10:00", "13:00", "13:00"]) == [("10:00", "13:00", 3, "AU")]


def test_hours_are_floored_then_summed(spark):
    got = sessions_of(spark, ["00:00", "02:59", "06:00", "08:59"])
    assert got == [("00:00", "02:59", 2, "AU"), ("06:00", "08:59", 2, "AU")]


def test_five_running_hours_is_engaged(spark):
    got = sessions_of(spark, ["00:00", "04:00", "06:00", "07:00"])
    assert got == [("00:00", "04:00", 4, "AU"), ("06:00", "07:00", 1, "EU")]


def _hundred_days(spark):
    start = dt.date(2019, 1, 1)
    rows = [("u1", f"{start + dt.timedelta(days=i)} 12:00") for i in range(100)]
    return event_times(events(spark, rows))


def test_tier_thresholds_all_time(spark):
    statuses = [r.cohort_status for r in session_information(_hundred_days(spark)).orderBy("session_start_timestamp").collect()]
    assert statuses == ["AU"] * 39 + ["PU"] * 60 + ["UPU"]


def test_tier_thresholds_trailing_30_days(spark):
    rows = session_information(_hundred_days(spark), lookback_days=30).collect()
    assert {r.cohort_status for r in rows} == {"AU"} and len(rows) == 100


def test_week_number_has_no_year(spark):
    df = event_times(events(spark, [("u1", "2019-01-02 12:00"), ("u1", "2019-12-30 12:00")]))
    rows = cohort_distribution(labelled_sessions(df), "week").collect()
    assert [tuple(r) for r in rows] == [(1, 1, 0, 0, 0)]
    by_year = cohort_distribution(labelled_sessions(df), "week_by_year").collect()
    assert [(r.iso_year, r.week) for r in by_year] == [(2019, 1), (2020, 1)]


def test_daily_report_takes_latest_ending_session(spark):
    df = event_times(day_events(spark, ["00:00", "04:00", "06:00", "07:00"]))
    rows = cohort_distribution(labelled_sessions(df), "day").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2019, 3, 1), 0, 1, 0, 0)]


def test_days_without_sessions_have_no_row(spark):
    df = event_times(events(spark, [("u1", "2019-03-01 12:00"), ("u1", "2019-03-03 12:00")]))
    rows = cohort_distribution(labelled_sessions(df), "day").collect()
    assert [r.date for r in rows] == [dt.date(2019, 3, 1), dt.date(2019, 3, 3)]


def test_null_time_fails(spark):
    df = events(spark, [("u1", "2019-03-01 12:00"), ("u1", None)])
    with pytest.raises(Exception, match="null event time"):
        session_information(event_times(df)).collect()
    with pytest.raises(Exception, match="null event time"):
        project_events(df).collect()


def test_unknown_status_fails_the_report(spark):
    rows = [("u1", at("2019-03-01 10:00"), at("2019-03-01 11:00"), 1, "XX")]
    df = spark.createDataFrame(
        rows, "user string, session_start_timestamp timestamp, session_end_timestamp timestamp, "
        "session_active_time int, cohort_status string"
    )
    with pytest.raises(Exception, match="cohort status"):
        cohort_distribution(records_as_sessions(df), "day").collect()


def test_missing_user_column_fails(spark):
    df = spark.createDataFrame([(at("2019-03-01 10:00"),)], "event_timestamp timestamp")
    with pytest.raises(Exception):
        event_times(df).collect()
    with pytest.raises(Exception):
        project_events(df).collect()


def test_null_user_is_one_user_and_keys_are_exact(spark):
    df = events(spark, [(None, "2019-03-01 10:00"), (None, "2019-03-01 11:00"), ("007", "2019-03-01 10:00"), ("7", "2019-03-01 10:00")])
    rows = session_information(event_times(df)).collect()
    assert sorted((r.user or "", r.session_active_time) for r in rows) == [("", 1), ("007", 0), ("7", 0)]


def test_empty_input_keeps_the_schema(spark):
    df = events(spark, [])
    out = session_information(event_times(df))
    assert out.columns == ["user", "session_start_timestamp", "session_end_timestamp", "session_active_time", "cohort_status"]
    assert out.count() == 0
    report = cohort_distribution(labelled_sessions(event_times(df)), "day")
    assert report.columns == ["date", "active_user", "engaged_user", "power_user", "ultra_power_user"] and report.count() == 0


def test_project_keeps_rows_and_cuts_to_milliseconds(spark):
    df = events(spark, [("u1 ", "2019-03-01 10:00:00.123999"), ("u1 ", "2019-03-01 10:00:00.123999")])
    rows = project_events(df.select("event_timestamp", "user")).collect()
    assert len(rows) == 2 and rows[0].user == "u1 " and naive(rows[0].event_timestamp).microsecond == 123000


def test_result_ignores_partitioning_and_repeats(spark):
    base = day_events(spark, ["00:00", "04:00", "06:00", "07:00", "12:30", "18:00"])
    a = session_rows(session_information(event_times(base)))
    b = session_rows(session_information(event_times(base.union(base).repartition(5))))
    assert a == b


def test_packed_latest_tier_matches_max_by_on_ties(spark):
    """The packed hash-aggregate pick equals max_by over (end, start, label), ties and extreme times included."""
    from pyspark.sql import functions as F

    from tiercast.operators.reports import latest_status, latest_tier

    first_ms = -62135596800000  # 0001-01-01T00:00:00Z
    last_ms = 253402300799999  # 9999-12-31T23:59:59.999Z
    rows = [
        ("a", 1, 10, 20, "AU"), ("a", 1, 5, 20, "UPU"), ("a", 1, 10, 20, "EU"),   # equal ends and starts
        ("a", 2, 0, 7, "PU"), ("a", 2, 0, 7, "PU"),                                 # repeated row
        (None, 1, first_ms, first_ms, "EU"), (None, 1, first_ms, last_ms, "AU"),  # null user, extreme times
        ("b", 3, last_ms, last_ms, "AU"), ("b", 3, last_ms - 1, last_ms, "PU"),
        ("c", 4, -5, -1, "UPU"), ("c", 4, -9, -2, "AU"),                          # before the epoch
    ]
    df = spark.createDataFrame(rows, "user string, day int, start long, end long, cohort_status string")
    packed = df.groupBy("user", "day").agg(latest_tier(F.col("cohort_status")).alias("s"))
    plain = df.groupBy("user", "day").agg(latest_status().alias("s"))
    assert sorted(packed.collect(), key=str) == sorted(plain.collect(), key=str)
    assert {(r["user"], r["s"]) for r in packed.collect()} == {("a", "EU"), ("a", "PU"), (None, "AU"), ("b", "AU"), ("c", "UPU")}


def test_tier_at_latest_matches_max_by(spark):
    """The packed long pick equals max_by where orders are distinct, before the epoch included."""
    from pyspark.sql import functions as F

    from tiercast.operators.reports import tier_at_latest

    rows = [("a", -7, "UPU"), ("a", -3, "AU"), ("b", 0, "PU"), ("b", None, "UPU"), (None, 5, "EU"), (None, 9, "AU"),
            ("c", 253402300799999, "PU"), ("c", -62135596800000, "UPU")]
    df = spark.createDataFrame(rows, "user string, t long, cohort_status string")
    packed = df.groupBy("user").agg(tier_at_latest(F.col("t"), F.col("cohort_status")).alias("s"))
    plain = df.groupBy("user").agg(F.max_by("cohort_status", "t").alias("s"))
    assert sorted(packed.collect(), key=str) == sorted(plain.collect(), key=str)
    assert {(r["user"], r["s"]) for r in packed.collect()} == {("a", "AU"), ("b", "PU"), (None, "AU"), ("c", "PU")}


def test_handed_over_sessions_of_any_year_are_reported(spark):
    rows = [("u", at("1900-01-01 10:00"), at("1900-01-01 11:00"), 1, "PU"), ("u", at("1900-01-01 12:00"), at("1900-01-01 12:30"), 0, "AU"),
            ("u", at("9999-12-31 10:00"), at("9999-12-31 11:00"), 1, "UPU")]
    schema = "user string, session_start_timestamp timestamp, session_end_timestamp timestamp, session_active_time int, cohort_status string"
    report = cohort_distribution(records_as_sessions(spark.createDataFrame(rows, schema)), "day")
    assert [tuple(r)[1:] for r in report.orderBy("date").collect()] == [(1, 0, 0, 0), (0, 0, 0, 1)]
