"""Physical plans: shuffles, pruned scans and no Python in the hot path."""

import contextlib
import io
import re

from tiercast.plans import approx, engagement, event_reports, session_reports


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Arguments: (hashpartitioning\([^)]*\)|rangepartitioning\([^)]*\)|SinglePartition)", plan)


def _scans(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE))


def _keys(exchange: str) -> list[str]:
    inner = exchange[exchange.index("(") + 1 : exchange.rindex(",")]
    return [re.sub(r"#\d+L?", "", k.strip()) for k in inner.split(",")]


def test_session_table_shuffles_distinct_times_then_sessions(spark, sf001):
    """Event times are reduced to distinct (user, day, t) map-side, then gathered per
    user-day (bounded by the milliseconds of a day, whatever the copies), then
    only sessions cross the per-user exchange."""
    plan = _plan(session_reports.session_information_from_tables(spark, sf001))
    assert [_keys(e) for e in _exchanges(plan)] == [["user", "day", "t"], ["user", "day"], ["user"]]
    assert re.search(r"Keys \[3\]: \[user#\d+, day#\d+, t#\d+L\]", plan)
    assert "EvalPython" not in plan
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<user:string,event_timestamp:timestamp>"]


def test_daily_report_adds_only_small_shuffles(spark, sf001):
    plan = _plan(session_reports.daily_cohort_distribution_from_tables(spark, sf001))
    keys = [_keys(e) for e in _exchanges(plan)]
    assert keys[:3] == [["user", "day", "t"], ["user", "day"], ["user"]]
    assert all(k in (["date"], ["date ASC NULLS FIRST"]) for k in keys[3:])


def test_event_sessions_need_no_window_over_raw_events(spark, sf001):
    for report in (event_reports.event_type_mix_by_cohort_from_tables, event_reports.event_session_assignment_from_tables):
        plan = _plan(report(spark, sf001))
        assert re.search(r"\) Window\nInput", plan)
        assert not re.search(r"\) Window\nInput \[\d+\]: \[[^\]]*event_(id|type)", plan)


def test_dedup_combines_before_the_shuffle(spark, sf001):
    plan = _plan(event_reports.dedup_event_deliveries_from_tables(spark, sf001))
    assert [_keys(e) for e in _exchanges(plan)] == [["event_id"]]
    assert re.search(r"(Object)?HashAggregate.*\n.*\n.*Functions \[1\]: \[partial_min_by", plan) or "partial_min_by" in plan


def test_range_report_pushes_only_its_last_date_to_the_scan(spark, sf001):
    plan = _plan(session_reports.daily_cohort_distribution_range_from_tables(spark, sf001))
    pushed = re.findall(r"PushedFilters: (.*)", plan)
    assert len(pushed) == 1 and "LessThan(event_timestamp,2026-02-01" in pushed[0] and "GreaterThan" not in pushed[0]


def test_heavy_hitters_and_population_stay_on_the_jvm(spark, sf001):
    for df in (approx.approx_top_users_by_events_from_tables(spark, sf001),
               engagement.carried_forward_daily_population_from_tables(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and _scans(plan) == 1
