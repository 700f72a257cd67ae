"""Published runs: whole or absent, the newest current, earlier ones unchanged."""

import glob

import pytest

from tests.compare import assert_same, normalized
from tests.rows import events
from tiercast.operators.events import event_times
from tiercast.operators.reports import cohort_distribution
from tiercast.plans import report_runs
from tiercast.plans.report_runs import OUTPUTS, ReportRuns, published_report_runs_from_tables, published_row_counts
from tiercast.plans.report_runs_sql import PUBLISHED_REPORT_RUNS_SQL
from tiercast.plans.session_reports import labelled_sessions, session_information


def _outputs(runs, number=None):
    return [normalized(runs.read(output, number).collect()) for output in OUTPUTS]


def _expected(rows):
    times = event_times(rows)
    sessions = labelled_sessions(times)
    return [normalized(x.collect()) for x in (session_information(times), cohort_distribution(sessions, "day"), cohort_distribution(sessions, "week"))]


def test_matches_reference_sql(spark, sf001):
    assert assert_same(published_report_runs_from_tables(spark, sf001), sf001, PUBLISHED_REPORT_RUNS_SQL) == 6


def test_readers_follow_the_newest_whole_run(spark, tmp_path, monkeypatch):
    first = events(spark, [("a,b", "2025-01-01 08:00"), ('say "x"', "2025-01-01 09:30"), (None, "2025-01-02 10:00"), ("two\nlines", "2025-01-06 10:00")])
    second = first.unionByName(events(spark, [("a,b", "2025-01-08 20:00")]))
    runs = ReportRuns(spark, str(tmp_path / "runs"))
    assert runs.current_number() is None
    with pytest.raises(LookupError):
        runs.read(OUTPUTS[0])

    assert runs.publish(first.repartition(3)) == 1
    assert _outputs(runs) == _expected(first)

    def stopped(*_):
        raise RuntimeError("stopped before the reports")

    with monkeypatch.context() as patched:
        patched.setattr(report_runs, "write_report_csv", stopped)
        with pytest.raises(RuntimeError):
            runs.publish(second)
    assert runs.current_number() == 1 and _outputs(runs) == _expected(first)

    assert runs.publish(second, one_session_file=True) == 2
    assert _outputs(ReportRuns(spark, runs.root)) == _expected(second)
    assert _outputs(runs, 1) == _expected(first)
    assert [r.is_current for r in published_row_counts(runs).orderBy("run_number").collect()] == [False] * 3 + [True] * 3


def test_every_part_has_a_header(spark, sf0001, tmp_path):
    from tiercast.plans.exports import write_session_csv_parts
    from tiercast.plans.jobs import read_session_csv
    from tiercast.plans.session_reports import usage_event_times

    times = usage_event_times(spark, sf0001)
    path = str(tmp_path / "sessions")
    write_session_csv_parts(labelled_sessions(times).repartition(4, "user"), path)
    files = glob.glob(f"{path}/part-*")
    assert len(files) == 4
    assert {open(f, encoding="utf-8").readline() for f in files} == {"user,session_start_timestamp,session_end_timestamp,session_active_time,cohort_status\n"}
    assert normalized(read_session_csv(spark, path).collect()) == normalized(session_information(times).collect())


def test_no_events(spark, tmp_path):
    runs = ReportRuns(spark, str(tmp_path / "runs"))
    runs.publish(events(spark, []))
    assert [r.row_count for r in published_row_counts(runs).collect()] == [0, 0, 0]
