"""Single-file exports and the batch jobs: layout, order and exact round trips."""

import csv
import glob
import io
import os

import pytest

from tests.compare import assert_same, duckdb_rows, normalized
from tiercast.plans import exports, jobs
from tiercast.plans import exports_sql as q
from tiercast.plans.session_reports import session_information_from_tables
from tiercast.sources.tables import event_feed_lines, usage_events

HEADER = "user,session_start_timestamp,session_end_timestamp,session_active_time,cohort_status"


@pytest.mark.parametrize(
    "fn,sql",
    [
        (exports.session_csv_export_from_tables, q.SESSION_CSV_EXPORT_SQL),
        (exports.legacy_session_csv_export_from_tables, q.LEGACY_SESSION_CSV_EXPORT_SQL),
        (jobs.cohort_report_job_from_tables, q.COHORT_REPORT_JOB_SQL),
        (jobs.usage_report_job_from_tables, q.USAGE_REPORT_JOB_SQL),
    ],
    ids=["session_csv_export", "legacy_session_csv_export", "cohort_report_job", "usage_report_job"],
)
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert assert_same(fn(spark, sf001), sf001, sql) > 0


def _only_file(folder):
    files = [f for f in glob.glob(os.path.join(folder, "*")) if not os.path.basename(f).startswith(("_", "."))]
    assert len(files) == 1, files
    with open(files[0], encoding="utf-8", newline="") as fh:
        return fh.read()


def test_session_file_reads_back_exactly(spark, sf001, tmp_path):
    from tiercast.plans.session_reports import labelled_sessions, usage_event_times

    path = str(tmp_path / "sessionInformation")
    exports.write_session_csv(labelled_sessions(usage_event_times(spark, sf001)), path)
    text = _only_file(path)
    assert text.split("\n", 1)[0] == HEADER
    rows = list(csv.reader(io.StringIO(text)))[1:]
    parsed = [(r[0] or None, r[1], r[2], int(r[3]), r[4]) for r in rows]
    expected = session_information_from_tables(spark, sf001).collect()
    as_text = [
        (r.user, r.session_start_timestamp.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3],
         r.session_end_timestamp.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3], r.session_active_time, r.cohort_status)
        for r in expected
    ]
    assert sorted(parsed, key=str) == sorted(as_text, key=str)
    starts = {}
    for u, s, *_ in parsed:
        assert s >= starts.get(u, ""), "a user's lines must come in start order"
        starts[u] = s


def test_odd_user_keys_are_quoted_only_when_needed(spark, tmp_path):
    from tests.rows import events
    from tiercast.operators.events import event_times
    from tiercast.plans.session_reports import labelled_sessions

    # Made-up user keys exercising every quoting rule.
    keys = ["plain", "a,b", 'say "hi"', "line\nbreak", "cr\rx", " lead", "trail ", "#hash", "ｕ1", None]
    df = events(spark, [(k, "2019-03-01 10:00:00.120") for k in keys])
    path = str(tmp_path / "s")
    exports.write_session_csv(labelled_sessions(event_times(df)), path)
    text = _only_file(path)
    rows = list(csv.reader(io.StringIO(text, newline="")))[1:]
    assert sorted((r[0] for r in rows), key=str) == sorted([k or "" for k in keys], key=str)
    assert "\n#hash," in text and "\n lead," in text and '\n"a,b",' in text and '"say ""hi"""' in text


def test_legacy_times_drop_trailing_zeros(spark, tmp_path):
    from tests.rows import events
    from tiercast.operators.events import event_times
    from tiercast.plans.session_reports import labelled_sessions

    df = events(spark, [("u", "2019-06-01 10:00:08"), ("u", "2019-06-01 11:00:33.020"), ("u", "2019-06-01 12:00:43.424")])
    path = str(tmp_path / "legacy")
    exports.write_session_csv(labelled_sessions(event_times(df)), path, legacy_format=True)
    line = _only_file(path).split("\n")[1]
    assert line.startswith("u,2019-06-01 10:00:08.0,2019-06-01 12:00:43.424,2,")


def test_cohort_report_job_writes_three_ordered_files(spark, sf001, tmp_path):
    out = jobs.cohort_report_job(event_feed_lines(spark, sf001), str(tmp_path / "run"))
    daily = _only_file(out["dayByDayVisualisation"]).strip().split("\n")
    weekly = _only_file(out["weeklyVisualisation"]).strip().split("\n")
    assert daily[0] == "date,active_user,engaged_user,power_user,ultra_power_user"
    assert weekly[0] == "month,active_user,engaged_user,power_user,ultra_power_user"
    dates = [line.split(",")[0] for line in daily[1:]]
    weeks = [int(line.split(",")[0]) for line in weekly[1:]]
    assert dates == sorted(dates) and weeks == sorted(weeks) and len(set(weeks)) == len(weeks)
    assert _only_file(out["sessionInformation"]).startswith(HEADER + "\n")
    assert spark.read.parquet(out["quarantine"]).count() > 0
    with pytest.raises(Exception):
        jobs.cohort_report_job(event_feed_lines(spark, sf001), str(tmp_path / "run"))


def test_cohort_report_job_reports_match_sessions(spark, sf001, tmp_path):
    out = jobs.cohort_report_job(event_feed_lines(spark, sf001), str(tmp_path / "run2"))
    sessions = jobs.read_session_csv(spark, out["sessionInformation"])
    from tiercast.operators.reports import cohort_distribution
    from tiercast.plans.session_reports import records_as_sessions

    expected = cohort_distribution(records_as_sessions(sessions), "day").collect()
    daily = _only_file(out["dayByDayVisualisation"]).strip().split("\n")[1:]
    assert [",".join(str(v) for v in r) for r in expected] == daily


def test_usage_report_job_outputs(spark, sf001, tmp_path):
    out = jobs.usage_report_job(usage_events(spark, sf001), str(tmp_path / "u"))
    daily = spark.read.parquet(out["dayByDayVisualisation"]).collect()
    assert [r.date for r in daily] == sorted(r.date for r in daily)
    cols, rows = duckdb_rows(sf001, q.USAGE_REPORT_JOB_SQL)
    assert normalized(spark.read.parquet(out["sessionInformation"]).collect()) == normalized(rows)
