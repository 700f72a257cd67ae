"""The event generator and reading event CSV files by header name."""

import datetime as dt

from tests.compare import normalized
from tests.rows import at
from tiercast.operators.events import event_times
from tiercast.plans.session_reports import session_information
from tiercast.sources.synth import generate_events


def test_generator_is_seeded_and_partition_independent(spark):
    a = generate_events(spark, n_events=5000, n_users=7, seed=3, partitions=2)
    b = generate_events(spark, n_events=5000, n_users=7, seed=3, partitions=9)
    assert normalized(a.collect()) == normalized(b.collect())
    rows = a.collect()
    assert {r.user for r in rows} == {f"u{i}" for i in range(1, 8)}
    lo, hi = at("2019-06-01 00:00"), at("2019-07-01 00:00")
    assert all(lo <= r.event_timestamp.replace(tzinfo=dt.timezone.utc) < hi for r in rows)
    c = generate_events(spark, n_events=5000, n_users=7, seed=4)
    assert normalized(c.collect()) != normalized(rows)


def test_generated_events_sessionize(spark):
    sessions = session_information(event_times(generate_events(spark))).collect()
    assert 0 < len(sessions) <= 999
    assert all(0 <= s.session_active_time <= 4 for s in sessions)


def test_event_csv_binds_fields_by_name(spark, tmp_path):
    from tiercast.plans.jobs import cohort_report_job_from_csv, read_session_csv

    # Made-up landing file: swapped columns, an extra column, and users 007 and 7.
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "part-0.csv").write_text(
        "device,user,event_timestamp,event_type,extra\n"
        "web,007,2019-03-01 10:00:00.5,search,x\n"
        "ios,7,2019-03-01 10:00:00,search,y\n"
        "ios,7,not a time,search,y\n"
    )
    out = cohort_report_job_from_csv(spark, str(folder), str(tmp_path / "out"))
    users = sorted(r.user for r in read_session_csv(spark, out["sessionInformation"]).collect())
    assert users == ["007", "7"]
    assert spark.read.parquet(out["quarantine"]).count() == 1
