"""The incrementally maintained session table and daily report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from tests.rows import at
from tiercast.operators.events import event_times
from tiercast.operators.reports import cohort_distribution
from tiercast.plans.incremental import IncrementalSessions, ingest_day, merge_by_ingest_date
from tiercast.plans.session_reports import labelled_sessions, session_information
from tiercast.sources.tables import usage_events

SCHEMA = "event_id bigint, user string, event_timestamp timestamp, ingested_at timestamp"

# Made-up arrivals: on-time events, a repeated row, a re-delivery, a null user,
# and late events that move an earlier day's anchors and later tiers.
ROWS = [
    (1, "u1", "2025-01-01 00:00", "2025-01-01 00:01"),
    (2, "u1", "2025-01-01 04:00", "2025-01-01 04:01"),
    (3, "u1", "2025-01-01 08:00", "2025-01-01 08:01"),
    (3, "u1", "2025-01-01 08:00", "2025-01-01 08:01"),
    (4, "u1", "2025-01-02 10:00", "2025-01-02 10:00"),
    (5, None, "2025-01-02 11:00", "2025-01-02 11:00"),
    (6, "u2", "2025-01-02 23:59", "2025-01-03 00:05"),
    (4, "u1", "2025-01-02 10:00", "2025-01-03 09:00"),
    (7, "u1", "2024-12-31 23:00", "2025-01-04 12:00"),
    (8, "u1", "2025-01-01 02:00", "2025-01-04 12:00"),
    (9, "u1", "2025-01-02 14:00", "2025-01-05 01:00"),
    (10, "u2", "2025-01-02 20:00", "2025-01-05 01:00"),
]


def _events(spark, rows=ROWS):
    data = [(i, u, at(t), at(g)) for i, u, t, g in rows]
    return spark.createDataFrame(data, SCHEMA)


def _expected_sessions(df):
    return normalized(session_information(event_times(df)).collect())


def _expected_report(df):
    return normalized(cohort_distribution(labelled_sessions(event_times(df)), "day").collect())


def test_each_batch_equals_a_full_recomputation(spark, tmp_path):
    events = _events(spark)
    table = IncrementalSessions(spark, str(tmp_path / "t"))
    keyed = events.withColumn("_d", ingest_day(events))
    dates = sorted({r._d for r in keyed.select("_d").distinct().collect()})
    for d in dates:
        assert table.merge(d.isoformat(), keyed.where(keyed["_d"] == d).drop("_d"))
        upto = events.where(ingest_day(events) <= d)
        assert normalized(table.session_table().collect()) == _expected_sessions(upto)
        assert normalized(table.report().collect()) == _expected_report(upto)
    assert [c.batch_id for c in table.commits()] == [d.isoformat() for d in dates]


def test_merging_a_committed_batch_again_changes_nothing(spark, tmp_path):
    events = _events(spark)
    root = str(tmp_path / "t")
    table = merge_by_ingest_date(spark, events, root)
    before = normalized(table.session_table().collect())
    first = table.commits()[0].batch_id
    assert table.merge(first, events.limit(3)) is False
    assert normalized(table.session_table().collect()) == before == _expected_sessions(events)


def test_resume_after_a_stop(spark, tmp_path):
    events = _events(spark)
    root = str(tmp_path / "t")
    early = events.where(ingest_day(events) <= dt.date(2025, 1, 3))
    merge_by_ingest_date(spark, early, root)
    resumed = merge_by_ingest_date(spark, events, root)
    ids = [c.batch_id for c in resumed.commits()]
    assert ids == sorted(set(ids)) and len(ids) == 5
    assert normalized(resumed.session_table().collect()) == _expected_sessions(events)
    assert normalized(IncrementalSessions(spark, root).report().collect()) == _expected_report(events)


def _dates(events):
    return sorted({r.d for r in events.select(ingest_day(events).alias("d")).collect()})


@pytest.mark.parametrize("dates_per_merge", [None, 2])
def test_the_state_after_every_date_is_kept(spark, tmp_path, dates_per_merge):
    events = _events(spark)
    table = merge_by_ingest_date(spark, events, str(tmp_path / "g"), dates_per_merge=dates_per_merge)
    assert len(table.commits()) == 5
    for d in _dates(events):
        upto = events.where(ingest_day(events) <= d)
        assert normalized(table.session_table(d.isoformat()).collect()) == _expected_sessions(upto)
        assert normalized(table.report(d.isoformat()).collect()) == _expected_report(upto)


def test_changes_build_the_table_after_every_date(spark, sf0001, tmp_path):
    events = usage_events(spark, sf0001).where("user < 'u10000100' OR user IS NULL OR user = 'u1000'")
    table = merge_by_ingest_date(spark, events, str(tmp_path / "c"), report=False, dates_per_merge=200)
    feed = {}
    for r in table.changes().collect():
        feed.setdefault(r.batch_id, []).append(r)
    rows, seen = {}, set()
    for i, d in enumerate(_dates(events)):
        for r in feed.get(d.isoformat(), []):
            key = (r.user, r.session_start_timestamp)
            assert (key in rows) == (r.change != "insert")
            assert rows.get(key) != tuple(r)[4:]
            rows[key] = tuple(r)[4:]
            seen.add(r.change)
            if r.change == "delete":
                assert rows.pop(key) == (None, None, None)
        if i % 100 == 99:
            expected = _expected_sessions(events.where(ingest_day(events) <= d))
            assert normalized([(*k, *v) for k, v in rows.items()]) == expected
    assert normalized([(*k, *v) for k, v in rows.items()]) == _expected_sessions(events)
    assert seen == {"insert", "update", "delete"}


def test_compaction_changes_no_row_and_bounds_the_folders(spark, tmp_path, monkeypatch):
    events = _events(spark)
    root = str(tmp_path / "t")
    early = events.where(ingest_day(events) <= dt.date(2025, 1, 4))
    table = merge_by_ingest_date(spark, early, root, dates_per_merge=1)
    assert len(table.attempts()) == 4

    def stopped(*_):
        raise RuntimeError("stopped before the new storage was recorded")

    with monkeypatch.context() as patched:
        patched.setattr(table, "_write_records", stopped)
        with pytest.raises(RuntimeError):
            table.compact()
    assert len(IncrementalSessions(spark, root).attempts()) == 4

    for _ in range(2):
        table.compact()
        assert len(table.attempts()) == 1
        for reader in (table, IncrementalSessions(spark, root)):
            assert normalized(reader.session_table().collect()) == _expected_sessions(early)
            assert normalized(reader.report().collect()) == _expected_report(early)
    merged = merge_by_ingest_date(spark, events, root)
    assert len(merged.attempts()) == 2 and len(merged.commits()) == 5
    assert normalized(merged.session_table().collect()) == _expected_sessions(events)
    assert normalized(merged.report().collect()) == _expected_report(events)


def test_a_small_batch_writes_few_rows(spark, sf0001, tmp_path):
    table = IncrementalSessions(spark, str(tmp_path / "t"))
    events = usage_events(spark, sf0001)
    table.merge("all", events, report=False)
    before = table.versions().count()
    table.merge("one", events.limit(1).withColumn("event_timestamp", F.lit(at("2025-06-01 12:00"))), report=False)
    assert before > 100 and table.versions().count() == before + 1


def test_reports_may_be_skipped_and_caught_up(spark, tmp_path):
    events = _events(spark)
    table = IncrementalSessions(spark, str(tmp_path / "t"))
    for i, d in enumerate(_dates(events)):
        table.merge(d.isoformat(), events.where(ingest_day(events) == d), report=i % 2 == 1)
        assert normalized(table.report().collect()) == _expected_report(events.where(ingest_day(events) <= d))


def test_a_report_needs_no_days_before_the_first_that_a_batch_touched(spark, tmp_path):
    table = IncrementalSessions(spark, str(tmp_path / "t"))
    # Made-up arrivals: u1 comes back, then a late event changes an earlier day.
    batches = [
        [(1, "u1", "2025-01-01 00:00", "2025-01-01 00:00"), (2, "u1", "2025-01-01 06:00", "2025-01-01 06:00"), (3, None, "2025-01-01 07:00", "2025-01-01 07:00")],
        [(4, "u1", "2025-01-05 00:00", "2025-01-05 00:00"), (5, "u1", "2025-01-05 04:30", "2025-01-05 04:30")],
        [(6, "u1", "2025-01-03 00:00", "2025-01-06 00:00"), (7, None, "2025-01-06 00:00", "2025-01-06 00:00")],
    ]
    needed = [{(None, 1), ("u1", 1)}, {("u1", 5)}, {(None, 6), ("u1", 3), ("u1", 5)}]
    for k, rows in enumerate(batches):
        table.merge(f"b{k}", _events(spark, rows))
        used = table._versions_from_first_change(table.attempts(), k).select("user", F.day(F.date_from_unix_date("day"))).collect()
        assert {tuple(r) for r in used} == needed[k]
        assert normalized(table.report().collect()) == _expected_report(_events(spark, sum(batches[: k + 1], [])))
