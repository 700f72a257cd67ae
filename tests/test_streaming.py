"""Streaming jobs on small landing folders, including restarts from the checkpoint."""

import time

import pytest

from tests.compare import normalized
from tests.rows import at
from tiercast.operators.events import event_times
from tiercast.operators.reports import cohort_distribution
from tiercast.plans.event_reports import dedup_event_deliveries
from tiercast.plans.session_reports import labelled_sessions, session_information
from tiercast.sources.feed import load_event_feed
from tiercast.streaming.dedup import start_dedup_stream
from tiercast.streaming.feed import landing_file_lines, start_feed_stream
from tiercast.streaming.sessions import start_session_stream
from tiercast.streaming.watermarked import start_watermarked_stream

SCHEMA = "event_id bigint, user string, event_timestamp timestamp, ingested_at timestamp"

# Made-up arrivals in three landing batches: repeats, a re-delivery two batches
# later, a null user and a late event that moves an earlier anchor.
BATCHES = [
    [(1, "u1", "2025-01-01 00:00", "2025-01-01 00:01"), (2, "u1", "2025-01-01 04:00", "2025-01-01 04:01"),
     (2, "u1", "2025-01-01 04:00", "2025-01-01 04:01"), (3, None, "2025-01-01 09:00", "2025-01-01 09:00")],
    [(4, "u1", "2025-01-02 10:00", "2025-01-02 10:00"), (5, "u2", "2025-01-02 12:00", "2025-01-02 12:00"),
     (6, "u1", "2025-01-01 05:30", "2025-01-02 13:00")],
    [(2, "u1", "2025-01-01 04:00", "2025-01-03 08:00"), (7, "u1", "2025-01-01 02:00", "2025-01-03 09:00"),
     (8, "u2", "2025-01-03 01:00", "2025-01-03 09:30")],
]


def _batch(spark, rows):
    return spark.createDataFrame([(i, u, at(t), at(g)) for i, u, t, g in rows], SCHEMA)


def _land(spark, folder, k):
    _batch(spark, BATCHES[k]).coalesce(1).write.parquet(f"{folder}/batch={k}")
    time.sleep(1.1)


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA + ", batch int").option("maxFilesPerTrigger", 1).parquet(folder).drop("batch")


def _all(spark, upto):
    rows = [r for b in BATCHES[:upto] for r in b]
    return _batch(spark, rows)


def test_session_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    landing, state, ckpt = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    _land(spark, landing, 0)
    _land(spark, landing, 1)
    query, table = start_session_stream(_stream(spark, landing), state, ckpt, report=True)
    query.awaitTermination()
    assert normalized(table.session_table().collect()) == normalized(session_information(event_times(_all(spark, 2))).collect())
    _land(spark, landing, 2)
    query, table = start_session_stream(_stream(spark, landing), state, ckpt, report=True)
    query.awaitTermination()
    everything = _all(spark, 3)
    assert normalized(table.session_table().collect()) == normalized(session_information(event_times(everything)).collect())
    assert normalized(table.report().collect()) == normalized(cohort_distribution(labelled_sessions(event_times(everything)), "day").collect())
    assert len(table.commits()) == 3
    query, table = start_session_stream(_stream(spark, landing), state, ckpt)
    query.awaitTermination()
    assert len(table.commits()) == 3


def test_dedup_stream_emits_each_event_once_with_its_first_delivery(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, landing, 0)
    _land(spark, landing, 1)
    query, table = start_dedup_stream(_stream(spark, landing), out, ckpt)
    query.awaitTermination()
    _land(spark, landing, 2)
    query, table = start_dedup_stream(_stream(spark, landing), out, ckpt)
    query.awaitTermination()
    got = table.read().collect()
    assert len(got) == len({r.event_id for r in got}) == 8
    assert normalized(got) == normalized(dedup_event_deliveries(_all(spark, 3)).collect())


def test_dedup_stream_keeps_events_with_equal_or_older_arrival_times(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    same, older, later = "2025-01-05 00:00", "2025-01-01 00:00", "2025-01-09 00:00"
    arrivals = [[(1, same), (2, same)], [(3, same), (4, older), (1, later)], [(5, older), (2, older), (6, same)]]
    for k, rows in enumerate(arrivals):
        _batch(spark, [(i, "u", "2025-01-01 00:00", g) for i, g in rows]).coalesce(1).write.parquet(f"{landing}/batch={k}")
        query, table = start_dedup_stream(_stream(spark, landing), out, ckpt)
        query.awaitTermination()
    assert sorted(r.event_id for r in table.read().collect()) == [1, 2, 3, 4, 5, 6]


def test_dedup_stream_finds_seen_events_in_its_output_alone(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Made-up deliveries; the rows without an id count as one event.
    for k, ids in enumerate([[1, None], [None, 2, 1], [2, 3, None]]):
        rows = [(i, "u", "2025-01-01 00:00", f"2025-01-0{k + 1} 00:00") for i in ids]
        _batch(spark, rows).coalesce(1).write.parquet(f"{landing}/batch={k}")
        query, table = start_dedup_stream(_stream(spark, landing), out, ckpt)
        query.awaitTermination()
    assert sorted((r.event_id or 0, r.ingested_at.day) for r in table.read().collect()) == [(0, 1), (1, 1), (2, 2), (3, 3)]
    # No rows are kept in the executors' state store between epochs.
    assert not (tmp_path / "ckpt" / "state").exists()


def test_landing_files_keep_line_numbers_and_bind_by_name(spark, tmp_path):
    # Made-up landing files; the second delivery repeats the first file.
    for delivery in ("d1", "d2"):
        folder = tmp_path / delivery / "landing" / "events" / "dt=2025-01-01"
        folder.mkdir(parents=True)
        (folder / "part-000-00001.csv").write_text(
            "event_timestamp,event_type,user,device,client_note\n"
            "2025-01-01 10:00:00.5,search,u1,web,\n"
            'N/A,search,u2,ios,"note, with comma"\n'
            " 2025-01-01 11:00:00\t,page_view,007,,\n"
        )
    batch = landing_file_lines(spark, str(tmp_path / "d1"), stream=False)
    rows = sorted((r.source_file, r.line_number, r.user, r.client_note) for r in batch.collect())
    assert rows == [
        ("landing/events/dt=2025-01-01/part-000-00001.csv", 2, "u1", None),
        ("landing/events/dt=2025-01-01/part-000-00001.csv", 3, "u2", "note, with comma"),
        ("landing/events/dt=2025-01-01/part-000-00001.csv", 4, "007", None),
    ]
    stream = landing_file_lines(spark, str(tmp_path), stream=True)
    query, events, rejects = start_feed_stream(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert normalized(events.read().collect()) == normalized(load_event_feed(batch).collect())
    assert [r.reason for r in rejects.read().collect()] == ["malformed"]


def _session_set(df):
    return sorted(((r.user, str(r.session_start_timestamp), str(r.session_end_timestamp), r.session_active_time)
                   for r in df.collect()), key=str)


# With a one-hour delay: batch 0 closes no day; batch 1 (high water 01-02 12:00)
# closes 01-01; batch 2 (high water 01-03 01:00) closes 01-02, and its rows for
# 01-01 arrive after that day closed and are dropped; 01-03 stays open.
WATERMARKED_EXPECTED = [
    (None, "2025-01-01 09:00:00", "2025-01-01 09:00:00", 0),
    ("u1", "2025-01-01 00:00:00", "2025-01-01 04:00:00", 4),
    ("u1", "2025-01-01 05:30:00", "2025-01-01 05:30:00", 0),
    ("u1", "2025-01-02 10:00:00", "2025-01-02 10:00:00", 0),
    ("u2", "2025-01-02 12:00:00", "2025-01-02 12:00:00", 0),
]


def test_watermarked_sessions_close_user_days(spark, tmp_path):
    landing, state, ckpt = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    for k in range(3):
        _land(spark, landing, k)
    query, sessions = start_watermarked_stream(_stream(spark, landing), state, ckpt, delay="1 hour")
    query.awaitTermination()
    assert _session_set(sessions.read()) == sorted(WATERMARKED_EXPECTED, key=str)


@pytest.mark.parametrize("compactions", [0, 2])
def test_watermarked_sessions_restart_without_repeats(spark, tmp_path, compactions):
    landing, state, ckpt = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    _land(spark, landing, 0)
    _land(spark, landing, 1)
    query, sessions = start_watermarked_stream(_stream(spark, landing), state, ckpt, delay="1 hour")
    query.awaitTermination()
    assert _session_set(sessions.read()) == sorted(WATERMARKED_EXPECTED[:3], key=str)
    for _ in range(compactions):
        sessions.compact()
        assert len(sessions.attempts()) == 1
    _land(spark, landing, 2)
    query, sessions = start_watermarked_stream(_stream(spark, landing), state, ckpt, delay="1 hour")
    query.awaitTermination()
    assert _session_set(sessions.read()) == sorted(WATERMARKED_EXPECTED, key=str)


def test_watermarked_closed_days_equal_batch_sessions(spark, tmp_path):
    """Without late rows, every closed day's sessions equal the batch job's."""
    landing, state, ckpt = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    # Made-up events arriving in time order, one landing batch per day.
    days = [["2025-03-01 00:10", "2025-03-01 03:00", "2025-03-01 05:10", "2025-03-01 23:59:59.999"],
            ["2025-03-02 00:00", "2025-03-02 04:59:59.999", "2025-03-02 05:00"],
            ["2025-03-03 12:00"]]
    for k, times in enumerate(days):
        rows = [(k * 10 + n, "u1" if n % 2 else None, at(t), at(t)) for n, t in enumerate(times)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/batch={k}")
        time.sleep(1.1)
    query, sessions = start_watermarked_stream(_stream(spark, landing), state, ckpt, delay="1 hour")
    query.awaitTermination()
    closed = [(k * 10 + n, "u1" if n % 2 else None, at(t), at(t)) for k, times in enumerate(days[:2]) for n, t in enumerate(times)]
    batch = session_information(event_times(spark.createDataFrame(closed, SCHEMA))).drop("cohort_status")
    assert _session_set(sessions.read()) == _session_set(batch)


def test_landing_files_of_any_width(spark, tmp_path):
    """A made-up file with forty columns, quoted fields and a short line."""
    folder = tmp_path / "landing"
    folder.mkdir()
    names = [f"extra{i}" for i in range(35)] + ["event_type", "device", "client_note", "user", "event_timestamp"]
    rows = [",".join([*["x"] * 34, '"a,b"', "login", "", '"say ""hi"", twice"', "u9", "2025-01-01 10:00:00"]), "x,y"]
    (folder / "wide.csv").write_text("\n".join([",".join(names), *rows]) + "\n", encoding="utf-8")
    got = landing_file_lines(spark, str(folder), stream=False).orderBy("line_number").collect()
    assert [tuple(r)[1:] for r in got] == [(2, "2025-01-01 10:00:00", "login", "u9", None, 'say "hi", twice'), (3, *[None] * 5)]
