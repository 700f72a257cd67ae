"""The landing feed: time-text validation, loading, quarantine and file summaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tiercast.functions.text import parse_event_time_millis, time_text_problem
from tiercast.plans import feed_reports as fr
from tiercast.plans import feed_reports_sql as q

CASES = [
    (fr.load_event_feed_from_tables, q.LOAD_EVENT_FEED_SQL),
    (fr.event_feed_rejects_from_tables, q.EVENT_FEED_REJECTS_SQL),
    (fr.feed_file_summary_from_tables, q.FEED_FILE_SUMMARY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(fn(spark, folder), folder, sql) > 0


def _ms(text):
    d = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=dt.timezone.utc)
    return int(d.timestamp() * 1000)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-03-01 10:00:00", _ms("2025-03-01 10:00:00.000")),
        ("2025-03-01 10:00:00.5", _ms("2025-03-01 10:00:00.500")),
        ("2025-03-01 10:00:00.123456", _ms("2025-03-01 10:00:00.123")),
        (" 2025-03-01 10:00:00.12\t", _ms("2025-03-01 10:00:00.120")),
        ("2024-02-29 23:59:59", _ms("2024-02-29 23:59:59.000")),
        ("2025-02-29 10:00:00", None),
        ("2025-03-01 24:00:00", None),
        ("2025-03-01 10:61:00", None),
        ("2025-03-01T10:00:00", None),
        ("2025-03-01 10:00:00Z", None),
        ("2025-03-01 10:00:00\n", None),
        ("2025-03-01 10:00:00.5\r", None),
        ("01-03-2025 10:00:00", None),
        ("1740823200", None),
        ("2025-03-01 10:00:00.1234567", None),
        ("２０２５-03-01 10:00:00", None),
        ("NULL", None),
        ("", None),
        (None, None),
    ],
)
def test_time_text_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(parse_event_time_millis(F.col("s")).alias("t"), time_text_problem(F.col("s")).alias("why")).first()
    assert row.t == expected
    if expected is None:
        assert row.why == ("missing" if text is None or text.strip(" \t") == "" else "malformed")


def test_loaded_and_rejected_lines_cover_every_line(spark, odd):
    loaded = fr.load_event_feed_from_tables(spark, odd).select("source_file", "line_number")
    rejected = fr.event_feed_rejects_from_tables(spark, odd).select("source_file", "line_number")
    lines = spark.read.parquet(f"{odd}/event_feed_lines.parquet").select("source_file", "line_number").distinct()
    both = loaded.unionByName(rejected)
    assert both.count() == lines.count() == both.distinct().count()
