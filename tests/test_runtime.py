"""How rows are dealt to tasks."""

import pytest
from pyspark.sql import functions as F

from tests.rows import at
from tiercast import runtime
from tiercast.plans.incremental import IncrementalSessions
from tiercast.plans.revisions import late_arrival_report_revisions
from tiercast.runtime import spread_rows

SCHEMA = "user string, event_timestamp timestamp, ingested_at timestamp"


def test_tasks_hold_a_bounded_number_of_rows_however_well_they_compress(spark):
    rows = spark.range(3_000_000).select(F.lit("u").alias("user"), (F.col("id") % 3000).alias("day"))
    sizes = [r["count"] for r in spread_rows(rows, 3_000_000, "user", "day").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3_000_000 and len(sizes) == 12
    assert max(sizes) < 2 * runtime.ROWS_PER_TASK


@pytest.fixture
def spreads(monkeypatch):
    """The row count and number of tasks of every ``spread_rows``, with ten rows to a task."""
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10)
    seen = []

    def noted(rows, count, *keys):
        out = spread_rows(rows, count, *keys)
        seen.append((count, out.rdd.getNumPartitions()))
        return out

    monkeypatch.setattr("tiercast.plans.incremental.spread_rows", noted)
    monkeypatch.setattr("tiercast.plans.revisions.spread_rows", noted)
    return seen


def _events(spark):
    """Made-up events of 40 users."""
    return spark.createDataFrame([(f"u{i}", at("2025-01-01 10:00"), at("2025-01-01 11:00")) for i in range(40)], SCHEMA)


def test_revisions_spread_user_days_by_their_number_of_events(spark, spreads):
    assert [r.published_users for r in late_arrival_report_revisions(_events(spark)).collect()] == [40]
    assert spreads == [(40, 4)]


def test_a_merge_spreads_user_days_by_their_number_of_times(spark, spreads, tmp_path):
    assert IncrementalSessions(spark, str(tmp_path)).merge("first", _events(spark), report=False)
    assert spreads == [(40, 4)]


def test_changes_spread_versions_by_their_number(spark, spreads, tmp_path):
    table = IncrementalSessions(spark, str(tmp_path))
    table.merge("first", _events(spark), report=False)
    spreads.clear()
    assert table.changes().count() == 40
    assert spreads == [(40, 4)]
