"""The lapse model judged by what users did after the rating date."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.rows import at, events
from tiercast.operators.events import event_times
from tiercast.plans.lapse import user_lapse_prediction, user_lapse_prediction_from_tables
from tiercast.sources.tables import usage_events


def test_ranks_and_shares_on_later_events(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rated = {r.user: r.lapse_probability for r in user_lapse_prediction_from_tables(spark, folder).collect()}
    later = usage_events(spark, folder).where(F.col("event_timestamp").between(F.lit(at("2026-01-01 00:00")), F.lit(at("2026-01-30 23:59"))))
    back = {r.user for r in later.select("user").distinct().collect()}
    gone, returned = [p for u, p in rated.items() if u not in back], [p for u, p in rated.items() if u in back]
    assert len(rated) > 500 and all(0 <= p <= 1 for p in rated.values())
    higher = sum((g > r) + (g == r) / 2 for g in gone for r in returned)
    assert higher / len(gone) / len(returned) > 0.75
    assert abs(sum(rated.values()) / len(rated) - len(gone) / len(rated)) < 0.1


def test_later_and_repeated_rows_change_nothing(spark, sf001):
    times = event_times(usage_events(spark, sf001))
    cutoff = dt.date(2025, 10, 1)
    rate = lambda t: {r.user: r.lapse_probability for r in user_lapse_prediction(t, cutoff).collect()}
    whole = rate(times)
    known = times.where(F.col("day") < 20362)
    again = rate(known.unionByName(known).repartition(5))
    assert whole.keys() == again.keys() == {r.user for r in known.where(F.col("day") >= 20332).select("user").distinct().collect()}
    assert all(again[u] == pytest.approx(p, abs=1e-6) for u, p in whole.items())


def test_without_a_past_to_learn_from(spark):
    rows = events(spark, [("a", "2025-12-31 10:00"), (None, "2025-12-02 00:00"), ("gone", "2025-12-01 23:59"), ("later", "2026-01-01 00:00")])
    got = {r.user: r.lapse_probability for r in user_lapse_prediction(event_times(rows), dt.date(2026, 1, 1)).collect()}
    assert got.keys() == {"a", None} and set(got.values()) == {2 / 3}  # one user of the past, who lapsed
    assert user_lapse_prediction(event_times(events(spark, [])), dt.date(2026, 1, 1)).count() == 0
