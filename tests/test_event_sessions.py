"""Events are placed in the sessions of the session table, whatever delivery named them."""

from pyspark.sql import functions as F

from tests.rows import at
from tiercast.operators.events import event_times
from tiercast.plans.event_reports import event_session_assignment, event_type_mix_by_cohort
from tiercast.plans.session_reports import session_information

SCHEMA = "event_id long, user string, event_timestamp timestamp, event_type string, ingested_at timestamp"


def test_redelivery_under_another_user_moves_the_session(spark):
    # Event 1 first came without its user; its second delivery opens u's day at 10:00.
    rows = [(1, None, "10:00", "01:00"), (1, "u", "10:00", "02:00"), (2, "u", "12:00", "01:00"), (3, "u", "16:00", "01:00")]
    events = spark.createDataFrame([(i, u, at(f"2025-01-01 {t}"), "search", at(f"2025-01-02 {g}")) for i, u, t, g in rows], SCHEMA)
    hour = lambda c: F.date_format(c, "HH").alias("h")
    found = event_session_assignment(events).select("event_id", hour("session_start_timestamp"))
    assert {r.event_id: r.h for r in found.collect()} == {1: "10", 2: "10", 3: "16"}
    table = session_information(event_times(events)).where("user = 'u'").select(hour("session_start_timestamp"))
    assert {r.h for r in table.collect()} == {"10", "16"}
    assert [tuple(r) for r in event_type_mix_by_cohort(events).collect()] == [("AU", "search", 3)]
