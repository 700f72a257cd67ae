"""Laws of the session model on generated and odd inputs."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import normalized
from tiercast.functions.tiers import TIERS
from tiercast.operators.events import event_times
from tiercast.operators.reports import cohort_distribution
from tiercast.plans.event_reports import event_session_assignment
from tiercast.plans.session_reports import labelled_sessions, session_information
from tiercast.sources.synth import generate_events
from tiercast.sources.tables import usage_events


@pytest.fixture(scope="module")
def generated(spark):
    return generate_events(spark, n_events=20_000, n_users=40, seed=11)


def test_every_event_in_exactly_one_session(spark, odd):
    ev = usage_events(spark, odd)
    tagged = event_session_assignment(ev)
    sessions = session_information(event_times(ev)).alias("s")
    t = tagged.alias("e")
    cond = (
        F.col("e.user").eqNullSafe(F.col("s.user"))
        & (F.col("e.event_ms") >= F.col("s.session_start_timestamp"))
        & (F.col("e.event_ms") <= F.col("s.session_end_timestamp"))
    )
    hits = t.join(sessions, cond, "left").groupBy("e.event_id").agg(
        F.count("s.session_start_timestamp").alias("n"), F.max(F.col("s.session_start_timestamp") == F.col("e.session_start_timestamp")).alias("same")
    )
    assert hits.where((F.col("n") != 1) | ~F.col("same")).count() == 0
    assert tagged.count() == ev.select("event_id").distinct().count()


def test_same_day_starts_are_five_hours_apart(spark, generated):
    s = labelled_sessions(event_times(generated))
    gap = F.col("start") - F.lag("start").over(Window.partitionBy("user", "day").orderBy("start"))
    assert s.withColumn("g", gap).where(F.col("g") < 5 * 3_600_000).count() == 0
    assert s.groupBy("user", "day").count().where("count > 5").count() == 0


def test_daily_counts_sum_to_distinct_users(spark, odd):
    times = event_times(usage_events(spark, odd))
    report = cohort_distribution(labelled_sessions(times), "day")
    total = report.select("date", (F.col("active_user") + F.col("engaged_user") + F.col("power_user") + F.col("ultra_power_user")).alias("n"))
    sessions = labelled_sessions(times)
    users = sessions.groupBy(F.date_from_unix_date("day").alias("date")).agg(
        (F.count_distinct("user") + F.max(F.col("user").isNull().cast("int"))).alias("n")
    )
    assert normalized(total.collect()) == normalized(users.collect())


def test_all_time_tier_never_drops(spark, generated):
    rank = F.array_position(F.array(*[F.lit(t) for t in TIERS]), F.col("cohort_status"))
    s = labelled_sessions(event_times(generated)).withColumn("r", rank)
    prev = F.lag("r").over(Window.partitionBy("user").orderBy("start"))
    assert s.withColumn("prev", prev).where(F.col("r") < F.col("prev")).count() == 0
    assert {r.cohort_status for r in s.select("cohort_status").distinct().collect()} == set(TIERS)


def test_independent_of_order_partitioning_and_repeats(spark, generated):
    base = session_information(event_times(generated)).collect()
    shuffled = generated.union(generated.sample(fraction=0.3, seed=5)).repartition(13, "event_timestamp")
    assert normalized(session_information(event_times(shuffled)).collect()) == normalized(base)
