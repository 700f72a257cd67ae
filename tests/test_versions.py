"""Sessions of a user-day after each of its batches."""

import random

from pyspark.sql import functions as F

from tiercast.functions.timecols import MS_PER_HOUR
from tiercast.operators.sessionize import sessionize
from tiercast.operators.versions import deciding_times, sessions_after_batches

SCHEMA = "user string, day int, t bigint, seq bigint"
SPAN = 5 * MS_PER_HOUR


def _made_up_times():
    """Made-up user-days of all densities, with ties at the five-hour bound, repeats and late batches."""
    dice = random.Random(5)
    rows = []
    for u in range(60):
        user = None if u == 0 else f"u{u}"
        for _ in range(dice.choice([1, 4, 30, 120])):
            t = dice.choice([dice.randrange(24), dice.randrange(24) + dice.random()]) * MS_PER_HOUR
            rows.append((user, 0, int(t) + dice.choice([0, 0, 1]), min(dice.randrange(12), dice.randrange(12))))
    return rows


def _expected(rows, since):
    """Sessions of every version, by walking all the times known at that point."""
    out = set()
    for user, batch in {(u, s) for u, _, _, s in rows if s >= since}:
        times = sorted({t for u, _, t, s in rows if u == user and s <= batch})
        while times:
            session = [t for t in times if t < times[0] + SPAN]
            out.add((user, 0, batch, session[0], session[-1], (session[-1] - session[0]) // MS_PER_HOUR))
            times = times[len(session):]
    return out


def test_every_version_equals_a_walk_over_all_known_times(spark):
    rows = _made_up_times()
    times = spark.createDataFrame(rows, SCHEMA)
    for since in (0, 4):
        got = [tuple(r) for r in sessions_after_batches(times, since).collect()]
        assert len(got) == len(set(got)) and set(got) == _expected(rows, since)


def test_a_busy_user_day_keeps_few_times(spark):
    """Made-up account: an event every 10 seconds, and 40 later batches of one event each."""
    on_time = spark.range(8640).select(F.lit("u").alias("user"), F.lit(0).alias("day"), (F.col("id") * 10_000).alias("t"), F.lit(0).alias("seq"))
    late = spark.range(1, 41).select(F.lit("u").alias("user"), F.lit(0).alias("day"), (F.col("id") * 2_000_003).alias("t"), F.col("id").alias("seq"))
    times = on_time.unionByName(late)
    assert deciding_times(times).count() < 100
    last = sessions_after_batches(times).where("seq = 40").drop("seq")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, sessionize(times).collect()))
