"""The chance that a recently active user stays away for the next thirty days.

What a user did before a date is summed up in a few figures: how long ago
they were last active, on how many days of the last 7, 30 and 90, and since
when they are known.  A logistic regression learns from earlier dates, for
which it is known who came back, and is applied at the cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.operators.events import event_times
from tiercast.sources.tables import usage_events

HORIZON_DAYS = 30
FEATURES = ("log_recency", "log_usual_gap", "recency_in_gaps", "days_7", "days_30", "log_days_90", "log_known_for")
# How many horizons before the cutoff the model learns from; the nearest one ends at the cutoff.
TRAINING_HORIZONS = 4


def activity_before(days: DataFrame, cutoffs: list[int]) -> DataFrame:
    """``user, cutoff`` and ``FEATURES`` of every user active in the 30 days before each cutoff,
    with ``lapsed``: 1.0 without any active day in the 30 days from it on, else 0.0.

    ``days`` has distinct ``user, day``.  All cutoffs come from one aggregate.
    """
    day = F.col("day")

    def figures(cutoff: int) -> Column:
        age = F.lit(cutoff) - day  # 1 for the day before the cutoff
        known = F.when(age > 0, age)
        within = lambda n: F.count_if(age.between(1, n)).alias(f"active_{n}")
        return F.struct(
            F.lit(cutoff).alias("cutoff"), F.min(known).alias("recency"), F.max(known).alias("known_for"),
            within(7), within(30), within(90), F.count(known).alias("active"),
            F.when(F.count_if(age.between(1 - HORIZON_DAYS, 0)) > 0, 0.0).otherwise(1.0).alias("lapsed"),
        )

    summed = days.groupBy("user").agg(F.array(*[figures(c) for c in cutoffs]).alias("figures"))
    rows = summed.select("user", F.inline("figures")).where(F.col("active_30") > 0)
    gap = (F.col("known_for") - F.col("recency") + 5.0) / F.col("active")
    return rows.select(
        "user", "cutoff", "lapsed",
        F.log("recency").alias("log_recency"), F.log(gap).alias("log_usual_gap"), F.log1p(F.col("recency") / gap).alias("recency_in_gaps"),
        F.col("active_7").cast("double").alias("days_7"), F.col("active_30").cast("double").alias("days_30"),
        F.log("active_90").alias("log_days_90"), F.log("known_for").alias("log_known_for"),
    )


def user_lapse_prediction(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """``user, lapse_probability`` for every user with an event in the 30 days before ``cutoff``.

    ``events`` has ``user, t, day``; those from the cutoff on are not read.
    Repeated events change nothing.  Where the past shows only one outcome,
    or none, everyone gets the smoothed share of users who lapsed.
    """
    last = (cutoff - dt.date(1970, 1, 1)).days
    days = events.where(F.col("day") < last).select("user", "day").distinct()
    rated = activity_before(days, [last]).drop("lapsed")
    past = activity_before(days, [last - HORIZON_DAYS * n for n in range(1, TRAINING_HORIZONS + 1)])
    users, lapsed = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("lapsed"), F.lit(0.0))).first()
    if lapsed in (0, users):
        return rated.select("user", F.lit((lapsed + 1) / (users + 2)).alias("lapse_probability"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(labelCol="lapsed", regParam=0.001).fit(assembler.transform(past).select("features", "lapsed"))
    return model.transform(assembler.transform(rated)).select("user", vector_to_array("probability")[1].alias("lapse_probability"))


RATING_DATE = dt.date(2026, 1, 1)


def user_lapse_prediction_from_tables(spark: SparkSession, folder: str, cutoff: dt.date = RATING_DATE) -> DataFrame:
    events = usage_events(spark, folder)
    before = dt.datetime.combine(cutoff, dt.time(), dt.timezone.utc)
    return user_lapse_prediction(event_times(events.where(events["event_timestamp"] < F.lit(before))), cutoff)
