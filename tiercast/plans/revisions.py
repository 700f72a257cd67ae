"""Daily and weekly tier counts as first published versus final.

The counts for date D are first published from the rows that arrived by the
end of D + 1 (ingested before D + 2 days, 00:00 UTC).  Instead of recomputing
the report once per cut-off, every distinct event time gets its *cut*: the
first report date whose published view contains it,
``max(day, first ingest day - 1)``.  A user-day then has one version per
distinct cut among its times (almost always one), each version is
sessionized once, and the user's totals as seen on date D are running sums
of per-version deltas (a version adds its sessions and hours from its cut
and hands over to the next version at that one's cut).  A user's published
tier on D is the tier of their totals through D, which is the tier of D's
latest-ending session.  The final counts are read off the same versions: the
last one of each user-day, counted from its own day on.

The weekly form is the same computation with every day replaced by the last
day (Sunday) of its ISO week: week W is first published from the rows that
arrived by the end of the Monday after it, a time's cut is the week of
``max(day, first ingest day - 1)``, and a user counts in W under the tier of
their latest-ending session that started in W.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.functions.tiers import classify_tier
from tiercast.functions.timecols import day_to_date, epoch_millis, iso_week, iso_year, utc_day
from tiercast.operators.events import event_times
from tiercast.operators.versions import sessions_after_batches
from tiercast.runtime import spread_rows
from tiercast.sources.tables import usage_events


def _same_day(day: Column) -> Column:
    return day


def week_end_day(day: Column) -> Column:
    """The Sunday ending the ISO week of a day number (1970-01-01, day 0, is a Thursday)."""
    return day + 6 - F.pmod(day + 3, F.lit(7))


def _revisions(events: DataFrame, period_end) -> DataFrame:
    """``day`` (the period's last day), ``cohort_status``, both counts, where either is above 0."""
    arrived = utc_day(epoch_millis(events["ingested_at"], events.schema["ingested_at"].dataType))
    rows = event_times(events.withColumn("arrived", arrived), extra=("arrived",))
    times = rows.groupBy("user", "day", "t").agg(F.min("arrived").alias("arrived"))
    cut = period_end(F.greatest(F.col("day"), F.col("arrived") - 1))
    times = spread_rows(times.select("user", "day", "t", cut.alias("seq")), events.count(), "user", "day")
    versions = sessions_after_batches(times).groupBy("user", "day", "seq").agg(
        F.count(F.lit(1)).alias("n"), F.sum("hours").alias("h")
    )
    following = F.lead("seq").over(Window.partitionBy("user", "day").orderBy("seq"))
    versions = versions.withColumn("next", following).withColumn("end", period_end(F.col("day")))

    def step(published: bool, at: str, sign: int, counts: Column) -> Column:
        """A change of the user's totals from period ``at`` on; ``counts`` where they have a session to be counted under."""
        amounts = [(F.col(c) * sign).alias(c) for c in ("n", "h")]
        return F.struct(F.lit(published).alias("published"), F.col(at).alias("at"), *amounts, counts.alias("counts"))

    steps = F.array_compact(F.array(
        step(True, "seq", 1, F.col("seq") == F.col("end")),
        F.when(F.col("next").isNotNull(), step(True, "next", -1, F.lit(False))),
        F.when(F.col("next").isNull(), step(False, "end", 1, F.lit(True))),
    ))
    changes = versions.select("user", F.inline(steps)).groupBy("user", "published", "at").agg(
        F.sum("n").alias("n"), F.sum("h").alias("h"), F.bool_or("counts").alias("counts")
    )
    through = Window.partitionBy("user", "published").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    tier = classify_tier(F.sum("n").over(through), F.sum("h").over(through))
    users = changes.select("published", F.col("at").alias("day"), "counts", tier.alias("cohort_status")).where("counts")
    return users.groupBy("day", "cohort_status").agg(
        F.count_if(F.col("published")).cast("int").alias("published_users"),
        F.count_if(~F.col("published")).cast("int").alias("final_users"),
    )


def late_arrival_report_revisions(events: DataFrame) -> DataFrame:
    """``date, cohort_status, published_users, final_users`` where either is above 0."""
    r = _revisions(events, _same_day)
    return r.select(day_to_date(F.col("day")).alias("date"), "cohort_status", "published_users", "final_users")


def late_arrival_report_revisions_weekly(events: DataFrame) -> DataFrame:
    """``iso_year, week, cohort_status, published_users, final_users`` where either is above 0.

    Week W is first published from the rows ingested before 00:00 UTC of the
    Tuesday after it (the end of the next day after the week's Sunday).
    """
    r = _revisions(events, week_end_day)
    sunday = day_to_date(F.col("day"))
    return r.select(iso_year(sunday).alias("iso_year"), iso_week(sunday).alias("week"), "cohort_status", "published_users", "final_users")


def late_arrival_report_revisions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrival_report_revisions(usage_events(spark, folder))


def late_arrival_report_revisions_weekly_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrival_report_revisions_weekly(usage_events(spark, folder))
