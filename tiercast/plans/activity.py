"""How many users are active, come back and move between tiers over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.functions.timecols import day_to_date, iso_week, iso_year
from tiercast.operators.reports import latest_status_per_period
from tiercast.plans.session_reports import labelled_sessions, usage_event_times


def monday(day: Column) -> Column:
    """The day number of the Monday of an ISO week; day 0 was a Thursday."""
    return day - F.pmod(day + 3, F.lit(7))


def rolling_active_users(events: DataFrame) -> DataFrame:
    """``date, daily_users, weekly_users, monthly_users``: exact distinct users per
    date and over the 7 and 30 dates ending with it, for every date in the span.

    An active day keeps its user in a window of ``n`` dates for ``n`` days.
    Where such stays of one user touch they are one stay, so a user adds one
    where a stay begins and takes one away where it ends.  The report is the
    running sum of these changes per date; no user-day is copied per window.
    """
    by_day = Window.partitionBy("user").orderBy("day")
    days = events.select("user", "day").distinct().select(
        "day", (F.col("day") - F.lag("day").over(by_day)).alias("since"), (F.lead("day").over(by_day) - F.col("day")).alias("until")
    )
    begins = lambda n: F.coalesce(F.col("since") > n, F.lit(True)).cast("int")
    ends = lambda n: -F.coalesce(F.col("until") > n, F.lit(True)).cast("int")
    none = F.lit(0)
    change = lambda day, daily, weekly, monthly: F.struct(
        day.alias("day"), daily.alias("daily"), weekly.alias("weekly"), monthly.alias("monthly")
    )
    changes = F.array(
        change(F.col("day"), F.lit(1), begins(7), begins(30)),
        change(F.col("day") + 7, none, ends(7), none),
        change(F.col("day") + 30, none, none, ends(30)),
    )
    per_day = days.select(F.inline(changes)).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("daily", "weekly", "monthly")])
    # From here on there is one row per date.
    active = per_day.where(F.col("daily") > 0).agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    dates = active.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = dates.join(per_day, "day", "left").na.fill(0)
    return filled.select(
        day_to_date(F.col("day")).alias("date"),
        F.col("daily").cast("int").alias("daily_users"),
        F.sum("weekly").over(so_far).cast("int").alias("weekly_users"),
        F.sum("monthly").over(so_far).cast("int").alias("monthly_users"),
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """``first_week, weeks_later, cohort_users, active_users``: how many of the users
    first seen in an ISO week (named by its Monday) are active so many weeks later."""
    weeks = events.select("user", monday(F.col("day")).alias("week")).distinct()
    aged = weeks.withColumn("first", F.min("week").over(Window.partitionBy("user")))
    counts = aged.groupBy("first", ((F.col("week") - F.col("first")) / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).cast("int").alias("active_users")
    )
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("first"))
    return counts.select(day_to_date(F.col("first")).alias("first_week"), "weeks_later", cohort.alias("cohort_users"), "active_users")


def weekly_tier_flows(labelled: DataFrame) -> DataFrame:
    """``iso_year, week, from_status, to_status, users``: moves between tiers from one ISO week to the next.

    A user without a session in the week before comes from ``NEW`` or, after
    any earlier session, from ``AWAY``; one without a session in this week
    goes to ``AWAY``, counted once, in the first such week.
    """
    keyed = labelled.select("user", "start", "end", "cohort_status", monday(F.col("day")).alias("monday"))
    by_week = Window.partitionBy("user").orderBy("monday")
    states = latest_status_per_period(keyed, ["monday"]).select(
        "monday",
        "cohort_status",
        F.lag("cohort_status").over(by_week).alias("before"),
        (F.lag("monday").over(by_week) == F.col("monday") - 7).alias("seen_before"),
        F.coalesce(F.lead("monday").over(by_week) == F.col("monday") + 7, F.lit(False)).alias("seen_after"),
    )
    came_from = F.when(F.col("before").isNull(), "NEW").when(F.col("seen_before"), F.col("before")).otherwise("AWAY")
    move = lambda week, before, after: F.struct(week.alias("monday"), before.alias("from_status"), after.alias("to_status"))
    moves = F.array(
        move(F.col("monday"), came_from, F.col("cohort_status")),
        move(F.when(~F.col("seen_after"), F.col("monday") + 7), F.col("cohort_status"), F.lit("AWAY")),
    )
    flows = states.select(F.inline(moves)).where(F.col("monday").isNotNull()).groupBy("monday", "from_status", "to_status").agg(
        F.count(F.lit(1)).cast("int").alias("users")
    )
    # A few rows per week are left; nobody has gone away yet after the last week with a session.
    last = F.max(F.when(F.col("to_status") != "AWAY", F.col("monday"))).over(Window.partitionBy())
    date = day_to_date(F.col("monday"))
    return flows.withColumn("last", last).where(F.col("monday") <= F.col("last")).select(
        iso_year(date).alias("iso_year"), iso_week(date).alias("week"), "from_status", "to_status", "users"
    )


def rolling_active_users_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_active_users(usage_event_times(spark, folder))


def weekly_retention_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_retention(usage_event_times(spark, folder))


def weekly_tier_flows_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_tier_flows(labelled_sessions(usage_event_times(spark, folder)))
