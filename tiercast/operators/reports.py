"""Tier reports: users per tier per day, ISO week or month.

A session belongs to the period of its start.  Each user counts once per
period, under the tier of their session there with the greatest end (ties:
greatest start, then greatest label).  Both steps are hash aggregates with
map-side partial aggregation, so a dominant user or period is pre-reduced
before any shuffle; the final sort runs on one row per period.

The "latest session" pick packs end, start and tier into one DECIMAL(38,0)
and takes its maximum: a fixed-width buffer keeps the aggregate a hash
aggregate, where ``max_by`` over a string or struct falls back to sorting
every session of the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.timecols import day_to_date, iso_week, iso_year
from tiercast.functions.tiers import TIER_COLUMNS, TIERS, checked_tier

PERIODS = ("day", "week", "week_by_year", "month")


def period_columns(period: str) -> list[Column]:
    """Period key columns computed from a ``day`` column (UTC day number)."""
    date = day_to_date(F.col("day"))
    if period == "day":
        return [date.alias("date")]
    if period == "week":
        return [iso_week(date).alias("month")]
    if period == "week_by_year":
        return [iso_year(date).alias("iso_year"), iso_week(date).alias("week")]
    if period == "month":
        return [F.year(date).alias("year"), F.month(date).alias("month")]
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


# Epoch milliseconds or microseconds of any Spark timestamp (years 1 to 9999) plus this
# offset are positive and below 10**18, so (end, start, tier) packs without overlap.
_TIME_OFFSET = 10**17
_DECIMAL = "decimal(38,0)"
_END_WEIGHT = "1" + "0" * 19


def _packed_time(time: Column) -> Column:
    """A shifted epoch time as DECIMAL(38,0); null becomes 0, below every time."""
    return F.coalesce(time.cast(_DECIMAL) + F.lit(_TIME_OFFSET + 1).cast(_DECIMAL), F.lit(0).cast(_DECIMAL))


def latest_status(status: Column | None = None) -> Column:
    """Aggregate: the status of the latest-ending session (ties: later start, greater label).

    Any label text is allowed; for labels known to be tier codes
    ``latest_tier`` gives the same answer as a hash aggregate.
    """
    status = F.col("cohort_status") if status is None else status
    return F.max_by(status, F.struct(F.col("end"), F.col("start"), status))


def latest_tier(status: Column) -> Column:
    """``latest_status`` for a status that is always one of the four codes.

    The codes sort alphabetically in tier order, so the greater label is the
    greater tier index, the last digit of the packed key.
    """
    index = F.array_position(F.array(*[F.lit(t) for t in TIERS]), status) - 1
    key = (
        _packed_time(F.col("end")) * F.lit(_END_WEIGHT).cast(_DECIMAL)
        + _packed_time(F.col("start")) * F.lit(10).cast(_DECIMAL)
        + index.cast(_DECIMAL)
    )
    latest = F.max(key)
    return F.element_at(F.array(*[F.lit(t) for t in TIERS]), (latest % 10).cast("int") + 1)


def tier_at_latest(order: Column, status: Column) -> Column:
    """Aggregate: the tier of the row with the greatest ``order`` (epoch millis;
    ties: the greater tier), as a hash aggregate over ``order * 10 + tier index``.

    ``status`` is checked to be one of the four codes; rows with a null
    ``order`` are ignored, as ``max_by`` ignores them.
    """
    tiers = F.array(*[F.lit(t) for t in TIERS])
    index = F.array_position(tiers, checked_tier(status)) - 1
    latest = F.max(order.cast("long") * 10 + index)
    return F.element_at(tiers, F.pmod(latest, F.lit(10)).cast("int") + 1)


def latest_status_per_period(sessions: DataFrame, keys: list[str], *extra: Column) -> DataFrame:
    """``keys..., user, cohort_status``: the status of the user's latest-ending session.

    Every status is checked on the way in; an unknown code fails the run.
    ``extra`` aggregates over the same groups are added after it.
    """
    status = checked_tier(F.col("cohort_status"))
    return sessions.groupBy(*keys, "user").agg(latest_tier(status).alias("cohort_status"), *extra)


def cohort_counts(latest: DataFrame, keys: list[str]) -> DataFrame:
    """One row per period with one INT count per tier; an empty tier is 0."""
    counts = [F.count_if(F.col("cohort_status") == tier).cast("int").alias(name) for tier, name in zip(TIERS, TIER_COLUMNS)]
    return latest.groupBy(*keys).agg(*counts)


def cohort_distribution(sessions: DataFrame, period: str = "day", ordered: bool = True) -> DataFrame:
    """The tier report of labelled sessions (``user, day, start, end, cohort_status``),
    in ascending period order unless ``ordered`` is false (for writers that
    sort the rows themselves, which saves a range-partitioning pass)."""
    cols = period_columns(period)
    keyed = sessions.select("user", "start", "end", "cohort_status", *cols)
    keys = [c for c in keyed.columns if c not in ("user", "start", "end", "cohort_status")]
    latest = latest_status_per_period(keyed, keys)
    counts = cohort_counts(latest, keys)
    return counts.orderBy(*keys) if ordered else counts
