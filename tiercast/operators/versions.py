"""Sessions of user-days as they stood after each batch of arrivals.

Late events give a user-day many versions.  Sessionizing every version from
all the times known by then repeats each time once per later batch, which for
a busy account is its events times its batches.  Most of those times can
never be the first or last of a session, so they are dropped beforehand.

The k-th anchor of every version lies between two bounds: the k-th anchor of
all times together (more times can only move an anchor forward to an earlier
time) and the k-th anchor of the first version's times.  Times within such a
range are kept.  Between two ranges no version starts a session, so of each
batch only the last time there can end one.  What is left is a few times per
session and batch, however many events there were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.timecols import MS_PER_HOUR
from tiercast.operators.sessionize import DEFAULT_SPAN_HOURS, max_sessions_per_day, sessions_of_times


def deciding_times(times: DataFrame, since: int | None = None) -> DataFrame:
    """The rows of ``times`` that can start or end a session after some batch from ``since`` on.

    ``times`` has ``user, day, t`` and the ``seq`` of the batch that brought
    it.  Times from before the first of a user-day's batches count to that
    one; user-days without such a batch are left out.
    """
    span = DEFAULT_SPAN_HOURS * MS_PER_HOUR
    anchors = range(max_sessions_per_day(span))
    user_day = Window.partitionBy("user", "day")
    t, seq = F.col("t"), F.col("seq")
    counted = seq if since is None else F.when(seq >= since, seq)
    x = times.select("user", "day", "seq", "t").withColumn("first", F.min(counted).over(user_day)).where(F.col("first").isNotNull())
    x = x.withColumn("seq", F.greatest("seq", "first"))
    for k in anchors:
        # With no such time in the first version, "until" is null: the range has no end.
        after = [F.lit(True), F.lit(True)] if k == 0 else [t >= F.col(f"{side}{k - 1}") + span for side in ("from", "until")]
        x = x.withColumns({
            f"from{k}": F.min(F.when(after[0], t)).over(user_day),
            f"until{k}": F.min(F.when(after[1] & (seq == F.col("first")), t)).over(user_day),
        })
    may_start = F.lit(False)
    for k in anchors:
        may_start = may_start | F.coalesce((t >= F.col(f"from{k}")) & (t <= F.coalesce(F.col(f"until{k}"), t)), F.lit(False))
    stretch = F.coalesce(*[F.when(t >= F.col(f"from{k}"), k) for k in reversed(anchors)])
    placed = x.select("user", "day", "seq", "t", F.when(may_start, t).alias("start"), stretch.alias("stretch"))
    return placed.groupBy("user", "day", "seq", "start", "stretch").agg(F.max("t").alias("t")).select("user", "day", "seq", "t")


def sessions_after_batches(times: DataFrame, since: int | None = None) -> DataFrame:
    """``user, day, seq, start, end, hours``: the sessions of each user-day after every batch that brought it a time.

    ``times`` is as for ``deciding_times``; batches before ``since`` add
    their times but get no version of their own.
    """
    user_day = Window.partitionBy("user", "day")
    known = deciding_times(times, since).withColumn("batches", F.collect_set("seq").over(user_day))
    later = F.filter("batches", lambda batch: batch >= F.col("seq"))
    versions = known.select("user", "day", "t", F.explode(later).alias("seq"))
    return sessions_of_times(versions, keys=("user", "day", "seq"))
