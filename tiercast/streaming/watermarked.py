"""Sessions emitted once the watermark closes their user-day.

Each micro-batch (``foreachBatch``) stores the distinct event times of the
days still open, partitioned by UTC day, and advances the high-water event
time.  When the watermark (high water minus the allowed delay) passes a
day's end, that day is final: it is sessionized from its stored times with
the batch ``sessionize`` plan (distinct times, one user-day shuffle, anchor
windows) and its sessions are emitted once.  No user-day is ever held as
one row of streaming state, so a dominant account needs no more memory
than in the batch job.  Rows for a day the watermark had already closed
when they arrived are dropped.  Both tables are epoch folders published by
commit records (:mod:`tiercast.streaming.epochs`), so a replayed epoch is
skipped and a restart neither loses nor repeats sessions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiercast.functions.timecols import MS_PER_DAY, to_timestamp, utc_day
from tiercast.operators.sessionize import sessionize
from tiercast.streaming.epochs import EpochTable

TIMES_SCHEMA = "user string, t bigint, day int"
SESSION_SCHEMA = (
    "user string, session_start_timestamp timestamp, session_end_timestamp timestamp, session_active_time int"
)
COMPACTION_SCHEMA = "through bigint, attempt string"
_EPOCH_START = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def delay_millis(spark: SparkSession, delay: str) -> int:
    """Milliseconds of a delay written as Spark interval text, such as ``1 day`` or ``6 hours``."""
    return int(spark.range(1).select(F.expr(f"unix_millis(timestamp_millis(0) + interval {delay})")).first()[0])


class WatermarkedSessions:
    """The state and output of one watermarked session stream under ``root``.

    ``times/attempt=<a>/day=<d>/`` holds each epoch attempt's distinct times;
    ``sessions/`` is an epoch table whose commit records name the attempts
    that count, so the times of an attempt that died before committing are
    never read.
    """

    def __init__(self, spark: SparkSession, root: str, delay_ms: int):
        self.spark = spark
        self.root = root.rstrip("/")
        self.delay_ms = delay_ms
        self.sessions = EpochTable(spark, f"{self.root}/sessions", SESSION_SCHEMA)

    def high_water_ms(self) -> int | None:
        """Greatest event time (epoch ms) of all committed epochs."""
        if not self.sessions.commits():
            return None
        commits = self.spark.read.parquet(f"{self.sessions.root}/_commits")
        return commits.agg(F.max(F.unix_millis("high_water"))).first()[0]

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _times(self, attempts: list[str]) -> DataFrame:
        """Stored times of the given attempts; filters on ``day`` prune folders."""
        if not attempts:
            return self.spark.createDataFrame([], TIMES_SCHEMA)
        base = f"{self.root}/times"
        times = self.spark.read.schema(TIMES_SCHEMA).option("basePath", base).parquet(*[f"{base}/attempt={a}" for a in attempts])
        return times.select("user", "t", "day")

    def attempts(self) -> list[str]:
        """The attempts whose times the next epoch reads: the last compaction and the epochs after it."""
        self.spark.createDataFrame([], COMPACTION_SCHEMA).coalesce(1).write.mode("ignore").parquet(f"{self.root}/compactions/epoch=none")
        done = self.spark.read.schema(COMPACTION_SCHEMA).parquet(f"{self.root}/compactions").select("through", "attempt").collect()
        through, first = max(map(tuple, done), default=(-1, None))
        return [first] * (first is not None) + [c["attempt"] for c in self.sessions.commits() if c["epoch"] > through]

    def compact(self) -> None:
        """Copy the times of the days still open into one attempt, then record that it replaces the earlier ones.

        Sessions already emitted stay as they are.  A compaction that stops
        before its record changes nothing.  Run it between epochs.
        """
        commits = self.sessions.commits()
        if not commits:
            return
        through = commits[-1]["epoch"]
        attempt = f"through-{EpochTable.new_attempt(through)}"
        times = self._times(self.attempts())
        high = self.high_water_ms()
        if high is not None:
            times = times.where(F.col("day") >= (high - self.delay_ms) // MS_PER_DAY)
        times.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(f"{self.root}/times/attempt={attempt}")
        record = self.spark.createDataFrame([(through, attempt)], COMPACTION_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/compactions/epoch={attempt}")

    def apply(self, batch: DataFrame, epoch: int) -> None:
        if self.sessions.is_committed(epoch):
            return
        previous = self.high_water_ms()
        attempt = EpochTable.new_attempt(epoch)
        t = F.unix_millis(batch["event_timestamp"])
        rows = batch.select(batch["user"].cast("string").alias("user"), t.alias("t")).where(F.col("t").isNotNull())
        rows = rows.withColumn("day", utc_day(F.col("t")))
        if previous is not None:
            # A day closes when the watermark reaches its end; later rows for it are dropped.
            rows = rows.where((F.col("day").cast("long") + 1) * F.lit(MS_PER_DAY) > F.lit(previous - self.delay_ms))
        rows.distinct().write.partitionBy("day").parquet(f"{self.root}/times/attempt={attempt}")
        batch_high = self._times([attempt]).agg(F.max("t")).first()[0]
        marks = [v for v in (previous, batch_high) if v is not None]
        high = max(marks) if marks else None
        closed = self._closed_days(previous, high)
        if closed is None:
            out = self.spark.createDataFrame([], SESSION_SCHEMA)
        else:
            first_day, last_day = closed
            times = self._times(self.attempts() + [attempt]).where(F.col("day").between(first_day, last_day))
            out = self._session_rows(times)
        mark = None if high is None else _EPOCH_START + dt.timedelta(milliseconds=high)
        self.sessions.append(epoch, out, high_water=mark, attempt=attempt)

    def _closed_days(self, previous: int | None, high: int | None) -> tuple[int, int] | None:
        """Day numbers whose end the watermark passes in this epoch, or None."""
        if high is None:
            return None
        last_day = (high - self.delay_ms) // MS_PER_DAY - 1
        first_day = None if previous is None else (previous - self.delay_ms) // MS_PER_DAY
        if first_day is not None and first_day > last_day:
            return None
        if first_day is None:
            first_day = -(2**31)
        return first_day, last_day

    @staticmethod
    def _session_rows(times: DataFrame) -> DataFrame:
        s = sessionize(times.select("user", "t", "day"))
        return s.select(
            "user",
            to_timestamp(F.col("start")).alias("session_start_timestamp"),
            to_timestamp(F.col("end")).alias("session_end_timestamp"),
            F.col("hours").alias("session_active_time"),
        )


def start_watermarked_stream(events: DataFrame, root: str, checkpoint: str, delay: str = "1 day") -> tuple[StreamingQuery, WatermarkedSessions]:
    """Start the stream (``user, event_timestamp`` rows); returns the query and its session output."""
    state = WatermarkedSessions(events.sparkSession, root, delay_millis(events.sparkSession, delay))
    query = (
        events.writeStream.foreachBatch(state.apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query, state
