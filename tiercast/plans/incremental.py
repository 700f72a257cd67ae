"""A stored session table that batches of arriving events are merged into.

A generation of the store is a folder with four tables, each written one
attempt at a time, and the commit records that name the attempts that count:

``times/attempt=<a>/``          distinct event times by day, with the batch that first brought them
``versions/attempt=<a>/``       the sessions of a user-day after each batch that brought it a new time
``report/attempt=<a>/``         by how much each batch changed the daily tier counts
``totals/attempt=<a>/``         by how much it changed each user's totals, so that the report needs no earlier days
``commits/attempt=<a>/``        the batches an attempt applied; written last

A merge reads the stored times of the days its events fall on and writes the
user-days they touch; nothing else is rewritten.  Files are sorted by day, so
that Parquet's statistics lead to those days without a folder for each.  Readers take the newest
version of each user-day and label the sessions.  Every version keeps its
batch, so the table and the report can be read as they stood after any batch,
also where many batches were merged at once, and the differences between
those states can be listed (``changes``).

``compact`` copies a generation into a new one with a single attempt and then
records it as the current one, so the folders a merge reads do not grow with
the batches merged before.  A merge or compaction that stops part-way leaves
folders that no reader looks at.  One writer at a time; nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercast.functions.tiers import TIER_COLUMNS, TIERS, classify_tier
from tiercast.functions.timecols import day_to_date, epoch_millis, to_timestamp, utc_date
from tiercast.operators.events import event_times
from tiercast.operators.labels import label_sessions
from tiercast.operators.sessionize import session_table, sessions_of_times
from tiercast.operators.versions import sessions_after_batches
from tiercast.runtime import new_run_folder, spread_rows
from tiercast.sources.tables import usage_events

TIMES_SCHEMA = "user string, t bigint, seq bigint, day int"
VERSION_SCHEMA = "user string, day int, seq bigint, sessions array<struct<start: bigint, end: bigint, hours: int>>"
REPORT_SCHEMA = "day int, seq bigint, " + ", ".join(f"{c} bigint" for c in TIER_COLUMNS)
TOTALS_SCHEMA = "user string, seq bigint, first int, last int, more bigint, more_hours bigint"
COMMIT_SCHEMA = "batch_id string, seq bigint, attempt string, reported boolean"
GENERATION_SCHEMA = "number int, folder string"


def counted_versions(versions: DataFrame) -> DataFrame:
    """``versions`` with the batch that replaced each and how many sessions and hours it has more than the one before."""
    by_version = Window.partitionBy("user", "day").orderBy("seq")
    return spread_rows(versions, versions.count(), "user", "day").select(
        "*", F.size("sessions").alias("n"), F.aggregate("sessions", F.lit(0), lambda total, s: total + s["hours"]).alias("h")
    ).select(
        "user", "day", "seq", "sessions",
        F.lead("seq").over(by_version).alias("until"),
        (F.col("n") - F.lag("n", 1, 0).over(by_version)).alias("more"),
        (F.col("h") - F.lag("h", 1, 0).over(by_version)).alias("more_hours"),
    )


def total_changes(counted: DataFrame) -> DataFrame:
    """``user, seq``, the first and last day that batch touched, and the sessions and hours it added to the user's totals."""
    return counted.groupBy("user", "seq").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.sum("more").alias("more"), F.sum("more_hours").alias("more_hours")
    )


def revised_sessions(versions: DataFrame, since: int = 0, totals: DataFrame | None = None) -> DataFrame:
    """The sessions whose labels a batch can have changed, before and after it.

    For every user and batch from ``since`` on, these are the sessions from
    the first day the batch touched.  Returns ``user, seq, day, start, end,
    hours``, whether the session stood ``before`` and ``after`` the batch, and
    its ``tier_before`` and ``tier_after``.  The totals behind a tier are the
    user's overall totals less those of later sessions.  With the
    ``total_changes`` of all batches as ``totals``, ``versions`` need not hold
    the days before those a batch from ``since`` on touched.
    """
    counted = counted_versions(versions)
    so_far = Window.partitionBy("user").orderBy("seq")
    touched = (total_changes(counted) if totals is None else totals).select(
        F.col("user").alias("who"), F.col("seq").alias("batch"), "first",
        F.col("more").alias("new"), F.col("more_hours").alias("new_hours"),
        F.max("last").over(so_far).alias("last"),
        F.sum("more").over(so_far).alias("total"),
        F.sum("more_hours").over(so_far).alias("total_hours"),
    ).where(F.col("batch") >= since)
    spans = touched.withColumn("on", F.explode(F.sequence("first", "last")))
    replaced = F.coalesce(F.col("until"), F.lit(1 << 62))
    standing = F.col("user").eqNullSafe(F.col("who")) & (F.col("day") == F.col("on")) & F.col("batch").between(F.col("seq"), replaced)
    rows = counted.join(spans, standing).select(
        "user", F.col("batch").alias("seq"), "day", F.inline("sessions"),
        (F.col("seq") < F.col("batch")).alias("before"), (F.col("batch") < replaced).alias("after"),
        (F.col("total") - F.col("new")).alias("total_before"), (F.col("total_hours") - F.col("new_hours")).alias("hours_before"),
        F.col("total").alias("total_after"), F.col("total_hours").alias("hours_after"),
    )
    later = Window.partitionBy("user", "seq").orderBy("start").rowsBetween(1, Window.unboundedFollowing)

    def tier(when: str) -> Column:
        gone = lambda amount: F.coalesce(F.sum(F.when(F.col(when), amount)).over(later), F.lit(0))
        return classify_tier(F.col(f"total_{when}") - gone(F.lit(1)), F.col(f"hours_{when}") - gone(F.col("hours")))

    return rows.select(
        "user", "seq", "day", "start", "end", "hours", "before", "after",
        F.when(F.col("before"), tier("before")).alias("tier_before"), F.when(F.col("after"), tier("after")).alias("tier_after"),
    )


def report_changes(revised: DataFrame) -> DataFrame:
    """``day, seq`` and by how much that batch changed the day's number of users in each tier."""
    latest = lambda when: F.max(F.when(F.col(when), F.struct("end", "start", F.col(f"tier_{when}").alias("tier"))))["tier"]
    days = revised.groupBy("user", "seq", "day").agg(latest("before").alias("was"), latest("after").alias("is"))
    moved = days.where(~F.col("was").eqNullSafe(F.col("is")))
    return moved.groupBy("day", "seq").agg(
        *[(F.count_if(F.col("is") == tier) - F.count_if(F.col("was") == tier)).alias(c) for tier, c in zip(TIERS, TIER_COLUMNS)]
    )


class IncrementalSessions:
    """A session table and daily report kept equal to a full recomputation over every batch merged so far."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folder: str | None = None
        self._commits: list | None = None

    # --- records --------------------------------------------------------------

    def _records(self, path: str, schema: str) -> list:
        """The rows of a folder of records, which is made when it does not exist yet."""
        self.spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(f"{path}/attempt=none")
        return self.spark.read.schema(schema).parquet(path).select(*StructType.fromDDL(schema).names).collect()

    def _write_records(self, path: str, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(path)

    def folder(self) -> str:
        """The folder of the current generation."""
        if self._folder is None:
            generations = self._records(f"{self.root}/generations", GENERATION_SCHEMA)
            self._folder = f"{self.root}/{max(generations).folder if generations else 'generation-0'}"
        return self._folder

    def commits(self) -> list:
        """``batch_id, seq, attempt, reported`` of every merged batch, in the order applied."""
        if self._commits is None:
            self._commits = sorted(self._records(f"{self.folder()}/commits", COMMIT_SCHEMA), key=lambda r: r.seq)
        return list(self._commits)

    def committed_batches(self) -> set[str]:
        return {c.batch_id for c in self.commits()}

    def attempts(self) -> list[str]:
        """The attempts that the next merge reads: one per merge since the last compaction, and that compaction's."""
        return sorted({c.attempt for c in self.commits()})

    def unreported(self) -> int:
        """The first batch whose changes are not in the stored report."""
        return max((c.seq + 1 for c in self.commits() if c.reported), default=0)

    # --- tables ---------------------------------------------------------------

    def _read(self, table: str, schema: str, attempts: list[str]) -> DataFrame:
        if not attempts:
            return self.spark.createDataFrame([], schema)
        base = f"{self.folder()}/{table}"
        reader = self.spark.read.schema(schema).option("basePath", base)
        return reader.parquet(*[f"{base}/attempt={a}" for a in attempts]).select(*StructType.fromDDL(schema).names)

    def versions(self, attempts: list[str] | None = None) -> DataFrame:
        return self._read("versions", VERSION_SCHEMA, self.attempts() if attempts is None else attempts)

    def _through(self, table: DataFrame, batch_id: str | None) -> DataFrame:
        """The rows of a table up to a batch, by default all."""
        if batch_id is None:
            return table
        return table.where(F.col("seq") <= next(c.seq for c in self.commits() if c.batch_id == batch_id))

    def session_table(self, batch_id: str | None = None) -> DataFrame:
        """The session table, by default the newest, else as it stood after a batch."""
        newest = self._through(self.versions(), batch_id).groupBy("user", "day").agg(F.max_by("sessions", "seq").alias("sessions"))
        return session_table(label_sessions(newest.select("user", "day", F.inline("sessions"))), extra=("cohort_status",))

    def _versions_from_first_change(self, attempts: list[str], since: int) -> DataFrame:
        """Each user's versions of the days from the first one that a batch from ``since`` on touched."""
        versions = self.versions(attempts)
        if not since:
            return versions
        first = versions.where(F.col("seq") >= since).groupBy(F.col("user").alias("who")).agg(F.min("day").alias("since_day"))
        earliest = first.agg(F.min("since_day")).first()[0]
        same_user = F.col("user").eqNullSafe(F.col("who")) & (F.col("day") >= F.col("since_day"))
        return versions.where(F.col("day") >= F.lit(earliest)).join(first, same_user, "left_semi")

    def _reported_attempts(self) -> list[str]:
        return sorted({c.attempt for c in self.commits() if c.reported})

    def _stored_report(self) -> DataFrame:
        return self._read("report", REPORT_SCHEMA, self._reported_attempts())

    def report(self, batch_id: str | None = None) -> DataFrame:
        """The daily tier report, by default the newest, else as it stood after a batch."""
        changes = self._stored_report()
        if self.unreported() < len(self.commits()):
            changes = changes.unionByName(report_changes(revised_sessions(self.versions(), self.unreported())))
        days = self._through(changes, batch_id).groupBy("day").agg(*[F.sum(c).cast("int").alias(c) for c in TIER_COLUMNS])
        return days.select(day_to_date(F.col("day")).alias("date"), *TIER_COLUMNS).orderBy("date")

    def changes(self, since: int = 0) -> DataFrame:
        """What each batch did to the session table.

        One row per batch, user and session start that differ: ``change`` is
        ``insert``, ``update`` or ``delete``, and the last three columns hold
        the new values.  Applied in order, the rows build the session table.
        """
        values = lambda when: F.max(F.when(F.col(when), F.struct("end", "hours", F.col(f"tier_{when}").alias("tier"))))
        rows = revised_sessions(self.versions(), since).groupBy("user", "seq", "start").agg(values("before").alias("was"), values("after").alias("is"))
        batches = self.spark.createDataFrame([(c.seq, c.batch_id) for c in self.commits()], "seq bigint, batch_id string")
        # One short row per batch, never more than the commit records just read.
        named = rows.where(~F.col("was").eqNullSafe(F.col("is"))).join(F.broadcast(batches), "seq")
        return named.select(
            "batch_id",
            "user",
            to_timestamp(F.col("start")).alias("session_start_timestamp"),
            F.when(F.col("was").isNull(), "insert").when(F.col("is").isNull(), "delete").otherwise("update").alias("change"),
            to_timestamp(F.col("is.end")).alias("session_end_timestamp"),
            F.col("is.hours").alias("session_active_time"),
            F.col("is.tier").alias("cohort_status"),
        )

    # --- writing --------------------------------------------------------------

    def _write_times(self, times: DataFrame, path: str) -> None:
        # A day is in one file, or more when it is too large for one task.
        times.hint("rebalance", F.col("day")).sortWithinPartitions("day").write.mode("errorifexists").parquet(path)

    def merge(self, batch_id: str, rows: DataFrame, user_col: str = "user", time_col: str = "event_timestamp", report: bool = True) -> bool:
        """Apply one batch of events.  Returns False, and changes nothing, when it is committed already."""
        return self.merge_batches([batch_id], event_times(rows, user_col, time_col).withColumn("batch_id", F.lit(batch_id)), report)

    def merge_batches(self, batch_ids: list[str], times: DataFrame, report: bool = True) -> bool:
        """Apply several batches at once, in the order of ``batch_ids``.

        ``times`` has ``user, t, day`` and the ``batch_id`` of each event.
        The state after every one of the batches is kept.  Batches that are
        committed already are skipped; returns False when none was left.
        """
        commits = self.commits()
        done = {c.batch_id for c in commits}
        new = [(b, len(commits) + i) for i, b in enumerate(b for b in dict.fromkeys(batch_ids) if b not in done)]
        if not new:
            return False
        attempt = uuid.uuid4().hex
        numbers = self.spark.createDataFrame(new, "batch_id string, seq bigint")
        # As small as the list of ids it is made from.
        first = times.join(F.broadcast(numbers), "batch_id").groupBy("user", "day", "t").agg(F.min("seq").alias("seq"))
        self._write_times(first, f"{self.folder()}/times/attempt={attempt}")

        known = arrived = self._read("times", TIMES_SCHEMA, [attempt])
        count = arrived.count()
        if commits:
            # At most one number per calendar day, so that only those days' times are read.
            days = [r.day for r in arrived.select("day").distinct().collect()]
            touched = arrived.select(F.col("user").alias("who"), F.col("day").alias("on")).distinct()
            same_user_day = F.col("user").eqNullSafe(F.col("who")) & (F.col("day") == F.col("on"))
            stored = self._read("times", TIMES_SCHEMA, self.attempts()).where(F.col("day").isin(days))
            known = stored.join(touched, same_user_day, "left_semi").unionByName(arrived)
            count += stored.count()
        known = spread_rows(known, count, "user", "day")
        if len(new) == 1:  # one version of each user-day, from all of its times
            sessions = sessions_of_times(known).withColumn("seq", F.lit(len(commits)).cast("bigint"))
        else:
            sessions = sessions_after_batches(known, since=len(commits))
        versions = sessions.groupBy("user", "day", "seq").agg(F.sort_array(F.collect_list(F.struct("start", "end", "hours"))).alias("sessions"))
        versions.write.mode("errorifexists").parquet(f"{self.folder()}/versions/attempt={attempt}")

        if report:
            since = self.unreported()
            versions = self._versions_from_first_change(self.attempts() + [attempt], since)
            totals = total_changes(counted_versions(versions)).where(F.col("seq") >= since)
            totals.write.mode("errorifexists").parquet(f"{self.folder()}/totals/attempt={attempt}")
            totals = self._read("totals", TOTALS_SCHEMA, self._reported_attempts() + [attempt])
            changes = report_changes(revised_sessions(versions, since, totals))
            changes.coalesce(1).write.mode("errorifexists").parquet(f"{self.folder()}/report/attempt={attempt}")
        self._write_records(f"{self.folder()}/commits/attempt={attempt}", [(b, seq, attempt, report) for b, seq in new], COMMIT_SCHEMA)
        self._commits = None
        return True

    def compact(self) -> None:
        """Copy the current generation into one attempt of a new generation, then make that the current one."""
        commits, attempts = self.commits(), self.attempts()
        number = len(self._records(f"{self.root}/generations", GENERATION_SCHEMA)) + 1
        name, attempt = f"generation-{number}-{uuid.uuid4().hex[:8]}", "compacted"
        folder = f"{self.root}/{name}"
        self._write_times(self._read("times", TIMES_SCHEMA, attempts), f"{folder}/times/attempt={attempt}")
        self.versions().write.mode("errorifexists").parquet(f"{folder}/versions/attempt={attempt}")
        self._stored_report().coalesce(1).write.mode("errorifexists").parquet(f"{folder}/report/attempt={attempt}")
        totals = self._read("totals", TOTALS_SCHEMA, self._reported_attempts())
        totals.write.mode("errorifexists").parquet(f"{folder}/totals/attempt={attempt}")
        self._write_records(f"{folder}/commits/attempt={attempt}", [(c.batch_id, c.seq, attempt, c.reported) for c in commits], COMMIT_SCHEMA)
        self._write_records(f"{self.root}/generations/attempt={number}", [(number, name)], GENERATION_SCHEMA)
        self._folder = self._commits = None


def ingest_day(rows: DataFrame) -> Column:
    return utc_date(epoch_millis(rows["ingested_at"], rows.schema["ingested_at"].dataType))


def merge_by_ingest_date(
    spark: SparkSession, events: DataFrame, root: str, report: bool = True, dates_per_merge: int | None = None
) -> IncrementalSessions:
    """Apply the rows of each UTC date of ``ingested_at`` as a batch, resuming after the last committed date.

    Pending dates are merged together, or ``dates_per_merge`` at a time; the
    state after each date is kept either way.
    """
    table = IncrementalSessions(spark, root)
    times = event_times(events.withColumn("batch_id", ingest_day(events).cast("string")), extra=("batch_id",))
    done = table.committed_batches()
    pending = [r.batch_id for r in times.select("batch_id").distinct().orderBy("batch_id").collect() if r.batch_id not in done]
    step = dates_per_merge or max(len(pending), 1)
    for i in range(0, len(pending), step):
        group = pending[i : i + step]
        table.merge_batches(group, times.where(F.col("batch_id").between(group[0], group[-1])), report)
    return table


def incremental_session_merge_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "incremental_session_merge")
    return merge_by_ingest_date(spark, usage_events(spark, folder), root, report=False).session_table()


def incremental_daily_report_upsert_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "incremental_daily_report_upsert")
    return merge_by_ingest_date(spark, usage_events(spark, folder), root).report()


def session_change_feed_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """What each date's arrivals changed in the session table."""
    root = new_run_folder(spark, "session_change_feed")
    changes = merge_by_ingest_date(spark, usage_events(spark, folder), root, report=False).changes()
    return changes.select(F.col("batch_id").cast("date").alias("ingest_date"), *changes.columns[1:])


def session_table_compaction_from_tables(spark: SparkSession, folder: str, dates_per_merge: int = 120) -> DataFrame:
    """The session table after several merges, a compaction, and a last merge into the compacted storage."""
    root = new_run_folder(spark, "session_table_compaction")
    events = usage_events(spark, folder)
    last = events.select(ingest_day(events).alias("d")).agg(F.max("d")).first()[0]
    earlier = events.where(ingest_day(events) < F.lit(last))
    merge_by_ingest_date(spark, earlier, root, report=False, dates_per_merge=dates_per_merge).compact()
    return merge_by_ingest_date(spark, events, root, report=False).session_table()
