"""Continuous sessionization and daily tier report over an arriving event stream.

Each micro-batch, whatever its size, is merged into the persistent session
table of :mod:`tiercast.plans.incremental`: only the user-days it touches are
re-sessionized, later tiers of the touched users are revised, and the
changed report dates are upserted.  Late rows are never dropped.  The
stream's checkpoint records progress; the merge's commit records make a
replayed epoch a no-op, so a restart neither loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiercast.plans.incremental import IncrementalSessions


def start_session_stream(
    events: DataFrame, state_root: str, checkpoint: str, report: bool = False, available_now: bool = True
) -> tuple[StreamingQuery, IncrementalSessions]:
    """Start the stream; returns the query and the table it maintains."""
    table = IncrementalSessions(events.sparkSession, state_root)

    def apply(batch: DataFrame, epoch: int) -> None:
        table.merge(f"epoch-{epoch:010d}", batch, report=report)

    writer = events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), table
