"""Streaming deduplication of event deliveries.

The ids seen so far are those in the committed output, so state and output
are one record: an event counts as seen exactly when it has been passed on,
however often the stream stops.  An epoch reduces its rows to the earliest
delivery of each event and appends those whose id no earlier epoch has, so a
re-delivery weeks later is still recognised.  Of earlier epochs it reads the
ids alone, and no executor holds rows between epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiercast.operators.dedup import first_deliveries
from tiercast.streaming.epochs import EpochTable


def start_dedup_stream(events: DataFrame, output_root: str, checkpoint: str) -> tuple[StreamingQuery, EpochTable]:
    table = EpochTable(events.sparkSession, output_root, events.schema)

    def apply(batch: DataFrame, epoch: int) -> None:
        if table.is_committed(epoch):
            return
        seen = table.read().select("event_id")
        fresh = first_deliveries(batch).join(seen, "event_id", "left_anti")
        # Rows without an id are one event, which the join does not find.
        fresh = fresh.where(F.col("event_id").isNotNull() | ~seen.where("event_id is null").exists())
        table.append(epoch, fresh.select(*events.columns))

    query = (
        events.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query, table
