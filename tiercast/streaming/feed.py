"""Streaming ingest of the landing feed.

Lines are deduplicated on (source_file, line_number) in the state store, so
a file delivered twice is taken once; each epoch writes its typed events and
its quarantined lines as two committed outputs.  Real landing files can be
read with :func:`landing_file_lines`, which keeps each line's file and number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiercast.functions.text import csv_fields
from tiercast.sources.feed import event_feed_rejects, load_event_feed
from tiercast.streaming.epochs import EpochTable

EVENT_SCHEMA = "source_file string, line_number int, user string, event_timestamp timestamp, event_type string, device string"
REJECT_SCHEMA = "source_file string, line_number int, raw_event_timestamp string, user string, reason string"


def landing_file_lines(spark: SparkSession, path: str, source_pattern: str = r"(landing/.*)$", stream: bool = True) -> DataFrame:
    """Lines of headed comma-separated landing files as ``source_file, line_number`` plus one
    text column per header field, bound by the header's names.

    Each file is read whole (landing files are bounded part files) so that
    line numbers are exact; ``source_file`` is the part of the path matched
    by ``source_pattern``.
    """
    reader = spark.readStream if stream else spark.read
    files = reader.format("text").option("wholetext", True).option("recursiveFileLookup", True).load(path)
    files = files.select(F.regexp_extract(F.col("_metadata.file_path"), source_pattern, 1).alias("source_file"), "value")
    lines = files.select("source_file", F.split(F.col("value"), "\r?\n").alias("lines"))
    header = csv_fields(F.element_at("lines", 1))
    exploded = lines.select("source_file", header.alias("header"), F.posexplode("lines").alias("pos", "line"))
    body = exploded.where((F.col("pos") > 0) & (F.col("line") != "")).withColumn("fields", csv_fields(F.col("line")))

    def field(name: str) -> Column:
        # Null where the header lacks the name or the line ends before it.
        return F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)

    return body.select(
        "source_file",
        (F.col("pos") + 1).cast("int").alias("line_number"),
        *[field(n).alias(n) for n in ("event_timestamp", "event_type", "user", "device", "client_note")],
    )


def start_feed_stream(lines: DataFrame, output_root: str, checkpoint: str) -> tuple[StreamingQuery, EpochTable, EpochTable]:
    spark = lines.sparkSession
    events = EpochTable(spark, f"{output_root}/events", EVENT_SCHEMA)
    rejects = EpochTable(spark, f"{output_root}/quarantine", REJECT_SCHEMA)
    unique = lines.dropDuplicates(["source_file", "line_number"])

    def apply(batch: DataFrame, epoch: int) -> None:
        if not events.is_committed(epoch):
            events.append(epoch, load_event_feed(batch))
        if not rejects.is_committed(epoch):
            rejects.append(epoch, event_feed_rejects(batch))

    query = unique.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    return query, events, rejects
