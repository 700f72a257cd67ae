"""Exactly-once outputs of ``foreachBatch``: one folder per epoch attempt, published by a
commit record written last.

A replayed epoch (after a restart) finds its commit and is skipped; an
attempt that died before committing leaves a folder no reader looks at.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("epoch", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("high_water", T.TimestampType()),
    ]
)


class EpochTable:
    """An append-only table fed one epoch at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: str | T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._commits: list[dict] | None = None

    def commits(self) -> list[dict]:
        if self._commits is None:
            try:
                commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
                rows = commits.select(*COMMIT_SCHEMA.fieldNames()).collect()
                self._commits = sorted((r.asDict() for r in rows), key=lambda r: r["epoch"])
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                self._commits = []
        return list(self._commits)

    def is_committed(self, epoch: int) -> bool:
        return any(c["epoch"] == epoch for c in self.commits())

    def high_water(self):
        marks = [c["high_water"] for c in self.commits() if c["high_water"] is not None]
        return max(marks) if marks else None

    @staticmethod
    def new_attempt(epoch: int) -> str:
        return f"epoch-{epoch:010d}-{uuid.uuid4().hex[:8]}"

    def append(self, epoch: int, rows: DataFrame, high_water=None, attempt: str | None = None) -> None:
        """Write ``rows`` as a new attempt folder, then the commit record naming it.

        ``attempt`` (from ``new_attempt``) lets a caller write companion data
        under the same name first; the commit publishes both.
        """
        attempt = attempt or self.new_attempt(epoch)
        rows.write.mode("errorifexists").parquet(f"{self.root}/{attempt}")
        record = self.spark.createDataFrame([(epoch, attempt, high_water)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_commits/commit={attempt}")
        self.commits()
        self._commits.append({"epoch": epoch, "attempt": attempt, "high_water": high_water})

    def read(self) -> DataFrame:
        paths = [f"{self.root}/{c['attempt']}" for c in self.commits()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
