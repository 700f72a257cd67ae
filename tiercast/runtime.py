"""Session settings and the shared folder for tables a job writes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK = 250_000
ROWS_WORTH_A_TASK = 10_000

# Settings the jobs are tuned for: UTC days, adaptive execution with skew
# handling, and shuffle partitions sized by the cluster rather than the default 200.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs checkpoint and write their tables beneath it, so that results
    survive the loss of any executor.  On a cluster it must be set.  A
    local-mode session without one (a laptop or a test run) gets a fresh
    temporary folder, which is then also used for ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for job outputs")
        value = tempfile.mkdtemp(prefix="tiercast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tiercast/{job}/run-{uuid.uuid4().hex}"


def spread_rows(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows`` hash-partitioned by ``keys`` into tasks of at most about ``ROWS_PER_TASK`` rows.

    ``count`` is the number of rows or a bound on it.  Adaptive execution sizes
    tasks by compressed bytes, which for short, similar rows can be many
    millions of rows, all sorted in one task's memory.
    """
    busy = min(rows.sparkSession.sparkContext.defaultParallelism, count // ROWS_WORTH_A_TASK)
    return rows.repartition(max(1, busy, -(-count // ROWS_PER_TASK)), *keys)
