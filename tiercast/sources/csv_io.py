"""Headed comma-separated files: reading event files and writing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.text import csv_field


def read_text_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A headed CSV file or folder with every field as text.

    ``columns`` names the fields of files whose order is known, which also
    reads a table without any row.

    Types are never inferred (inference merges ``007`` with ``7`` and costs a
    pass), so callers bind the fields they need by name and type them.
    """
    reader = spark.read.schema(", ".join(f"`{c}` string" for c in columns)) if columns else spark.read
    return (
        reader.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_lines(df: DataFrame, fields: list[Column]) -> DataFrame:
    """One ``line`` per row: the fields formatted and joined by commas."""
    return df.select(F.concat_ws(",", *[csv_field(f) for f in fields]).alias("line"), *df.columns)


def write_single_csv(lines: DataFrame, header: list[str], path: str, order: list[str]) -> None:
    """Write ``line`` rows as exactly one headed text file under ``path``.

    One file means one writing task; the rows are range-sorted by ``order``
    inside it, after the header.  ``path`` must not exist yet.
    """
    head = lines.sparkSession.createDataFrame([(",".join(header),)], "line string").select(
        F.lit(0).alias("_k"), "line", *[F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in order]
    )
    body = lines.select(F.lit(1).alias("_k"), "line", *order)
    single = head.unionByName(body).repartition(1).sortWithinPartitions("_k", *order)
    single.select("line").write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_csv_parts(lines: DataFrame, header: list[str], path: str) -> None:
    """Write ``line`` rows as headed text files, one per partition, in the partitions' order.

    ``path`` must not exist yet.  Without any rows no header is written.
    """
    # The lower 33 bits of this id count the rows of a partition.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    headed = F.when(first, F.concat(F.lit(",".join(header) + "\n"), F.col("line"))).otherwise(F.col("line"))
    lines.select(headed.alias("line")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """The data lines of a written single-file table, without its header."""
    text = spark.read.option("lineSep", "\n").text(path)
    return text.where(F.col("value") != ",".join(header)).select(F.col("value").alias("line"))
