"""Prepare a document table for training: filter, deduplicate, mask and pack.

``STAGES`` lists each step's name and function.  A function takes the session,
the documents its predecessor kept and the folder of the other tables, and
returns the documents it keeps; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiercast.llm.ngram_join import one_document_per_group
from tiercast.llm.packing import pack_documents, read_ranks
from tiercast.llm.private_data import without_private_data
from tiercast.llm.quality_rules import passing_documents
from tiercast.llm.toxicity_chain import without_toxic_documents
from tiercast.runtime import new_run_folder
from tiercast.sources.tables import read_table


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every token of ``docs`` in a training sequence."""
    return pack_documents(docs, read_ranks())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("quality_rules", passing_documents),
    ("near_duplicates", one_document_per_group),
    ("private_data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again, so a lost executor repeats one stage at most."""
    root = new_run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
