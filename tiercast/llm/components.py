"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tiercast.runtime import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges`` (``a``, ``b``).

    Each pass first hangs every node's larger neighbours on its smallest one
    and then does the same for the smaller neighbours, so a hub never sends
    more rows than it has edges.  Passes are checkpointed; their number grows
    with the logarithm of the component size.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    seen = None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        smallest = F.least("u", F.min("v").over(W.partitionBy("u")))
        large = both.select("u", "v", smallest.alias("m")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = F.min("v").over(W.partitionBy("u"))
        small = large.select("u", "v", smallest.alias("m"))
        small = small.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")).distinct()
        pairs = small.checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    # Every node but the smallest of its component now points at that one.
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(pairs.select("v", "v").distinct())
