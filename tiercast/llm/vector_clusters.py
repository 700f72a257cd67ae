"""Exact k-means on whole-number vectors from kept dot products.

The squared distance of a vector ``v`` to a centroid ``c`` is ``v.v - 2 v.c +
c.c``.  The dot products ``v.c`` are stored beside each vector.  When a
centroid moves, only the components that changed are multiplied again and
added to them; late rounds, in which few components move, cost little.  All
sums are of whole numbers, so results do not depend on partitions or order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.runtime import new_run_folder
from tiercast.sources.tables import read_table

# Larger components count as this, so that distances and sums fit 64 bits.
LARGEST = 1 << 27


class Clusters(NamedTuple):
    """``assigned`` has ``vec_id, cluster, distance`` (squared); ``centroids`` a row per cluster."""

    assigned: DataFrame
    centroids: np.ndarray


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id, components``: the usable vectors as whole multiples of ``1 / scale``, rounded down."""
    x = F.col("embedding")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    whole = lambda v: F.floor(F.greatest(F.least(v.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST)))
    kept = vectors.where((F.size(x) == dimensions) & F.forall(x, finite))
    return kept.select(F.col("vec_id").cast("bigint"), F.transform(x, lambda v: whole(v).cast("int")).alias("components"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded id has the smallest SHA-256."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("null"))), 256)
    return np.array([r.components for r in vectors.orderBy(key, "components").limit(clusters).collect()], np.int64)


def add_changes(dots: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> None:
    """Bring the dot products up to date with the centroids' nonzero ``change``."""
    for cluster, moved in enumerate(change):
        places = np.flatnonzero(moved)
        if len(places):
            dots[:, cluster] += vectors[:, places] @ moved[places]


def matrix(column: pa.ListArray, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(dtype)


def with_dots(vectors: DataFrame, centroids: np.ndarray, change: np.ndarray) -> DataFrame:
    """Vectors with their dot products after ``change``; those without any start from zero."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            components = matrix(batch.column(1), np.int64)
            if batch.num_columns > 2:
                dots = matrix(batch.column(2), np.int64)
            else:
                dots = np.zeros((len(components), len(centroids)), np.int64)
            add_changes(dots, components, change)
            ends = np.arange(0, dots.size + 1, len(centroids), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(ends, pa.array(dots.ravel()))], ["vec_id", "components", "dots"]
            )

    return vectors.mapInArrow(update, "vec_id bigint, components array<int>, dots array<bigint>")


def nearest(batch: pa.RecordBatch, centroids: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of a batch, the number of each one's nearest centroid and its squared distance."""
    components, dots = matrix(batch.column(1), np.int64), matrix(batch.column(2), np.int64)
    add_changes(dots, components, change)
    distances = (components**2).sum(1)[:, None] - 2 * dots + (centroids**2).sum(1)
    cluster = distances.argmin(1)
    return components, cluster, distances[np.arange(len(cluster)), cluster]


def moved_centroids(state: DataFrame, centroids: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; those without vectors stay."""
    count_place = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), count_place + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                components, cluster, _ = nearest(batch, centroids, change)
                for c in np.unique(cluster):
                    members = components[cluster == c]
                    totals[c] += [*members.sum(0), len(members)]
        cluster, place = np.indices(totals.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, place, totals)], ["cluster", "place", "total"])

    sums = state.mapInArrow(add, "cluster bigint, place bigint, total bigint")
    totals = np.zeros((len(centroids), count_place + 1), np.int64)
    # One row per centroid component reaches Spark's driver.
    for cluster, place, total in sums.groupBy("cluster", "place").agg(F.sum("total")).collect():
        totals[cluster, place] = total
    counts = totals[:, count_place:]
    return np.where(counts > 0, totals[:, :count_place] // np.maximum(counts, 1), centroids)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: int = 3,
    rounds_per_table: int = 5,
) -> Clusters:
    """Assign every usable vector to one of ``clusters`` after ``rounds`` of k-means.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors of another length, or with a null or non-finite component, are
    left out.  Equal distances go to the lower cluster, repeated rows count as
    often as they occur, and fewer vectors than ``clusters`` make fewer
    clusters.  Without any vector the result is empty.

    The dot products are written anew every ``rounds_per_table`` rounds; the
    rounds between add the centroid changes since then while they read.
    """
    spark = vectors.sparkSession
    root = new_run_folder(spark, "vector_clusters")
    whole = whole_vectors(vectors, dimensions, scale)
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return Clusters(spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), centroids)
    with_dots(whole, centroids, centroids).write.parquet(f"{root}/round=0")
    state, written = spark.read.parquet(f"{root}/round=0"), centroids
    for number in range(1, rounds + 1):
        centroids = moved_centroids(state, centroids, centroids - written)
        if number % rounds_per_table == 0 and number < rounds:
            with_dots(state, centroids, centroids - written).write.parquet(f"{root}/round={number}")
            state, written = spark.read.parquet(f"{root}/round={number}"), centroids

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = nearest(batch, centroids, centroids - written)
                columns = [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = state.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")
    return Clusters(assigned, centroids)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable vector of ``embeddings``, with the clusters' spread and centroids."""
    assigned, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    spread = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    named = [
        (c, spread.get(c, 0), sum(spread.values()), hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
        for c, row in enumerate(centroids.tolist())
    ]
    about = spark.createDataFrame(named, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row per cluster, so the broadcast does not grow with the data.
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
