import hashlib
import math
import random

from tiercast.llm.vector_clusters import cluster_vectors


def clustered(vectors, clusters, rounds, dimensions, seed):
    """Plain k-means over lists of whole numbers."""
    kept = [
        (i, [math.floor(1024 * x) for x in v])
        for i, v in vectors
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v), []).append(v)
        centroids = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if c in groups else old for c, old in enumerate(centroids)]
    return sorted((i, nearest(v), distance(v, centroids[nearest(v)])) for i, v in kept), centroids


def test_equal_to_plain_k_means(spark):
    rng = random.Random(4)
    vectors = [(i, [rng.gauss(i % 3, 0.5) for _ in range(6)]) for i in range(400)]
    vectors += [(500 + i, v) for i, v in enumerate([None, [], [1.0] * 5, [1.0] * 7, [None] * 6, [1.0] * 5 + [math.nan], [math.inf] + [0.0] * 5])]
    vectors += [(600, [0.5] * 6), (600, [0.5] * 6), (601, [0.5] * 6)]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id bigint, embedding array<double>, cluster string").repartition(4)
    for rounds, every in ((0, 5), (1, 1), (7, 3)):
        assigned, centroids = cluster_vectors(table, clusters=5, rounds=rounds, dimensions=6, rounds_per_table=every)
        rows, expected = clustered(vectors, 5, rounds, 6, 3)
        assert centroids.tolist() == expected
        assert sorted((r.vec_id, r.cluster, r.distance) for r in assigned.collect()) == rows


def test_few_huge_and_no_vectors(spark):
    kind = "vec_id bigint, embedding array<double>"
    few = spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.0, 0.0])], kind)
    assert sorted(r.distance for r in cluster_vectors(few, dimensions=2, rounds=2).assigned.collect()) == [0, 0]
    assert cluster_vectors(few.limit(0), dimensions=2).assigned.count() == 0
