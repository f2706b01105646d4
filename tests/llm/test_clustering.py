"""Clustering against plain Python, on small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np

from ledgerfeed.llm.clustering import cluster_vectors, nearest
from pyspark.sql import functions as F


def test_nearest_centroid_with_ties():
    rng = np.random.default_rng(1)
    for count, size in [(1, 3), (2, 1), (9, 4), (60, 16)]:
        centroids = rng.integers(-20, 20, (count, size))
        centroids[count // 2] = centroids[0]  # the smaller number wins
        vectors = np.concatenate([rng.integers(-30, 30, (500, size)), centroids, np.full((1, size), 1 << 27), np.full((1, size), -(1 << 27))])
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
        cluster, distance = nearest(vectors, centroids)
        assert cluster.tolist() == distances.argmin(1).tolist()
        assert distance.tolist() == distances.min(1).tolist()


def _clusters(rows: list[tuple], clusters: int, rounds: int, scale: int) -> dict:
    """Id: (cluster, distance, cluster inertia, inertia, centroid)."""
    good = [(i, [math.floor(scale * x) for x in v]) for i, v, *_ in rows if v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(good)[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in good]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(good, found) if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    return {
        i: (c, d, sum(e for e, n in found if n == c), sum(e for e, _ in found), centroids[c])
        for (i, _), (d, c) in zip(good, found)
    }


def test_clusters(spark):
    rng = random.Random(5)
    made = [(i, [rng.gauss(3 * (i % 4), 1) for _ in range(3)], "x") for i in range(300)]
    made += [(i, made[0][1], "x") for i in range(300, 320)]  # repeated vectors
    made += [(400, None, "x"), (401, [1.0], "x"), (402, [1.0, None, 2.0], "x"), (403, [1.0, math.nan, 2.0], "x"), (404, [math.inf, 0.0, 0.0], "x"), (405, [], "x")]
    table = spark.createDataFrame(made, "id long, v array<double>, Cluster string").withColumn("row", F.lit(1)).withColumn("first", F.lit(2))
    for clusters, rounds in [(5, 4), (1, 1), (3, 0)]:
        found = cluster_vectors(table, "v", F.col("id"), clusters, rounds, size=3, scale=16)
        assert found.columns == ["id", "v", "row", "first", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
        assert {r.id: tuple(r)[4:] for r in found.collect()} == _clusters(made, clusters, rounds, 16)
    assert cluster_vectors(table.limit(0), "v", F.col("id"), size=3).count() == 0
    assert {r.cluster for r in cluster_vectors(table.where("id in (1, 2)"), "v", F.col("id"), 5, 2, size=3).collect()} == {0, 1}
