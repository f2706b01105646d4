"""Cluster vectors around centroids (k-means) in exact integer arithmetic, so that every run gives the same result.

The nearest centroid is found by an equal-average equal-variance search. Centroids are sorted by
the mean of their components, and each vector looks outward from its own mean. Two vectors are at least as far apart as
their means, and as their means and deviations together, so most centroids are ruled out by two numbers.
"""

from __future__ import annotations

import collections
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfeed.llm.corpus import without
from ledgerfeed.session import ship_package, write_and_read

LARGEST = 1 << 27  # of a component as an integer; squared distances of up to 128 components then fit into 64 bits
BATCH = 4096
COUNT, INERTIA = -1, -2  # places of a cluster's number of vectors and summed distances among its totals


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (ties: the smaller number) and the squared distance."""
    size = vectors.shape[1]
    order = np.argsort(centroids.sum(1), kind="stable")
    sums, own = centroids.sum(1)[order].astype(float), vectors.sum(1).astype(float)
    spread = np.linalg.norm(centroids[order] - sums[:, None] / size, axis=1)
    own_spread = np.linalg.norm(vectors - own[:, None] / size, axis=1)
    sums = np.concatenate([sums, [np.inf, -np.inf]])  # beyond the last and, as number -1, before the first
    best, cluster = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), -1)
    above = np.searchsorted(sums[:-2], own)
    below = above - 1
    row = np.arange(len(vectors))
    while len(row):
        up, down = sums[above[row]] - own[row], own[row] - sums[below[row]]
        least = np.minimum(up, down) ** 2 / size
        # The bounds are rounded, distances are whole numbers: only a clearly greater bound rules a centroid out.
        row, up, down, least = (a[least * (1 - 1e-9) - 1 <= best[row]] for a in (row, up, down, least))
        row, up, down, least = (a[np.isfinite(least)] for a in (row, up, down, least))
        at = np.where(up < down, above[row], below[row])
        above[row[up < down]] += 1
        below[row[up >= down]] -= 1
        close = (least + (own_spread[row] - spread[at]) ** 2) * (1 - 1e-9) - 1 <= best[row]
        i, number = row[close], order[at[close]]
        distance = np.square(vectors[i] - centroids[number]).sum(1)
        better = (distance < best[i]) | ((distance == best[i]) & (number < cluster[i]))
        best[i[better]], cluster[i[better]] = distance[better], number[better]
    return cluster, best


def _integers(size: int, scale: int):
    """Keep the rows whose vector has ``size`` finite components, and give these as integers."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = batch.column("vector")
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(vector), size), False))
            values = batch.column("vector").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
            good = np.isfinite(values).all(1)  # nulls have become NaN
            whole = np.floor(values[good] * scale)
            if (np.abs(whole) > LARGEST).any():
                raise ValueError(f"a vector has a component beyond {LARGEST // scale}")
            whole = pa.ListArray.from_arrays(np.arange(0, whole.size + 1, size, dtype=np.int32), whole.astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("row").filter(pa.array(good)), whole], ["row", "vector"])

    return convert


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size).astype(np.int64)


def _totals(centroids: np.ndarray):
    """Count, summed distance and summed components of each cluster, over all batches of a task."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = centroids.shape[1]
        totals: dict[int, np.ndarray] = collections.defaultdict(lambda: np.zeros(size + 2, np.int64))
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                vectors = _matrix(batch.column("vector").slice(start, BATCH), size)
                cluster, distance = nearest(vectors, centroids)
                for c in np.unique(cluster).tolist():
                    own = cluster == c
                    totals[c] += np.concatenate([vectors[own].sum(0), [distance[own].sum(), own.sum()]])
        for c, total in totals.items():
            places = np.r_[0:size, INERTIA, COUNT]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size + 2, c)), pa.array(places), pa.array(total)], ["cluster", "place", "total"])

    return add_up


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                cluster, distance = nearest(_matrix(part.column("vector"), centroids.shape[1]), centroids)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["row", "cluster", "distance"])

    return assign


def cluster_vectors(vectors: DataFrame, vector: str, first: Column, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` rounds of k-means.

    A component x counts as the integer floor(``scale`` * x). Rows whose ``vector`` is null, has not exactly ``size`` components, or
    holds a null or a value that is not finite are left out. Centroids 0, 1, ... start as the
    vectors that come first by ``first`` (ties: by the vector itself). In each round a centroid becomes the rounded-down mean of
    its vectors; one without vectors stays. Repeated rows count each time. Fewer rows than ``clusters`` give
    fewer centroids, and an empty table gives an empty result. Components beyond 2^27 / ``scale`` are an error.

    Added columns: ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all
    vectors) and ``centroid``. Columns of ``vectors`` with these names give way.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rest = without(vectors, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
    rows = vectors.select(
        F.struct(F.struct(*[F.col(f"`{c}`") for c in rest.columns]).alias("kept"), first.alias("first")).alias("row"), F.col(f"`{vector}`").alias("vector")
    )
    kept = T.StructType([rows.schema["row"], T.StructField("vector", T.ArrayType(T.IntegerType()))])
    stored = write_and_read(rows.mapInArrow(_integers(size, scale), kept).select("row.*", "vector"), "vectors")
    centroids = np.array([r.vector for r in stored.select("first", "vector").orderBy("first", "vector").limit(clusters).collect()], np.int64).reshape(-1, size)

    def totals() -> dict[int, dict[int, int]]:
        """Of each cluster with vectors. The driver gets ``clusters`` * (``size`` + 2) numbers."""
        found = stored.select("vector").mapInArrow(_totals(centroids), "cluster long, place long, total long")
        of: dict[int, dict[int, int]] = collections.defaultdict(dict)
        for r in found.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
            of[r.cluster][r.place] = r.total
        return of

    for _ in range(rounds):
        for c, total in totals().items():
            centroids[c] = [total[i] // total[COUNT] for i in range(size)]
    inertia = {c: total[INERTIA] for c, total in totals().items()}
    summary = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), centroids[c].tolist()) for c in range(len(centroids))],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    schema = T.StructType([T.StructField("row", stored.schema["kept"].dataType), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    found = stored.select(F.col("kept").alias("row"), "vector").mapInArrow(_assign(centroids), schema)
    return found.join(F.broadcast(summary), "cluster").select("row.*", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
