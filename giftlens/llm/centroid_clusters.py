"""Clusters of vectors around centroids, exact to the last unit.

The nearest centroid is found by the threshold algorithm. For each dimension the
centroids stand in a list sorted by their value there, and the lists are walked
outward from the vector's own value, one entry of each at a time. A centroid that turns up
is measured exactly. One that has not turned up yet is in every dimension at least
as far away as the last entry taken, so the walk ends once the squares of these
frontier distances add up to more than the best distance found. An equal sum goes on, as a
centroid with a smaller number might still tie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.llm.staging import read, stage
from giftlens.llm.whole_vectors import SUMS, Sums, all_finite, floor_means, whole

CLUSTERS = 16
ROUNDS = 3
LENGTH = 64
SCALE = 64
SEED = 1
#: Vectors walked at once; bounds the memory of a task.
BLOCK = 4096

_FAR = np.int64(1) << 28


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest row of ``centroids`` for each of ``points``, and its squared distance. Ties go to the smaller number."""
    n, dims = points.shape
    k = len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.pad(np.take_along_axis(centroids, order, 0), ((1, 1), (0, 0)))
    order = np.pad(order, ((1, 1), (0, 0)))
    across = np.arange(dims)
    below = np.stack([np.searchsorted(lists[1 : k + 1, d], points[:, d]) for d in range(dims)], axis=1)
    above = below + 1
    best, number = np.full(n, np.iinfo(np.int64).max), np.full(n, k)
    seen, walking = np.zeros((n, k), bool), np.arange(n)
    for _ in range(k):
        own, low, high = points[walking], below[walking], above[walking]
        down = np.where(low > 0, own - lists[low, across], _FAR)
        up = np.where(high <= k, lists[high, across] - own, _FAR)
        downward = down <= up
        before = seen[walking]
        seen[walking[:, None], order[np.where(downward, low, high), across]] = True
        new = seen[walking] & ~before
        for c in np.flatnonzero(new.any(0)):
            found = walking[new[:, c]]
            distance = ((points[found] - centroids[c]) ** 2).sum(1)
            closer = (distance < best[found]) | ((distance == best[found]) & (c < number[found]))
            best[found[closer]], number[found[closer]] = distance[closer], c
        below[walking], above[walking] = low - downward, high + ~downward
        frontier = (np.minimum(down, up) ** 2).sum(1)
        walking = walking[(frontier <= best[walking]) & ~seen[walking].all(1)]
        if not len(walking):
            break
    return number, best


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int):
    for batch in batches:
        for first in range(0, len(batch), BLOCK):
            part = batch.slice(first, BLOCK)
            points = whole(part["vector"], scale)
            yield part, points, *nearest_centroids(points, centroids)


def _sums(centroids: np.ndarray, scale: int):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Sums(*centroids.shape)
        for _, points, number, _ in _assigned(batches, centroids, scale):
            total.add(number, points)
        yield from total.rows()

    return sums


def _places(centroids: np.ndarray, scale: int):
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, number, distance in _assigned(batches, centroids, scale):
            yield pa.RecordBatch.from_arrays([part["key"], pa.array(number, pa.int32()), pa.array(distance, pa.int64())], ["key", "cluster", "distance"])

    return places


def _usable(vectors: DataFrame, key: str, vector: str, length: int) -> DataFrame:
    sound = vectors.filter((F.size(vector) == length) & all_finite(vector))
    return stage(sound.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vectors-to-cluster")


def learn_centroids(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = SEED) -> np.ndarray:
    """Centroids of the vectors in ``rows`` (``key``, ``vector``) after ``rounds`` of assigning and averaging.

    They start as the vectors whose keys have the smallest SHA-256 after ``seed`` and
    a colon. Rows with equal keys follow the order of their vectors; those without a key come last.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow()["vector"]
    centroids = whole(first, scale)
    for _ in range(rounds if len(centroids) else 0):
        for number, mean in floor_means(rows.mapInArrow(_sums(centroids.copy(), scale), SUMS)).items():
            centroids[number] = mean
    return centroids


def cluster_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS, length: int = LENGTH,
    scale: int = SCALE, seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """``key``, ``cluster`` and squared ``distance`` of every vector, and the centroids.

    Components count as ``floor(scale * x)``. Vectors of another length than ``length``, null ones and those with
    a component that is null or not finite take no part; repeated rows each do. Fewer vectors
    than ``clusters`` give as many centroids as there are vectors, and an empty table gives none. Other columns are not looked at.
    """
    rows = _usable(vectors, key, vector, length)
    centroids = learn_centroids(rows, clusters, rounds, scale, seed)
    kind = vectors.schema[key].dataType.simpleString()
    placed = rows.mapInArrow(_places(centroids, scale), f"key {kind}, cluster int, distance long")
    return placed.select(F.col("key").alias(key), "cluster", "distance"), centroids


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every stored vector, how tight each cluster and the whole are, and a digest of each centroid."""
    placed, centroids = cluster_vectors(read(spark, data_dir, "embeddings", "vec_id", "embedding"))
    placed = stage(placed, "clustered-vectors")
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(number, inertia.get(number, 0), sum(inertia.values()), digest) for number, digest in enumerate(digests)]
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster, whatever the size of the data.
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
