"""Vectors as whole numbers, and exact means of groups of them.

Sums of whole numbers come out the same in any order, so clusters and codebooks
made from them don't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole components must be smaller than this, or squared distances leave 64 bits.
LARGEST = 1 << 27

SUMS = "group int, n long, sums array<long>"


def all_finite(vector: str) -> Column:
    """True where no component of ``vector`` is null, infinite or no number; null for a null vector."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole(vectors: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, a row for each vector; all have one length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.floor(flat * scale)
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"components of {LARGEST // scale} and more are too large to measure in whole numbers")
    return scaled.astype(np.int64).reshape(len(vectors), len(flat) // max(1, len(vectors)))


class Sums:
    """Counts and component sums of numbered groups, gathered over the batches of a task."""

    def __init__(self, groups: int, width: int):
        self.n, self.sums = np.zeros(groups, np.int64), np.zeros((groups, width), np.int64)

    def add(self, groups: np.ndarray, values: np.ndarray, first: int = 0) -> None:
        """Count each row of ``values`` to its group, numbered from ``first``."""
        for group in np.unique(groups):
            own = groups == group
            self.n[first + group] += own.sum()
            self.sums[first + group] += values[own].sum(0)

    def rows(self) -> Iterator[pa.RecordBatch]:
        used = np.flatnonzero(self.n)
        if len(used):
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array(self.n[used]), pa.array(list(self.sums[used]), pa.list_(pa.int64()))], ["group", "n", "sums"])


def floor_means(sums: DataFrame) -> dict[int, list[int]]:
    """The componentwise ``floor(sum / count)`` of each group in the ``SUMS`` rows of all tasks.

    Only these means reach the caller, so their size is that of the groups and not of the data.
    """
    places = sums.select("group", "n", F.posexplode("sums").alias("place", "part")).groupBy("group", "place").agg(
        F.sum("n").alias("n"), F.sum("part").alias("total"))
    means: dict[int, list[int]] = {}
    for group, _, n, total in sorted(places.collect()):
        means.setdefault(group, []).append(total // n)
    return means
