"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The nearest entry is found by slicing and intersecting bit masks. In each dimension of a
part the entries' coordinates are sorted, and each place in that order carries a mask of
the entries before it. The distance to one entry, taken as the first radius, bounds how
far off the nearest can be in any dimension; it selects a range of each sorted list,
and the entries of a range are the difference of two masks. The masks of all dimensions, ANDed, leave every
entry that can be as near, and only these are measured.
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

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Vectors coded at once; bounds the memory of a task.
BLOCK = 8192


class Codebook:
    """The entries for one part of the vectors, at most 64, with the sorted coordinates and masks of each dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0)
        self.before = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        self.before[1:] = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
        self.widest = int(np.argmax(np.ptp(entries, axis=0))) if entries.size else 0

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """A mask for each point of the entries at most ``radius`` away in every dimension."""
        masks = np.full(len(points), np.iinfo(np.uint64).max)
        for d, (values, before) in enumerate(zip(self.sorted.T, self.before.T)):
            low = np.searchsorted(values, points[:, d] - radius, "left")
            high = np.searchsorted(values, points[:, d] + radius, "right")
            masks &= before[high] & ~before[low]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each point's nearest entry and the squared distance. Ties go to the lower number."""
        d = self.widest
        at = np.minimum(np.searchsorted(self.sorted[:, d], points[:, d]), len(self.entries) - 1)
        guess = np.argsort(self.entries[:, d], kind="stable")[at]
        first = ((points - self.entries[guess]) ** 2).sum(1)
        masks = self.candidates(points, np.sqrt(first.astype(np.float64)).astype(np.int64) + 1)
        best, number = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
        for e, entry in enumerate(self.entries):
            rows = np.flatnonzero(masks >> np.uint64(e) & np.uint64(1))
            distance = ((points[rows] - entry) ** 2).sum(1)
            closer = distance < best[rows]
            best[rows[closer]], number[rows[closer]] = distance[closer], e
        return number, best


def _coded(batches: Iterator[pa.RecordBatch], books: np.ndarray, scale: int):
    """Each block of vectors with its parts, their codes and errors, an array for each part."""
    indexed = [Codebook(book) for book in books]
    for batch in batches:
        for first in range(0, len(batch), BLOCK):
            block = batch.slice(first, BLOCK)
            parts = np.split(whole(block["vector"], scale), len(books), axis=1)
            yield block, parts, [book.nearest(part) for book, part in zip(indexed, parts)]


def _sums(books: np.ndarray, scale: int):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Sums(books.shape[0] * books.shape[1], books.shape[2])
        for _, parts, found in _coded(batches, books, scale):
            for p, (part, (number, _)) in enumerate(zip(parts, found)):
                total.add(number, part, p * books.shape[1])
        yield from total.rows()

    return sums


def learn_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks (part, entry, place within the part) for the vectors in ``rows`` (``key``, ``vector``).

    They start as the vectors with the smallest keys; rows with equal keys follow the order of their vectors, and those
    without a key come last. Each round replaces every entry that is some part's nearest by the mean of these parts.
    """
    first = whole(rows.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"], scale)
    books = np.stack(np.split(first, parts, axis=1))
    for _ in range(rounds if len(first) else 0):
        means = floor_means(rows.mapInArrow(_sums(books.copy(), scale), SUMS))
        for group, mean in means.items():
            books[divmod(group, books.shape[1])] = mean
    return books


def encode_vectors(rows: DataFrame, books: np.ndarray, scale: int = SCALE) -> DataFrame:
    """``rows`` (with a column ``vector``) with ``code``, two hex digits for each part, and its squared ``error`` in place of the vector."""
    kept = [c for c in rows.columns if c != "vector"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, found in _coded(batches, books, scale):
            codes = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0)
            yield pa.RecordBatch.from_arrays(
                [*[block[c] for c in kept], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error, pa.int64())], [*kept, "code", "error"])

    fields = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(encode, f"{fields}, code string, error long")


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS, entries: int = ENTRIES,
    rounds: int = ROUNDS, scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """``key``, ``label``, ``code`` and ``error`` of every vector, and the codebooks that the codes refer to.

    Components count as ``floor(scale * x)``. Null vectors and those with a component that is null or not finite
    are left out; repeated rows each get their code. Fewer vectors than ``entries`` give smaller codebooks, an empty table gives empty ones.
    All vectors must have one length that ``parts`` divides, else a ``ValueError`` says so. Other columns are not looked at.
    """
    rows = stage(vectors.filter(F.col(vector).isNotNull() & all_finite(vector)).select(
        F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector")), "vectors-to-code")
    least, most = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if least is not None and (least != most or least == 0 or least % parts):
        raise ValueError(f"vectors of {least} to {most} components can't all be cut into {parts} equal parts")
    books = learn_codebooks(rows, parts, entries, rounds, scale)
    coded = encode_vectors(rows, books, scale)
    return coded.select(F.col("key").alias(key), F.col("label").alias(label), "code", "error"), books


def coded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every stored vector, its error and that of all vectors with its label, and a digest of the codebooks."""
    coded, books = compress_vectors(read(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
    coded = stage(coded, "coded-vectors")
    # Stored first, so that Spark knows how few labels there are.
    by_label = stage(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "errors-by-label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
