"""Nearest neighbours of vectors by multi-index hashing.

Vectors become binary codes: centred, turned by a learned rotation that loses
little when only signs are kept, one bit for each axis. Codes are cut into bytes, and
each byte has an index of its own. Codes at most ``radius`` bits apart must be close in at
least one byte, so probing every byte's index for the values close to the query's finds
all of them; these are then ranked by their distance as vectors.

The vectors are dealt out in blocks, each with its own index, and every block of
queries visits every block of vectors. No task holds more than one of either.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftlens.llm.staging import read, stage

NEIGHBOURS = 10
QUERY_STEP = 100
BITS = 64
#: Vectors that the rotation and the radius are learned from, at most.
SAMPLE_ROWS = 10_000
#: Share of true neighbours that the radius must take in, measured on the sample.
RECALL = 0.97
#: Components in a block of vectors, and in a block of queries. All vectors travel once for each block of queries, so these are larger.
BLOCK_VALUES = 1_000_000
QUERY_VALUES = 4_000_000

#: The 256 byte values, those with fewer bits first, and how many have at most 0, 1, ... 8 bits.
_FLIPS = np.array(sorted(range(256), key=int.bit_count), np.uint8)
_WITHIN = np.cumsum(np.bincount([v.bit_count() for v in range(256)]))


@dataclass(frozen=True)
class Codes:
    """How vectors become codes, and how far apart the codes of near vectors may be."""

    mean: np.ndarray
    axes: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """An unsigned 64-bit code for each row."""
        bits = np.zeros((len(vectors), BITS), bool)
        bits[:, : self.axes.shape[1]] = (vectors - self.mean) @ self.axes > 0
        return np.packbits(bits, axis=1).view(np.uint64).ravel()


def learn_codes(sample: np.ndarray, neighbours: int = NEIGHBOURS, recall: float = RECALL, seed: int = 0) -> Codes:
    """Fit the rotation to ``sample``, then the radius to the neighbours within it.

    In the whole table neighbours are nearer than in a sample of it, so the radius errs on the wide side.
    """
    sample = sample.astype(np.float64)
    mean = sample.mean(0)
    centred = sample - mean
    _, directions = np.linalg.eigh(centred.T @ centred)
    reduced = centred @ (directions := directions[:, ::-1][:, :BITS])
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(reduced.shape[1],) * 2))[0]
    for _ in range(50):
        u, _, v = np.linalg.svd(reduced.T @ np.where(reduced @ turn > 0, 1.0, -1.0))
        turn = u @ v
    codes = Codes(mean, directions @ turn, BITS)
    coded, apart = codes.of(sample), []
    for i in range(0, len(sample), -(-len(sample) // 500)):
        distance = ((sample - sample[i]) ** 2).sum(1)
        distance[i] = np.inf
        nearest = np.argsort(distance, kind="stable")[: min(neighbours, len(sample) - 1)]
        apart.append(np.bitwise_count(coded[nearest] ^ coded[i]))
    apart = np.concatenate(apart) if len(sample) > 1 else np.zeros(1)
    return Codes(mean, codes.axes, int(np.quantile(apart, recall, method="higher")))


class CodeIndex:
    """The codes of a block of vectors, found by each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = []
        for values in codes.view(np.uint8).reshape(-1, BITS // 8).T:
            order = np.argsort(values, kind="stable")
            self.tables.append((order, np.searchsorted(values[order], np.arange(257))))

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """The places of all codes at most ``radius`` bits from ``code``.

        Were each byte i more than reach(i) bits off, the codes would differ in
        at least the sum of reach(i) + 1 bits, which is chosen as ``radius`` + 1.
        """
        found = np.zeros(len(self.codes), bool)
        share, more = divmod(radius + 1, len(self.tables))
        for i, (value, (order, starts)) in enumerate(zip(np.array([code]).view(np.uint8), self.tables)):
            reach = share + (i < more) - 1
            if reach >= 0:
                probes = value ^ _FLIPS[: _WITHIN[min(reach, 8)]]
                found[np.concatenate([order[starts[p] : starts[p + 1]] for p in probes.tolist()])] = True
        near = np.flatnonzero(found)
        return near[np.bitwise_count(self.codes[near] ^ code) <= radius]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def _search(codes: Codes, neighbours: int):
    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        rows: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(block):
            vectors, wanted = _matrix(block["vector"]), _matrix(queries["wanted"]).astype(np.float64)
            keys, numbers = block["key"].to_numpy(), block["row"].to_numpy()
            index = CodeIndex(codes.of(vectors))
            for own, key, vector, code in zip(queries["own"].to_pylist(), queries["query_id"].to_pylist(), wanted, codes.of(wanted)):
                radius, near = codes.radius, np.zeros(0, int)
                while True:
                    near = index.within(code, radius)
                    near = near[numbers[near] != own]
                    if len(near) >= neighbours or radius >= BITS:
                        break
                    radius += BITS // 8
                distance = np.sqrt(((vectors[near].astype(np.float64) - vector) ** 2).sum(1))
                best = np.lexsort((keys[near], distance))[:neighbours]
                rows.append((np.full(len(best), own), np.full(len(best), key), keys[near[best]], distance[best]))
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0)] * 4
        return pa.table({n: pa.array(c, t) for n, c, t in zip(
            ("own", "query_id", "found", "score"), columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))})

    return search


def _blocks(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def nearest(
    vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", neighbours: int = NEIGHBOURS, recall: float = RECALL
) -> DataFrame:
    """The ``neighbours`` nearest other rows found for each row for which ``is_query`` holds.

    Columns: ``query_id``, ``rank`` from 1, ``key`` and ``score``, the Euclidean
    distance; ties go to the smaller key. A block in which too few codes lie
    within the radius is searched further out, so only a small table gives fewer rows.
    Rows take no part without a key, or with a vector that is null, zero or not finite
    throughout. Vectors of different lengths have no distance: each length is searched by
    itself. Repeated rows are rows of their own.
    """
    spark = vectors.sparkSession
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & sound & F.exists(vector, lambda x: x != 0))
    rows = stage(usable.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asked")), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.count_if("asked").alias("asked"))
    found = spark.createDataFrame([], "query_id long, rank int, found long, score double")
    for length, n, asked in lengths.filter("asked > 0 AND n > 1").orderBy("length").collect():
        alike = rows if n == rows.count() else rows.filter(F.size("vector") == length)
        found = found.unionByName(_nearest_alike(alike, length, n, asked, neighbours, recall))
    return found.withColumnRenamed("found", key)


def _nearest_alike(rows: DataFrame, length: int, n: int, n_queries: int, neighbours: int, recall: float) -> DataFrame:
    """The nearest rows among ``n`` staged ones whose vectors all have one ``length``."""
    chance = min(1.0, 1.2 * SAMPLE_ROWS / n)
    drawn = F.pmod(F.xxhash64("row"), F.lit(1_000_000_007)) < F.lit(int(chance * 1_000_000_007))
    codes = learn_codes(_matrix(rows.filter(drawn).select("vector").limit(SAMPLE_ROWS).toArrow()["vector"]), neighbours, recall)

    n_blocks, n_asked = _blocks(n * length, BLOCK_VALUES), _blocks(n_queries * length, QUERY_VALUES)
    dealt = lambda parts: F.pmod(F.xxhash64("row", F.lit(1)), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    # Both sides come from one table, and Spark tells their columns apart by name only.
    asked = rows.filter("asked").select(
        F.col("row").alias("own"), F.col("key").alias("query_id"), F.col("vector").alias("wanted"),
        every(n_blocks).alias("at_block"), dealt(n_asked).alias("at_part"))
    blocks = rows.select("row", "key", "vector", dealt(n_blocks).alias("block"), every(n_asked).alias("part"))
    found = asked.groupBy("at_block", "at_part").cogroup(blocks.groupBy("block", "part")).applyInArrow(
        _search(codes, neighbours), "own long, query_id long, found long, score double")
    by_distance = Window.partitionBy("own").orderBy("score", "found")
    ranked = found.withColumn("rank", F.row_number().over(by_distance)).filter(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "found", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every hundredth vector among all stored ones."""
    return nearest(read(spark, data_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % QUERY_STEP == 0)
