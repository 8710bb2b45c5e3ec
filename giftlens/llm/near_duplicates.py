"""Near duplicates by SimHash fingerprints and covering bit masks.

A document's fingerprint has 64 bits, each the majority vote of that bit over
the hashes of its word shingles. Two fingerprints at most ``radius`` bits apart
must agree on all bits of at least one of ``2^(radius+1) - 1`` masks: bit
positions get non-zero binary labels of ``radius + 1`` digits, mask v holds the
positions whose label has odd overlap with v, and ``radius`` labels always leave
some v with which none of them overlaps oddly. So looking only at fingerprints that
agree under a mask misses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.llm.components import connected_components
from giftlens.llm.staging import fresh_name, read, stage

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BITS = 64
#: Shingles whose bits are counted at once; bounds the memory of a long text.
BLOCK = 200_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans, count = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()), len(words) - size + 1
    votes = np.zeros(BITS, np.int64)
    for first in range(0, count, BLOCK):
        n = min(BLOCK, count - first)
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for _, (a, b) in zip(range(n), spans)), "<u8", n)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


def _fingerprints(shingle_words: int):
    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two 64-bit numbers at most ``radius`` bits apart agree under one of them."""
    labels = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    return [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_pairs(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all pairs of rows at most ``radius`` bits apart, for a radius of 1 or 2.

    ``fingerprints`` has distinct values ``fp`` and a number ``rep`` for each.
    A crowded bucket gives no pairs: each of its members goes to the numbers
    one bit away, and those that meet at a number are linked to the smallest
    there. At most 65 fingerprints can meet, so no group grows with the data.
    """
    if radius not in (1, 2):
        raise ValueError("fingerprints are linked at 1 or 2 differing bits")
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius)])
    placed = fingerprints.select("fp", "rep", F.posexplode(masks).alias("table", "mask"))
    placed = placed.select("fp", "rep", "table", "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("bucket"))
    shared = placed.groupBy("table", "bucket").agg(F.min("fp").alias("least"), F.max("fp").alias("most"))
    shared = shared.filter("least <> most").select("table", "bucket")
    near = placed.join(shared, ["table", "bucket"]).select("fp", "rep", "mask")
    # Members of a bucket differ only in bits outside its mask.
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(BITS)])
    outside = F.filter(flips, lambda bit: bit.bitwiseAND(F.col("mask")) == 0)
    halfway = near.select("fp", "rep", F.explode(outside).alias("bit"))
    if radius == 1:
        halfway = halfway.filter((F.col("bit") == 0) | (F.col("fp").bitwiseAND(F.col("bit")) == 0))
    met = halfway.groupBy(F.col("fp").bitwiseXOR(F.col("bit")).alias("meeting")).agg(F.collect_set("rep").alias("reps"))
    met = met.filter(F.size("reps") > 1).select(F.array_min("reps").alias("a"), F.explode("reps").alias("b"))
    return met.filter("a <> b").distinct()


def near_duplicate_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest key that a document reaches over links of
    at most ``max_bits`` differing bits. Texts without words all have the
    fingerprint 0. A row without a key keeps its row and takes the component of
    documents with its own fingerprint, null if there are none; it links nothing.
    """
    marked = stage(documents.select(F.col(key).alias("key"), _fingerprints(shingle_words)(F.col(text)).alias("fp")), "fingerprints")
    values = stage(marked.filter("key is not null").groupBy("fp").agg(F.min("key").alias("rep")), "distinct-fingerprints")
    components = connected_components(near_pairs(values, max_bits))
    groups = values.join(components, values["rep"] == components["node"], "left").select(
        F.col("fp").alias("value"), F.coalesce("component", "rep").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("fp")), BITS // 4, "0")
    return marked.join(groups, F.col("fp") == F.col("value"), "left").select(
        F.col("key").alias(key), digits.alias("fingerprint"), "component_id")


def keep_first(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without near duplicates: exactly one row of each group stays.

    It is the one with the smallest key, and the first of those that share it. Rows without
    a key belong to groups like all others, and stay only where no row of the group has one.
    """
    row, fp = fresh_name(documents, "row"), fresh_name(documents, "fp")
    numbered = documents.withColumn(row, F.monotonically_increasing_id())
    marked = stage(numbered.withColumn(fp, _fingerprints(SHINGLE_WORDS)(F.col(text))), "numbered-documents")
    order = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col(row).alias("row"))
    values = stage(marked.groupBy(F.col(fp).alias("fp")).agg(F.min(row).alias("rep"), F.min(order).alias("first")), "distinct-fingerprints")
    components = connected_components(near_pairs(values, MAX_BITS))
    firsts = values.join(components, values["rep"] == components["node"], "left").groupBy(
        F.coalesce("component", "rep").alias("group")).agg(F.min("first").alias("first")).select(F.col("first.row").alias("kept"))
    # Far fewer rows go than stay, so the texts are joined with those that go; stored first, so that Spark knows how few they are.
    copies = fresh_name(marked, "copy_of")
    later = marked.select(F.col(row).alias(copies)).join(firsts, F.col(copies) == F.col("kept"), "left_anti")
    return marked.join(stage(later, "rows-that-go"), F.col(row) == F.col(copies), "left_anti").drop(row, fp)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return near_duplicate_groups(read(spark, data_dir, "documents", "doc_id", "text"))
