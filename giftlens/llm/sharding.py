"""Placement of records in weighted shards.

Rendezvous hashing: a record's key gives every shard a score, and the highest
one gets it. Each score depends on the key and that shard alone, so a new
shard takes records only into itself, and a shard's share follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftlens.llm.staging import fresh_name, read, stage

SHARDS = 8


def shard_of(key: Column, weights: Sequence[float], otherwise: Column | None = None) -> Column:
    """The shard, from 0, of a record with this key.

    Records without a key are placed by ``otherwise``, so that they don't all meet in one shard; without it they do.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    scores = []
    for shard, weight in enumerate(weights):
        # A number strictly between 0 and 1 from the top 52 bits of the hash.
        hashed = F.xxhash64(key, F.lit(shard))
        if otherwise is not None:
            hashed = F.when(key.isNull(), F.xxhash64(otherwise, F.lit(shard))).otherwise(hashed)
        chance = (F.shiftrightunsigned(hashed, 12) + 0.5) / float(1 << 52)
        scores.append(F.struct((-F.lit(float(weight)) / F.log(chance)).alias("score"), F.lit(shard).alias("shard")))
    return F.greatest(*scores)["shard"] if len(scores) > 1 else F.lit(0)


def number_slots(placed: DataFrame, shard: str = "shard") -> DataFrame:
    """``placed`` with ``slot``, its place within the shard, from 0 without gaps. A column of that name is replaced.

    Rows are numbered within the parts they were computed in, and each part
    starts where the ones before it end, so no task sees a whole shard.
    """
    placed = placed.drop("slot")
    part, row, of, own, start = (fresh_name(placed, n) for n in ("part", "row", "of_part", "of_shard", "start"))
    parts = stage(placed.withColumns({part: F.spark_partition_id(), row: F.monotonically_increasing_id()}), "placed")
    counts = parts.groupBy(F.col(shard).alias(own), F.col(part).alias(of)).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy(own).orderBy(of).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(own, of, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(start))
    within = F.row_number().over(Window.partitionBy(shard, part).orderBy(row))
    numbered = parts.withColumn("slot", within).join(starts, F.col(shard).eqNullSafe(F.col(own)) & (F.col(part) == F.col(of)))
    return numbered.withColumn("slot", F.col("slot") + F.col(start) - 1).select(*placed.columns, "slot")


def write_shards(records: DataFrame, path: str, key: str, weights: Sequence[float]) -> None:
    """Write ``records`` as Parquet, a folder ``shard=N`` for each shard. They must not have a column ``shard``."""
    records.withColumn("shard", shard_of(F.col(key), weights)).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    placed = read(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), [1.0] * SHARDS, text).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1), text).alias("grown_shard"))
    return number_slots(placed)
