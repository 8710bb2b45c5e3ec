"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: documents that fail the quality
rules go, one document of each group of near duplicates stays, passages that an
earlier document has are cut out, and what is left is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.llm.near_duplicates import keep_first
from giftlens.llm.packing import pack_documents
from giftlens.llm.quality_rules import keep_good
from giftlens.llm.repeated_passages import remove_repeats
from giftlens.llm.staging import Scratch, stage
from giftlens.sources.tables import table_path

# What a stage has staged for itself goes when the next one starts on its written result.
_scratch = Scratch()


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, on hosts that mostly do."""
    with _scratch.step(docs):
        return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    with _scratch.step(docs):
        return keep_first(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    with _scratch.step(docs):
        return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its place in a sequence."""
    with _scratch.step(docs):
        return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``, each written before the next one starts."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    _scratch.clear(spark)
    return docs
