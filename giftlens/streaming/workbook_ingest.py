"""Continuous ingestion of uploaded ledger workbooks.

Each micro-batch of uploads is reduced to new content: a file whose bytes
(by SHA-256) match an earlier upload, or an earlier-listed one in the same
batch (by ``uploaded_at``, then ``file_id``), is a re-upload and is only
logged. New files are decoded on the executors and their rows appended as
the batch's committed slice of the ledger table, together with the
content hashes now seen. A replayed batch overwrites its own uncommitted
slice and skips a committed one, so every row lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from giftlens.sources.schemas import LEDGER_WORKBOOKS_SCHEMA, WORKBOOK_ROWS_SCHEMA
from giftlens.sources.workbooks import decode_workbooks, split_decoded
from giftlens.streaming.sinks import BatchLog, first_per_key, start_stream

SEEN_SCHEMA = StructType(
    [
        StructField("content_sha256", StringType(), True),
        StructField("file_id", LongType(), True),
        StructField("uploaded_at", TimestampNTZType(), True),
    ]
)
SKIPPED_SCHEMA = StructType(
    [
        StructField("file_id", LongType(), True),
        StructField("file_name", StringType(), True),
        StructField("original_file_id", LongType(), True),
    ]
)


def new_and_repeated(batch: DataFrame, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch of uploads into first uploads and re-uploads.

    Returns ``(new_files, skipped)``; ``skipped`` names the file each
    re-upload repeats. Hashes are compared by equi-joins, so the check
    scales with the number of files, never pairing all of them.
    """
    hashed = batch.withColumn("content_sha256", F.sha2(F.col("content"), 256))
    firsts = first_per_key(
        hashed.select("content_sha256", "uploaded_at", "file_id"), ["content_sha256"], ["uploaded_at", "file_id"]
    ).withColumnRenamed("file_id", "_first_id").drop("uploaded_at")
    prior = seen.select("content_sha256", F.col("file_id").alias("_seen_id"))
    tagged = hashed.join(firsts, "content_sha256", "left").join(prior, "content_sha256", "left")
    original = F.coalesce(F.col("_seen_id"), F.col("_first_id"))
    is_new = F.col("_seen_id").isNull() & (F.col("file_id") == F.col("_first_id"))
    new_files = tagged.where(is_new).select("file_id", "file_name", "uploaded_at", "content", "content_sha256")
    skipped = tagged.where(~is_new).select("file_id", "file_name", original.alias("original_file_id"))
    return new_files, skipped


class WorkbookIngestStream:
    """Runs workbook ingestion from ``source_dir`` into ``table_root``."""

    def __init__(self, spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.checkpoint_dir = checkpoint_dir
        self.rows = BatchLog(spark, f"{table_root}/ledger")
        self.seen = BatchLog(spark, f"{table_root}/seen")
        self.skipped = BatchLog(spark, f"{table_root}/skipped")
        self.unreadable = BatchLog(spark, f"{table_root}/unreadable")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.rows.is_committed(batch_id):
            return
        batch = batch.persist()
        new_files, skipped = new_and_repeated(batch, self.seen.read(SEEN_SCHEMA, before=batch_id))
        new_files = new_files.persist()
        rows, bad = split_decoded(decode_workbooks(new_files.select("file_id", "file_name", "content")))
        # Side tables first; the ledger slice's commit marks the batch done.
        self.skipped.append(batch_id, skipped)
        self.unreadable.append(batch_id, bad)
        self.seen.append(batch_id, new_files.select("content_sha256", "file_id", "uploaded_at"))
        self.rows.append(batch_id, rows)
        new_files.unpersist()
        batch.unpersist()

    def start(self, max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
        src = (
            self.spark.readStream.schema(LEDGER_WORKBOOKS_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(self.source_dir)
        )
        return start_stream(src, self._apply, self.checkpoint_dir, available_now)

    def result(self) -> DataFrame:
        return self.rows.read(WORKBOOK_ROWS_SCHEMA)
