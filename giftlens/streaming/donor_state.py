"""Current donor background from the change feed, read as a stream.

Spark's state store holds every donor's winning change so far, deletes included: a
delete must stay on record, or a late upsert with an earlier ``changed_at`` would bring
the donor back. A micro-batch reads and writes only the donors it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from giftlens.operators.changes import VALUE_COLUMNS, winning_changes
from giftlens.sources.schemas import DONOR_UPDATES_SCHEMA
from giftlens.streaming.sinks import KeyedTable, start_stream

STATE_SCHEMA = StructType([DONOR_UPDATES_SCHEMA[c] for c in ["donor_id", "op", *VALUE_COLUMNS, "changed_at", "recorded_at", "update_id"]])
OUTPUT_COLUMNS = ["donor_id", *VALUE_COLUMNS, "changed_at", "update_id"]


class DonorStateStream:
    """Runs the change-feed stream from ``source_dir`` into ``state_root``."""

    def __init__(self, spark: SparkSession, source_dir: str, state_root: str, checkpoint_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.checkpoint_dir = checkpoint_dir
        self.winners = KeyedTable(spark, f"{state_root}/winners", ["donor_id"], STATE_SCHEMA)

    def start(self, max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
        changes = (
            self.spark.readStream.schema(DONOR_UPDATES_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(self.source_dir)
        )
        upsert = lambda batch, batch_id: self.winners.upsert(batch_id, batch)
        return start_stream(winning_changes(changes), upsert, self.checkpoint_dir, available_now, "update")

    def result(self) -> DataFrame:
        """Donors whose winning change is an upsert, with that change's values."""
        return self.winners.current().where(F.col("op") == F.lit("upsert")).select(*OUTPUT_COLUMNS)
