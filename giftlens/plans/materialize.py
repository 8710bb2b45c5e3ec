"""Cutting lineage by writing an intermediate table to shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from giftlens.sources.storage import work_dir


def materialize(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Used where several later aggregates read the same expensive result: the
    table is computed once, survives executor loss (it is on shared
    storage, not in executor memory), and later plans start from a short
    lineage.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}" if root else work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
