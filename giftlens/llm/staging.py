"""Tables written between the steps of a job.

A staged table cuts the lineage: a lost executor costs the tasks it ran, not
the steps before them, and the next step plans with the table's real size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.sources.storage import remove_tree, work_dir
from giftlens.sources.tables import table_path

_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


class Scratch:
    """The tables that a step of a longer job stages on its way to its result."""

    def __init__(self):
        self.paths: list[str] = []

    @contextmanager
    def step(self, docs: DataFrame) -> Iterator[None]:
        """Remove what the steps before have staged, and note what this one stages.

        Tables that ``docs``, the input of this step, still reads from stay: then the result of the step before is not written yet.
        """
        self.clear(docs.sparkSession, {file.split("/")[-2] for file in docs.inputFiles()})
        token = _noted.set(self.paths)
        try:
            yield
        finally:
            _noted.reset(token)

    def clear(self, spark: SparkSession, in_use: set[str] = frozenset()) -> None:
        for path in [p for p in self.paths if p.rpartition("/")[2] not in in_use]:
            remove_tree(spark, path)
            self.paths.remove(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    if (paths := _noted.get()) is not None:
        paths.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The given columns of a stored table."""
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def parts_for(df: DataFrame, rows_per_part: int) -> int:
    """How many groups of about ``rows_per_part`` rows hold a staged ``df``; one at least."""
    return max(1, -(-df.agg(F.count(F.lit(1))).first()[0] // rows_per_part))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
