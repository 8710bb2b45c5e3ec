"""Binding stored tables to their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from giftlens.sources.schemas import SchemaMismatchError


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _compatible(stored, declared) -> bool:
    if stored == declared:
        return True
    # Timestamps written without a zone may come back either way.
    both_ts = {type(stored), type(declared)} <= {TimestampNTZType, TimestampType}
    return both_ts


def bind_schema(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` in declared order and types.

    Raises ``SchemaMismatchError`` when a declared column is absent or has an
    incompatible type. Extra columns are dropped, so they never leak into
    features by accident.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _compatible(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read Parquet table ``name`` from ``data_dir`` bound to ``schema``.

    Only the file footer is inspected here; the scan itself stays lazy, so
    column pruning and filter pushdown still reach the Parquet reader.
    """
    return bind_schema(spark.read.parquet(table_path(data_dir, name)), schema, name)
