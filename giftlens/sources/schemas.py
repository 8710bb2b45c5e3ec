"""Declared schemas of the input tables.

The jobs never infer types: a table is read with the columns and types
below, and a missing or mistyped column stops the job before any work.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaMismatchError(ValueError):
    """An input table lacks a declared column or stores it with another type."""


DONATIONS_SCHEMA = StructType(
    [
        StructField("row_id", LongType(), False),
        StructField("donor_id", LongType(), True),
        StructField("receipt_id", StringType(), True),
        StructField("date_raw", StringType(), True),
        StructField("amount", DoubleType(), True),
        StructField("campaign", StringType(), True),
        StructField("payment", StringType(), True),
        StructField("note", StringType(), True),
        StructField("loaded_at", TimestampNTZType(), False),
    ]
)

DONORS_SCHEMA = StructType(
    [
        StructField("donor_id", LongType(), False),
        StructField("gender_raw", StringType(), True),
        StructField("postal_code", StringType(), True),
        StructField("birth_ym", StringType(), True),
        StructField("donor_type", StringType(), False),
        StructField("created_at", TimestampNTZType(), False),
    ]
)

DONOR_UPDATES_SCHEMA = StructType(
    [
        StructField("update_id", LongType(), False),
        StructField("donor_id", LongType(), False),
        StructField("op", StringType(), False),
        StructField("gender_raw", StringType(), True),
        StructField("postal_code", StringType(), True),
        StructField("birth_ym", StringType(), True),
        StructField("changed_at", TimestampNTZType(), False),
        StructField("recorded_at", TimestampNTZType(), False),
    ]
)

LEDGER_WORKBOOKS_SCHEMA = StructType(
    [
        StructField("file_id", LongType(), False),
        StructField("file_name", StringType(), False),
        StructField("uploaded_at", TimestampNTZType(), False),
        StructField("content", BinaryType(), False),
    ]
)

# Typed ledger rows decoded from the first sheet of a workbook.
WORKBOOK_ROWS_SCHEMA = StructType(
    [
        StructField("file_id", LongType(), False),
        StructField("file_name", StringType(), False),
        StructField("sheet_row", IntegerType(), False),
        StructField("donor_id", LongType(), True),
        StructField("receipt_id", StringType(), True),
        StructField("date_raw", StringType(), True),
        StructField("amount", DoubleType(), True),
        StructField("campaign", StringType(), True),
        StructField("payment", StringType(), True),
    ]
)
