"""Workbook jobs: decode every uploaded ledger workbook into typed rows, and build features straight from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftlens.plans.features import donation_features
from giftlens.plans.materialize import materialize
from giftlens.sources.schemas import LEDGER_WORKBOOKS_SCHEMA
from giftlens.sources.storage import work_dir, write_version
from giftlens.sources.tables import read_table
from giftlens.sources.workbooks import decode_workbooks, first_uploads, split_decoded

# Workbook lines have no running number: they are ordered by upload, then by their row in the sheet.
WORKBOOK_LINE = ("file_id", "sheet_row")


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_workbooks", LEDGER_WORKBOOKS_SCHEMA)


def workbook_scan(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Typed ledger rows of the first sheet of every uploaded workbook.

    Writes the rows as a committed table version and the unreadable files
    (by ``file_id``) beside it; decoding happens once.
    """
    root = table_root or work_dir(spark, "workbook_scan")
    rows, bad = split_decoded(materialize(decode_workbooks(read_workbooks(spark, data_dir)), "decoded"))
    write_version(bad, f"{root}/unreadable")
    return write_version(rows, f"{root}/table")


def features_from_workbooks(workbooks: DataFrame, table_root: str, seed: int = 42) -> DataFrame:
    """The donation feature table over the lines of all ``workbooks``, as one ledger.

    Written under ``table_root`` as a committed version, with the files that could not be read
    (``unreadable``) and those left out as re-uploads (``skipped``) beside it.
    """
    originals, skipped = first_uploads(workbooks)
    write_version(skipped, f"{table_root}/skipped")
    lines, bad = split_decoded(materialize(decode_workbooks(originals), "decoded"))
    write_version(bad, f"{table_root}/unreadable")
    return write_version(donation_features(lines, seed=seed, line=WORKBOOK_LINE), f"{table_root}/table")


def workbook_donation_features(spark: SparkSession, data_dir: str, table_root: str | None = None, seed: int = 42) -> DataFrame:
    """From uploaded workbooks to donation features in one job; re-uploaded files count once."""
    return features_from_workbooks(read_workbooks(spark, data_dir), table_root or work_dir(spark, "workbook_features"), seed)
