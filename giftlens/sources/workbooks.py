"""Reading ledger rows out of uploaded spreadsheet workbooks (.xlsx).

A workbook is a zip archive of XML parts. The decoder finds the first
sheet through the workbook's relationships, resolves shared and inline
strings, and matches columns by their header text in row 1. Decoding runs
on the executors, one workbook at a time inside Arrow batches; files are
spread over tasks by ``file_id`` first, so the work grows with the number
of files, not with any one task.
"""

from __future__ import annotations

import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, DoubleType

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Ledger columns expected in the header row, and how each cell is typed.
WHOLE_NUMBER_COLUMNS = ["donor_id"]
NUMBER_COLUMNS = ["amount"]
TEXT_COLUMNS = ["receipt_id", "date_raw", "campaign", "payment"]

DECODED_SCHEMA = StructType(
    [
        StructField("file_id", LongType(), False),
        StructField("file_name", StringType(), True),
        StructField("sheet_row", IntegerType(), True),
        StructField("donor_id", LongType(), True),
        StructField("receipt_id", StringType(), True),
        StructField("date_raw", StringType(), True),
        StructField("amount", DoubleType(), True),
        StructField("campaign", StringType(), True),
        StructField("payment", StringType(), True),
        StructField("error", StringType(), True),
    ]
)

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    """The stored text of a string item: its own and that of its rich-text runs.

    Reading aids, which spreadsheets keep beside East Asian text, are no part of it.
    """
    runs = [t for child in node for t in ([child] if child.tag == _q("t") else child.findall(_q("t")) if child.tag == _q("r") else [])]
    return "".join(t.text or "" for t in runs)


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.find(_q("sheets"))
    first = sheets[0]
    rid = first.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet not found")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in sst.iter(_q("si"))]


def _cell_value(c, shared: list[str]):
    """``(kind, value)``: kind is 'text' or 'number'; value None when empty."""
    t = c.get("t")
    if t == "inlineStr":
        is_node = c.find(_q("is"))
        return "text", (_text_of(is_node) if is_node is not None else "")
    v = c.find(_q("v"))
    if v is None or v.text is None:
        return None, None
    if t == "s":
        return "text", shared[int(v.text)]
    if t in ("str", "e"):
        return "text", v.text
    if t == "b":
        return "number", float(v.text)
    return "number", v.text


def read_first_sheet(content: bytes) -> list[tuple[int, dict[str, tuple[str, object]]]]:
    """Rows of the first sheet below the header, as ``(sheet_row, {header: (kind, value)})``.

    Only rows with at least one cell, be it empty, are returned. Raises on a file that is
    not a readable workbook.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(z)
    sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    data = sheet.find(_q("sheetData"))
    headers: dict[int, str] = {}
    out = []
    next_row = 1
    for row in data.iter(_q("row")):
        r_attr = row.get("r")
        row_no = int(r_attr) if r_attr else next_row
        next_row = row_no + 1
        cells, present = {}, False
        next_col = 1
        for c in row.iter(_q("c")):
            present = True
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col = _column_number(m.group(1)) if m else next_col
            next_col = col + 1
            kind, value = _cell_value(c, shared)
            if kind is not None:
                cells[col] = (kind, value)
        if row_no == 1:
            headers = {col: str(v) for col, (_, v) in cells.items()}
            continue
        if present:
            out.append((row_no, {headers.get(col, ""): kv for col, kv in cells.items()}))
    return out


def _as_whole(kv):
    if kv is None:
        return None
    try:
        return int(float(kv[1]))
    except (TypeError, ValueError):
        return None


def _as_number(kv):
    if kv is None:
        return None
    try:
        return float(kv[1])
    except (TypeError, ValueError):
        return None


def _as_text(kv):
    if kv is None:
        return None
    return str(kv[1])


def _records(file_id: int, file_name: str | None, content: bytes) -> list[dict]:
    """Typed ledger rows of one workbook, or one row with the error that kept it from being read."""
    try:
        rows = read_first_sheet(content)
    except Exception as exc:  # any undecodable upload is reported, not fatal
        return [{"file_id": file_id, "file_name": file_name, "error": type(exc).__name__}]
    typed = [(WHOLE_NUMBER_COLUMNS, _as_whole), (NUMBER_COLUMNS, _as_number), (TEXT_COLUMNS, _as_text)]
    return [
        {"file_id": file_id, "file_name": file_name, "sheet_row": sheet_row, **{c: read(cells.get(c)) for cs, read in typed for c in cs}}
        for sheet_row, cells in rows
    ]


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: workbooks in, typed ledger rows out, a batch for each workbook."""
    schema = to_arrow_schema(DECODED_SCHEMA)
    for batch in batches:
        for file_id, file_name, content in zip(*(batch[c] for c in ("file_id", "file_name", "content"))):
            yield pa.RecordBatch.from_pylist(_records(file_id.as_py(), file_name.as_py(), content.as_py()), schema)


def decode_workbooks(workbooks: DataFrame, partitions: int | None = None) -> DataFrame:
    """Decode ``(file_id, file_name, content)`` rows into ledger rows.

    Output rows with a non-null ``error`` stand for unreadable files.
    """
    spark = workbooks.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = workbooks.select("file_id", "file_name", "content").repartition(n, "file_id")
    return spread.mapInArrow(decode_batches, DECODED_SCHEMA)


LEDGER_ROW_COLUMNS = [
    "file_id", "file_name", "sheet_row", "donor_id", "receipt_id", "date_raw", "amount", "campaign", "payment",
]


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(ledger rows, unreadable files)`` from decoded output."""
    rows = decoded.where(F.col("error").isNull()).select(*LEDGER_ROW_COLUMNS)
    bad = decoded.where(F.col("error").isNotNull()).select("file_id", "file_name", "error")
    return rows, bad


def first_uploads(workbooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(first uploads, re-uploads)`` of a table of workbooks.

    A file is a re-upload when its bytes equal those of an earlier upload, by
    ``uploaded_at`` and then ``file_id``; it is listed with that ``original_file_id``.
    Only digests are compared and shuffled; the files themselves stay in place.
    """
    digests = workbooks.select("file_id", "file_name", "uploaded_at", F.sha2("content", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min(F.struct("uploaded_at", "file_id")).alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = digests.join(first.where(F.col("_n") > 1), "digest").where(F.col("file_id") != F.col("_first.file_id"))
    skipped = repeated.select("file_id", "file_name", F.col("_first.file_id").alias("original_file_id"))
    return workbooks.join(skipped.select("file_id"), "file_id", "left_anti"), skipped
