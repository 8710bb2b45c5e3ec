"""WARC archives compressed record by record with a shared dictionary.

Each archive starts with a Zstandard dictionary, built from records of that very
archive and kept in a skippable frame; every record then is a frame of its own. A
reader needs nothing but the file, and can start at any record. Of pages
with equal payloads one is stored in full, the others as revisits of it.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.llm.staging import read, stage
from giftlens.sources.storage import work_dir

#: Start of a skippable frame that holds a dictionary, as archive readers expect it.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 65_536
#: Payload that one archive holds, and thus one task's memory, unless a single record is longer.
ARCHIVE_BYTES = 16_000_000
#: Records that a dictionary is built from, spread over the archive, and the bytes used of each.
SAMPLES = 500
SAMPLE_BYTES = 8_192
#: Ends each file: an empty skippable frame, which Spark's text writer puts in the place of a line break.
LAST_FRAME = "P*M\x18\0\0\0\0"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def _record(page: dict, date: str) -> bytes:
    """One page as an HTTP response in a WARC record; a revisit has the HTTP headers alone."""
    payload, first = page["payload"].encode(), page["refers_to"]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if first is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page['name']}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(page['digest'])).decode()}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if page["url"] is not None:
        head.append("WARC-Target-URI: " + _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", page["url"]))
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from records spread evenly over the list; too few to learn from serve as they are."""
    samples = [r[:SAMPLE_BYTES] for r in records[:: -(-len(records) // SAMPLES)]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def pack_archive(records: list[bytes]) -> bytes:
    """The dictionary in a skippable frame, then a frame for each record."""
    dictionary = build_dictionary(records)
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=3)
    compress = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True).compress
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(dictionary)), dictionary, *map(compress, records)])


def unpack_archive(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record."""
    mark, size = struct.unpack_from("<II", archive)
    if mark != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    shared = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(archive, read_across_frames=True), 1 << 17)
    while stream.readline():
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def _write(date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, held, number = [], 0, 0

        def archive() -> pa.RecordBatch:
            name = f"{TaskContext.get().partitionId():06d}-{number:04d}"
            return pa.RecordBatch.from_pydict({"archive": [name], "content": pa.array([pack_archive(records)], pa.binary())})

        for batch in batches:
            for i in range(len(batch)):
                records.append(_record(batch.slice(i, 1).to_pylist()[0], date))
                held += len(records[-1])
                if held >= ARCHIVE_BYTES:
                    yield archive()
                    records, held, number = [], 0, number + 1
        if records:
            yield archive()

    return write


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> None:
    """Write a record for every page to new archives under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the largest key is
    stored in full and the others revisit it. Of repeated rows one is that page.
    A null html is an empty payload; a null key sorts first and reads back as null.
    """
    rows = stage(pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"), F.col(url).alias("url"),
        F.coalesce(F.col(html), F.lit("")).alias("payload"), F.sha1(F.coalesce(F.col(html), F.lit(""))).alias("digest")), "pages")
    # Page and row number together name a record, also where keys are repeated.
    name = lambda page: F.concat(F.coalesce(page["key"].cast("string"), F.lit("")), F.lit("/"), page["row"].cast("string"))
    page = F.struct("key", "row")
    copies = rows.filter(F.octet_length("payload") >= least_bytes).select("digest", page.alias("page"))
    groups = copies.groupBy("digest").agg(F.max("page").alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = copies.join(groups, "digest").filter("page.row <> kept.row").select(
        F.col("page.row").alias("again"), name(F.col("kept")).alias("refers_to"))
    records = rows.join(revisits, F.col("row") == F.col("again"), "left").select(
        name(F.struct("key", "row")).alias("name"), "url", "payload", "digest", "refers_to")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = records.mapInArrow(_write(date), "archive string, content binary")
    archives.select("archive", F.col("content").cast("string")).write.partitionBy("archive").option("lineSep", LAST_FRAME).text(path)


_READ = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _page_of(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").partition("/")[0]
    return int(number) if number else None


def _read(with_payload: bool):
    def row(headers: dict[str, str], block: bytes) -> dict:
        head, _, payload = block.partition(b"\r\n\r\n")
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        full = headers["WARC-Type"] == "response"
        if full and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        return {"page_id": _page_of(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"), "record_type": headers["WARC-Type"],
                "payload_bytes": int(re.search(rb"Content-Length: (\d+)", head)[1]), "payload_digest": digest,
                "refers_to": None if full else _page_of(headers["WARC-Refers-To"]), "payload": payload if full and with_payload else None}

    def read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows, held = [], 0
                for headers, block in unpack_archive(archive.as_py()):
                    rows.append(row(headers, block))
                    held += len(block) if with_payload else 500
                    if held >= ARCHIVE_BYTES // 4:
                        yield pa.RecordBatch.from_pylist(rows, _READ)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _READ)

    return read_all


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives under ``path``.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``, ``refers_to``
    (the page stored in full) and ``payload``, null for revisits or if left out. Damaged records raise an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read(with_payload),
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored page, written to archives and read back."""
    path = work_dir(spark, "archives")
    write_archives(read(spark, data_dir, "pages", "page_id", "url", "html"), path)
    return read_archives(spark, path, with_payload=False).drop("payload", "url")
