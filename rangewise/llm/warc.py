"""Web archives (WARC 1.1) of pages, with every record readable on its own.

Crawled pages are first written as plain archives, each a single gzip stream. The normaliser
inflates such a stream once, from front to end, and writes every record as a gzip member of its
own. A sidecar index holds the place of each record, so a reader fetches one without the rest.

A member's header states its sizes in the skip-length field ("sl") that the WARC standard
describes. Groups of members end with an empty member, which readers of gzip files pass over.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangewise.llm.storage import new_folder, written

RECORD_END = "\r\n\r\n"
GROUP_BYTES = 1 << 20
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A gzip member without content: header, an empty final block, checksum and size.
EMPTY_MEMBER = "\x1f\x8b\x08\0\0\0\0\0\0\xff\x03\0\0\0\0\0\0\0\0\0"
#: Header with an extra field of 12 bytes: "sl", its length, compressed and plain size.
MEMBER_HEADER = "<3sB4sBBH2sHII"
MEMBER_HEADER_SIZE = struct.calcsize(MEMBER_HEADER)


def page_records(pages: DataFrame, date: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 100) -> DataFrame:
    """One WARC record per page, as text without its closing line ends.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest key
    becomes a response and the others revisit it without repeating the payload. A null payload
    counts as empty; a null url is left out. Repeated rows give repeated records.
    """
    payload = F.coalesce(pages[html].cast("string"), F.lit(""))
    rows = pages.select(pages[key].cast("long").alias("key"), pages[url].cast("string").alias("url"), payload.alias("payload"))
    digests = written(rows.select("key", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size")).distinct())
    first = digests.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("key").alias("response"))
    about = digests.join(first, "digest", "left").select(F.col("key").alias("page"), "digest", "size", "response")
    same = F.col("key").eqNullSafe(F.col("page")) & (F.sha2("payload", 256) == F.col("digest"))
    rows = rows.join(about, same)
    revisit = F.col("response") < F.col("key")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"), line("Content-Length", F.col("size")), F.lit("\r\n"))
    body = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    name = lambda c: F.concat(F.lit("<urn:page:"), c, F.lit(">"))
    return rows.select(
        F.concat(
            F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
            line("WARC-Record-ID", name(F.coalesce(F.col("key").cast("string"), F.lit("")))), line("WARC-Date", F.lit(date)),
            F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")), F.lit("")),
            line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
            F.when(revisit, F.concat(line("WARC-Refers-To", name(F.col("response"))), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(F.lit("")),
            line("Content-Type", F.lit("application/http;msgtype=response")), line("Content-Length", F.octet_length(body)), F.lit("\r\n"), body,
        ).alias("record")
    )


def write_plain_archives(records: DataFrame, folder: str) -> None:
    """Write records to a new folder of archives that are one gzip stream each."""
    records.write.option("compression", "gzip").option("lineSep", RECORD_END).text(folder)


def _plain_records(content: memoryview) -> Iterator[bytes]:
    """The records of one gzip stream, inflated piece by piece."""
    stream, held, at = zlib.decompressobj(31), b"", 0
    while at < len(content) or held:
        head = held.find(b"\r\n\r\n")
        size = int(re.search(rb"\r\nContent-Length: (\d+)", held[: head + 2])[1]) + head + 8 if head >= 0 else len(held) + 1
        if size <= len(held):
            yield held[:size]
            held = held[size:]
            continue
        if at >= len(content):
            raise ValueError("the archive ends within a record")
        # A record that is longer than what is held needs at least the rest of it.
        parts = [held]
        missing = size - len(held)
        while missing > 0 and at < len(content):
            parts.append(stream.decompress(content[at : at + READ_BYTES]))
            at += READ_BYTES
            missing -= len(parts[-1])
        held = b"".join(parts)


def member(record: bytes) -> bytes:
    """A record as a gzip member that states its own sizes."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    data = packer.compress(record) + packer.flush()
    header = struct.pack(MEMBER_HEADER, b"\x1f\x8b\x08", 4, b"\0" * 4, 0, 255, 12, b"sl", 8, len(data), len(record))
    return header + data + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _members(content: memoryview) -> Iterator[tuple[int, int]]:
    """Offset and length of each member with a record, found from header to header."""
    at = 0
    while at < len(content):
        if not content[at + 3]:  # an empty member between groups
            at += len(EMPTY_MEMBER)
            continue
        length = MEMBER_HEADER_SIZE + struct.unpack_from(MEMBER_HEADER, content, at)[8] + 8
        yield at, length
        at += length


def normalize_archives(spark: SparkSession, plain: str, folder: str) -> None:
    """Rewrite the archives in ``plain`` to ``folder``: ``data`` with a member per record, and ``index``.

    The index is a Parquet table with ``file``, ``offset``, ``length``, ``key`` and ``type``.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                group, size = [], 0
                for record in _plain_records(memoryview(content.as_buffer())):
                    group.append(member(record))
                    size += len(group[-1])
                    if size >= GROUP_BYTES:
                        yield pa.RecordBatch.from_pydict({"members": [b"".join(group)]})
                        group, size = [], 0
                if group:
                    yield pa.RecordBatch.from_pydict({"members": [b"".join(group)]})

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                content, rows = memoryview(content.as_buffer()), []
                for at, length in _members(content):
                    head = zlib.decompressobj(31).decompress(content[at : at + length], 256)
                    rows.append((file, at, length, _page(head, b"WARC-Record-ID"), re.search(rb"WARC-Type: (\w+)", head)[1].decode()))
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string())
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["file", "offset", "length", "key", "type"])

    found = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(plain).select("content")
    members = found.mapInArrow(rewrite, "members binary").select(F.col("members").cast("string"))
    members.write.options(compression="none", lineSep=EMPTY_MEMBER, encoding="ISO-8859-1").text(f"{folder}/data")
    _files(spark, folder).mapInArrow(places, "file int, offset long, length long, key long, type string").write.parquet(f"{folder}/index")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    number = F.regexp_extract("path", r"part-(\d+)", 1).cast("int")
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/data").select(number.alias("file"), "content")


def _page(head: bytes, name: bytes) -> int | None:
    found = re.search(rb"\r\n" + name + rb": <urn:page:(-?\d+)>", head)
    return int(found[1]) if found else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives: ``key``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``payload``.

    Size and digest (lower-case hex of SHA-256) are those of the full payload; for a revisit they
    come from its headers and ``payload`` is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                content, rows, held = memoryview(content.as_buffer()), [], 0
                for at, length in _members(content):
                    record = zlib.decompress(content[at : at + length], 31)
                    head, _, rest = record.partition(b"\r\n\r\n")
                    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
                    kind = re.search(rb"WARC-Type: (\w+)", head)[1].decode()
                    if kind == "revisit":
                        size, payload = int(re.search(rb"Content-Length: (\d+)", http)[1]), None
                        digest = re.search(rb"WARC-Payload-Digest: sha256:(\w+)", head)[1].decode()
                    else:
                        size, digest = len(payload), sha256(payload).hexdigest()
                    rows.append((_page(head, b"WARC-Record-ID"), size, digest, kind, _page(head, b"WARC-Refers-To"), payload))
                    held += len(record)
                    if held >= 8 * GROUP_BYTES:
                        yield _record_table(rows)
                        rows, held = [], 0
                yield _record_table(rows)

    schema = "key long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return _files(spark, folder).select("content").mapInArrow(read, schema)


def _record_table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
    names = ["key", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, kinds)], names=names)


def archive_pages(pages: DataFrame, folder: str, date: str, **columns: str) -> None:
    """Write pages as normalised archives to a new ``folder``; see ``page_records`` for ``columns``."""
    plain = new_folder(pages.sparkSession)
    write_plain_archives(page_records(pages, date, **columns), plain)
    normalize_archives(pages.sparkSession, plain, folder)
