"""Web archives as seekable Zstandard bundles.

A bundle holds WARC records in independently compressed frames of about a megabyte, followed by
the seek table of the Zstandard seekable format in a skippable frame, so any frame can be read
by itself. An index table maps each record to its bundle, frame and place within the frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 128 << 20
# Marks of the seekable format: skippable frame, its header and the footer's last word.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
INDEX_SCHEMA = "page_id bigint, bundle string, frame int, frame_start bigint, frame_bytes bigint, record_start bigint, record_bytes bigint"
RECORD_SCHEMA = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
                 "refers_to bigint, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` is given.

    Both carry the HTTP headers, so a revisit still tells the payload's length.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url is not None else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to is not None else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to is not None else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of an uncompressed frame, as rows of ``RECORD_SCHEMA``."""
    def number(value: str | None) -> int | None:
        digits = (value or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        block = data[end + 4:end + 4 + int(headers["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
        response = headers["WARC-Type"] == "response"
        digest = payload_digest(payload) if response else headers["WARC-Payload-Digest"].removeprefix("sha1:")
        yield (number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), length, digest, headers["WARC-Type"],
               number(headers.get("WARC-Refers-To")), payload if response else None)
        at = end + 4 + len(block) + 4


class BundleWriter:
    """Writes one bundle and lists where its records are."""

    def __init__(self, folder: str, name: str):
        system, path = fs.FileSystem.from_uri(folder)
        self.name, self.out = name, system.open_output_stream(f"{path}/{name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.written, self.filled = 0, 0
        self.waiting: list[bytes] = []
        self.ids: list[int | None] = []

    def add(self, page_id: int | None, record: bytes) -> list[tuple]:
        self.waiting.append(record)
        self.ids.append(page_id)
        self.filled += len(record)
        return self.flush() if self.filled >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        """Compress the waiting records as a frame; the index rows of these records."""
        if not self.waiting:
            return []
        frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self.waiting))
        self.out.write(frame)
        rows, start = [], 0
        for page_id, record in zip(self.ids, self.waiting):
            rows.append((page_id, self.name, len(self.frames), self.written, len(frame), start, len(record)))
            start += len(record)
        self.frames.append((len(frame), self.filled))
        self.written += len(frame)
        self.waiting, self.ids, self.filled = [], [], 0
        return rows

    def close(self) -> list[tuple]:
        rows = self.flush()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer)
        self.out.close()
        return rows


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []
    size = 0
    for row in rows:
        waiting.append(row)
        size += 100 + len(row[-1] or b"") if schema.types[-1] == pa.binary() else 100
        if size >= most:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in waiting], schema)
            waiting, size = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in waiting], schema)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in schema.split(", "))])


def write_archive(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) to bundles in ``folder``.

    The payload is the html in UTF-8, empty if null. Of equal payloads of at least
    ``revisit_bytes`` bytes, the row with the smallest page_id becomes the response and the others
    revisits of it; shorter payloads are all responses. A row without a page_id is never referred
    to. Repeated rows with the response's id are responses too. Other columns are ignored.

    ``folder`` must be one that all executors reach; bundles of failed attempts stay there, but
    the index (returned, and kept in ``folder``/index) lists only those of successful ones.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    first = (pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
             .where(F.col("size") >= revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    refers_to = F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))
    schema = _arrow(INDEX_SCHEMA)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            bundle = None
            for row in (r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")))):
                bundle = bundle or BundleWriter(folder, f"{uuid.uuid4().hex}.warc.zst")
                yield from bundle.add(row[0], warc_record(row[0], row[1], row[2].encode(), row[3], date))
                if bundle.written >= BUNDLE_BYTES:
                    yield from bundle.close()
                    bundle = None
            if bundle:
                yield from bundle.close()
        return _batches(rows(), schema, 4 << 20)

    linked = keyed.join(first, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    linked.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def frame_table(bundle: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the seek table at the end of a bundle."""
    size = bundle.size()
    bundle.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", bundle.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file does not end in a seek table")
    bundle.seek(size - 9 - 8 * frames)
    table, start = [], 0
    for compressed, _ in struct.iter_unpack("<II", bundle.read(8 * frames)):
        table.append((start, compressed))
        start += compressed
    return table


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive in ``folder``: page_id, url, payload_bytes, payload_digest,
    record_type, refers_to and, for responses, the payload, with the digest taken from it anew."""
    bundles = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index").select("bundle").distinct()
    schema = _arrow(RECORD_SCHEMA)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)

        def rows() -> Iterator[tuple]:
            for name in (n for batch in batches for n in batch.column("bundle").to_pylist()):
                with system.open_input_file(f"{path}/{name}") as bundle:
                    for start, size in frame_table(bundle):
                        bundle.seek(start)
                        yield from parse_records(zstandard.ZstdDecompressor().decompress(bundle.read(size)))
        return _batches(rows(), schema, 4 << 20)

    # The list of bundles is short, and Spark would read them all in one task.
    return bundles.repartition(max(1, bundles.count())).mapInArrow(read, RECORD_SCHEMA)


def fetch_records(spark: SparkSession, folder: str, page_ids: list[int]) -> list[tuple]:
    """The records of a few pages, reading one frame for each: rows as in ``read_archive``."""
    system, path = fs.FileSystem.from_uri(folder)
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index").where(F.col("page_id").isin(page_ids))
    found = []
    for at in index.collect():
        with system.open_input_file(f"{path}/{at['bundle']}") as bundle:
            bundle.seek(at["frame_start"])
            frame = zstandard.ZstdDecompressor().decompress(bundle.read(at["frame_bytes"]))
        found += parse_records(frame[at["record_start"]:at["record_start"] + at["record_bytes"]])
    return found
