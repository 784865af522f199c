"""WARC archives: one gzip member per record, revisit records for repeated payloads, a salvage reader."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm import ship_package

GZIP_START = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/\d\.\d\r\n")
VERSION_OR_GZIP = re.compile(VERSION.pattern + b"|" + re.escape(GZIP_START))
READ_BYTES = 1 << 13
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def compress(data: bytes) -> bytes:
    """One gzip member without a time stamp."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


#: Every record ends with two line breaks. Spark's text writer puts them after each row as a member of their own.
RECORD_END = b"\r\n\r\n"


def record_id(key: object) -> str:
    """Stable record id of a key."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{key}')}>"


def record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit without content if ``refers_to`` names the page of equal payload.

    The content is the payload itself, as a resource that was fetched without protocol headers.
    """
    body = b"" if refers_to is not None else payload
    fields = [("WARC-Type", "revisit" if refers_to is not None else "response"), ("WARC-Record-ID", record_id(key)),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("Content-Type", "text/html"),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("X-Payload-Length", str(len(payload))),
              ("Content-Length", str(len(body)))]
    fields += [("X-Page-ID", str(key))] if key is not None else []
    fields += [("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))] if url else []
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", record_id(refers_to)),
                   ("X-Refers-To-Page-ID", str(refers_to))]
    return b"WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields).encode() + b"\r\n" + body


def write_warc(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
               payload_column: str = "html", least_revisit: int = 100) -> None:
    """Write a record for every page; of equal payloads, the smallest id is kept and the others revisit it.

    Payloads are UTF-8 (null: empty); those under ``least_revisit`` bytes are always written whole. Null
    ids come after all others and never stand for them. Rows that repeat the kept id all carry the
    payload. Only digests are grouped; a payload moves once.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    kept = (pages.where(F.octet_length(payload) >= least_revisit)
            .groupBy(F.sha2(payload, 256).alias("kept_digest")).agg(F.min(F.col(id_column).cast("long")).alias("kept"),
                                                                    F.count("*").alias("copies"))
            .where("copies > 1 and kept is not null").drop("copies"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [compress(record(*row.values())) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])

    (rows.join(kept, F.col("digest") == F.col("kept_digest"), "left")
     .select("id", "url", "payload", "digest", F.when(~F.col("kept").eqNullSafe(F.col("id")), F.col("kept")).alias("refers_to"))
     .mapInArrow(write, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", compress(RECORD_END).decode("latin-1")).option("encoding", "ISO-8859-1").text(path))


@dataclass
class Gap:
    """Bytes of an archive that belong to no whole record."""

    start: int
    stop: int
    reason: str


@dataclass
class Record:
    """A whole record and where its bytes lie in the archive."""

    start: int
    stop: int
    fields: dict[str, str]
    body: bytes


def _member(data: bytes, at: int) -> tuple[bytes, int] | str:
    """Content and end of the gzip member that starts at ``at``, or what is wrong."""
    unpacker, end, parts = zlib.decompressobj(31), at, []
    try:
        while not unpacker.eof:
            if end == len(data):
                return "gzip member cut short"
            parts.append(unpacker.decompress(data[end:end + READ_BYTES]))
            end = min(end + READ_BYTES, len(data))
    except zlib.error:
        return "broken gzip member"
    return b"".join(parts), end - len(unpacker.unused_data)


def _parse(data: bytes, at: int) -> tuple[dict[str, str], int, int] | str:
    """Fields, first and last byte of the content of the record that starts at ``at``, or what is wrong."""
    version = VERSION.match(data, at)
    head = data.find(b"\r\n\r\n", at) if version else -1
    if head < 0:
        return "no record header"
    fields = {}
    for line in data[version.end():head].split(b"\r\n"):
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon:
            return "broken header line"
        fields[name.strip().lower()] = value.strip()
    length = fields.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return "no content length"
    begin, end = head + 4, head + 4 + int(length)
    if end > len(data):
        return "content cut short"
    digest = fields.get("warc-payload-digest", "")
    if (fields.get("warc-type") != "revisit" and digest.startswith("sha256:")
            and hashlib.sha256(data[begin:end]).hexdigest() != digest[7:]):
        return "payload digest differs"
    return fields, begin, end


def _records(data: bytes, start: re.Pattern = VERSION_OR_GZIP) -> Iterator[Record | Gap]:
    """Records of bytes that may be plain or gzipped from one record to the next.

    After a failed check the search goes on at the next match of ``start``: a version line or a gzip member.
    The content of a member is searched for version lines only, and what it holds lies where the member lies.
    """
    at = 0
    while at < len(data):
        if data.startswith(b"\r\n", at):
            at += 2
            continue
        if start is VERSION_OR_GZIP and data.startswith(GZIP_START, at):
            found = _member(data, at)
            if not isinstance(found, str):
                content, stop = found
                for item in _records(content, VERSION):
                    item.start, item.stop = at, stop
                    yield item
                at = stop
                continue
        else:
            found = _parse(data, at)
            if not isinstance(found, str) and (data.startswith(RECORD_END, found[2]) or found[2] == len(data)):
                fields, begin, end = found
                yield Record(at, end, fields, data[begin:end])
                at = end
                continue
        following = start.search(data, at + 1)
        stop = following.start() if following else len(data)
        yield Gap(at, stop, found if isinstance(found, str) else "no line breaks after the content")
        at = stop


def salvage(data: bytes) -> Iterator[Record | Gap]:
    """Whole records of a plain or gzipped archive and the byte gaps between them, in order.

    Gaps that touch are one. Places of gzipped records are those of their members.
    """
    gap = None
    for item in _records(data):
        if isinstance(item, Gap):
            if gap and item.start <= gap.stop:
                gap.stop = max(gap.stop, item.stop)
                continue
            if gap:
                yield gap
            gap = item
        else:
            if gap:
                yield gap
            gap = None
            yield item
    if gap:
        yield gap


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All whole records and all quarantined gaps of the archives in a folder.

    One row each: ``file, start, stop, gap_reason`` (null for records), ``page_id, url, record_type,
    payload_digest, payload_bytes, refers_to`` and ``payload`` (null for revisits and gaps). One task holds
    one archive at a time, so archives should stay well below a task's memory.
    """
    ship_package(spark)
    schema = ("file string, start long, stop long, gap_reason string, page_id long, url string, record_type string, "
              "payload_digest string, payload_bytes long, refers_to long, payload binary")

    def number(text: str | None) -> int | None:
        return int(text) if text and text.isascii() and text.isdigit() else None

    def row(file: str, item: Record | Gap) -> tuple:
        if isinstance(item, Gap):
            return file, item.start, item.stop, item.reason, *[None] * 7
        fields, kind = item.fields, item.fields.get("warc-type")
        whole = kind != "revisit"
        return (file, item.start, item.stop, None, number(fields.get("x-page-id")), fields.get("warc-target-uri"), kind,
                fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
                len(item.body) if whole else number(fields.get("x-payload-length")),
                number(fields.get("x-refers-to-page-id")), item.body if whole else None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for item in salvage(content.as_py()):
                    rows.append(row(file, item))
                    if len(rows) == 500:
                        yield _batch(rows)
                        rows = []
                yield _batch(rows)

    names = [field.split()[0] for field in schema.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[field.split()[1]] for field in schema.split(", ")]

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

    return (spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema))
