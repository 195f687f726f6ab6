"""Web captures as WARC archives: writing them, and putting their records together again.

A capture is written as a request, a response and a metadata record; the first
and last name the second in ``WARC-Concurrent-To``.  A payload that another
page also has is stored once, and the other captures revisit it.  Records end
with two line ends, which Spark's text writer adds, so archives can lie on any
storage.  They are compressed with gzip.  Readers unpack them as they go, by the
records' lengths, never by line ends.
"""

from __future__ import annotations

import datetime
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import slices

#: Shorter payloads are stored again rather than revisited.
REVISIT_BYTES = 1000
RECORD = "record_id string, type string, concurrent_to string, uri string, fields map<string,string>, payload binary, payload_bytes long, payload_digest string"
_END = b"\r\n"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def _record(kind: str, record_id: str, date: str, uri: str, content_type: str, block: bytes, *more: str) -> bytes:
    """A WARC record without the two line ends after it."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", *more]
    lines += [f"Content-Type: {content_type}", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block


def _uri(url: str | None) -> str:
    return _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or "about:blank")


def _capture(date: str, page: int | None, url: str | None, payload: bytes, digest: str, original: int | None, original_url: str | None) -> list[bytes]:
    uri = _uri(url)
    own = [f"<urn:uuid:{uuid.uuid4()}>" for _ in range(3)]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind, more = "response", [f"WARC-Payload-Digest: sha1:{digest}"]
    if original is not None:
        kind, payload = "revisit", b""
        more.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        more += [f"WARC-Refers-To-Target-URI: {_uri(original_url)}", f"WARC-Refers-To-Date: {date}"]
    told = {"page": page, "duplicate-of": original}
    told = "".join(f"{k}: {v}\r\n" for k, v in told.items() if v is not None).encode()
    with_response = f"WARC-Concurrent-To: {own[0]}"
    return [
        _record("request", own[1], date, uri, "application/http;msgtype=request", b"GET / HTTP/1.1\r\n\r\n", with_response),
        _record(kind, own[0], date, uri, "application/http;msgtype=response", http + payload, *more),
        _record("metadata", own[2], date, uri, "application/warc-fields", told, with_response),
    ]


def _written(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "payload"):
            rows = zip(*(part.column(x).to_pylist() for x in ("page_id", "url", "payload", "digest", "original", "original_url")))
            yield pa.record_batch([pa.array([r for row in rows for r in _capture(date, *row)], pa.binary())], names=["record"])

    return run


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a capture to ``folder``.

    The payload is ``html`` in UTF-8; NULL is empty.  Of equal payloads of at
    least ``REVISIT_BYTES`` bytes, that of the largest ``page_id`` is stored,
    as often as this id comes with it; the others revisit it.  Where none of
    them has an id, all are stored.  Without rows there are no records.  All
    records carry the time of writing as their date.
    """
    date = f"{datetime.datetime.now(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    seen = pages.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.max_by("url", "page_id").alias("original_url"), F.count("*").alias("n")
    )
    again = seen.where("n > 1 and original is not null").drop("n")
    original = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    rows = pages.join(again, "digest", "left").withColumn("original", original)
    records = rows.mapInArrow(_written(date), "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(_END) if b":" in line)
    return {k.decode("utf-8", "replace").strip().lower(): v.decode("utf-8", "replace").strip() for k, _, v in pairs}


def _parsed(head: dict[str, str], block: bytes) -> tuple:
    kind, told, payload = head.get("warc-type"), {}, None
    if kind in ("response", "revisit"):
        http, _, payload = block.partition(_END * 2)
        told = _fields(http)
    elif head.get("content-type") == "application/warc-fields":
        told = _fields(block)
    digest, size = head.get("warc-payload-digest", "").removeprefix("sha1:"), None
    if kind == "response":
        size, found = len(payload), hashlib.sha1(payload).hexdigest()
        if digest and found != digest:
            raise ValueError(f"{head.get('warc-record-id')}: the payload does not match its digest")
        digest = found
    elif kind == "revisit":
        size = int(told["content-length"]) if "content-length" in told else None
    return head.get("warc-record-id"), kind, head.get("warc-concurrent-to"), head.get("warc-target-uri"), list(told.items()), payload, size, digest or None


def _header(archive: gzip.GzipFile) -> bytes:
    """What stands before the next empty line."""
    lines = []
    while (line := archive.readline()) not in (_END, b""):
        lines.append(line)
    return b"".join(lines)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string()] * 4 + [pa.map_(pa.string(), pa.string()), pa.binary(), pa.int64(), pa.string()]
    names = [x.split()[0] for x in RECORD.split(", ")]
    for batch in batches:
        for data in batch.column("content"):
            archive, rows, held = gzip.open(pa.BufferReader(data.as_buffer())), [], 0
            while version := archive.readline():
                if not version.startswith(b"WARC/"):
                    raise ValueError(f"no WARC record before byte {archive.tell()}")
                fields = _fields(_header(archive))
                size = int(fields["content-length"])
                block = archive.read(size)
                if len(block) < size or archive.read(4) != _END * 2:
                    raise ValueError(f"{fields.get('warc-record-id')}: the record is cut short")
                rows.append(_parsed(fields, block))
                held += size
                if held > 4 << 20:
                    yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)
                    rows, held = [], 0
            if rows:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``; payloads are checked against their digests.

    ``fields`` holds the HTTP header of a response or revisit, and what a
    metadata record says.  An archive may have any size unpacked, but is under
    2 GB as it lies.
    """
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_scanned, RECORD)


def transactions(records: DataFrame, *columns: str) -> DataFrame:
    """One row for each capture: ``record_id``, ``request``, ``response`` and ``metadata``.

    Records are joined by what they are concurrent to: each goes to the record
    that it names, or to itself, and one shuffle brings them together.  The
    three are structs of ``columns`` (default: all), NULL where the archives
    lack the record.  ``response`` may be a revisit; of several records of one
    kind, that with the largest id counts.
    """
    columns = columns or tuple(records.columns)
    kinds = {"request": ["request"], "response": ["response", "revisit"], "metadata": ["metadata"]}

    def of(types: list[str]) -> Column:
        return F.max_by(F.struct(*columns), F.when(F.col("type").isin(types), F.col("record_id")))

    capture = F.coalesce("concurrent_to", "record_id").alias("capture")
    found = records.groupBy(capture).agg(*(of(types).alias(name) for name, types in kinds.items()))
    return found.withColumnRenamed("capture", "record_id")
