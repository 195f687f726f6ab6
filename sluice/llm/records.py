"""Token files of length-delimited binary records, with an offset index.

A record is framed as::

    length of the payload     4 bytes, little-endian
    checksum of the length    4 bytes
    payload                   8 bytes of document id, then its token ids
    checksum of the payload   4 bytes
    line feed

Token ids take 2 bytes where the vocabulary allows it, else 4.  Checksums are
CRC-32, rotated by 15 bits and shifted by a constant, so that data that hold
checksums of their own stay safe.  The line feed lets Spark's own text writer
put the frames on any storage; readers go by the lengths alone.

The index is a table with a row for each record: file, offset, length, number
of tokens.  With it, records can be read in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.llm.tables import slices
from sluice.llm.tokens import TEXT_BYTES, encoder, shared_tokenizer

#: Stands for a missing document id.
NO_ID = -(1 << 63)
INDEX = "file string, offset long, length long, doc_id long, n_tokens long"


def masked_checksum(data: bytes | memoryview) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """A record without its closing line feed."""
    size = struct.pack("<I", len(payload))
    return b"".join((size, struct.pack("<I", masked_checksum(size)), payload, struct.pack("<I", masked_checksum(payload))))


def _framed(tokenizer: Broadcast, end_id: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value).encode
        for batch in slices(batches, "text", TEXT_BYTES):
            ids, at = encode(batch.column("text"))
            ids, end = ids.astype(f"<u{width}"), np.array([end_id], dtype=f"<u{width}").tobytes()
            doc = batch.column("doc_id").fill_null(NO_ID).to_pylist()
            frames = [frame(struct.pack("<q", d) + ids[a:b].tobytes() + end) for d, a, b in zip(doc, at, at[1:])]
            yield pa.record_batch([pa.array(frames, pa.binary())], names=["frame"])

    return run


def write_records(docs: DataFrame, folder: str, end_id: int = 2, tokenizer: str | None = None, width: int = 2) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them to ``folder`` in ascending order of id.

    Files follow one another by name.  NULL text is empty, rows without an id
    come first, and repeated rows stay.  ``width`` is 2 for vocabularies of up
    to 65,536 ids, else 4.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    frames = docs.mapInArrow(_framed(shared_tokenizer(docs.sparkSession, tokenizer), end_id, width), "frame binary")
    frames.select(F.col("frame").cast("string")).write.text(folder)


def _scanned(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column("file"), batch.column("content")):
                data, at, rows = memoryview(data.as_buffer()), 0, []
                while at < len(data):
                    size, check, doc = struct.unpack_from("<IIq", data, at)
                    if masked_checksum(data[at : at + 4]) != check:
                        raise ValueError(f"{file}: damaged length at byte {at}")
                    rows.append((at, size + 13, None if doc == NO_ID else doc, (size - 8) // width))
                    at += size + 13
                columns = [pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 4
                yield pa.record_batch([pa.repeat(file, len(rows)), *columns], names=["file", "offset", "length", "doc_id", "n_tokens"])

    return run


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def record_index(spark: SparkSession, folder: str, width: int = 2) -> DataFrame:
    """The offset index of a folder of records, from the lengths alone."""
    return _files(spark, folder).mapInArrow(_scanned(width), INDEX)


def _read(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data, places in zip(batch.column("file"), batch.column("content"), batch.column("places")):
                data, offsets, sums = memoryview(data.as_buffer()), [], []
                for place in places.as_py():
                    a, b = place["offset"], place["offset"] + place["length"]
                    if masked_checksum(data[a + 8 : b - 5]) != struct.unpack_from("<I", data, b - 5)[0]:
                        raise ValueError(f"{file}: damaged record at byte {a}")
                    offsets.append(a)
                    sums.append(zlib.crc32(np.frombuffer(data[a + 16 : b - 5], dtype=f"<u{width}").astype("<u4")))
                yield pa.record_batch([pa.repeat(file, len(sums)), pa.array(offsets, pa.int64()), pa.array(sums, pa.int64())], names=["file", "offset", "ids_crc32"])

    return run


def read_checksums(spark: SparkSession, folder: str, index: DataFrame, width: int = 2) -> DataFrame:
    """``(file, offset, ids_crc32)`` of the records that ``index`` lists, each verified.

    ``ids_crc32`` covers the ids as little-endian 32-bit integers.
    """
    places = index.groupBy("file").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
    return _files(spark, folder).join(places, "file").mapInArrow(_read(width), "file string, offset long, ids_crc32 long")


def token_starts(index: DataFrame) -> DataFrame:
    """Add ``start``, the tokens of all records before each, to an index.

    Files are summed first, so that only one row a file is ordered as a whole.
    """
    totals = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.coalesce(F.sum("n_tokens").over(Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return index.join(totals.select("file", before.alias("before")), "file").withColumn("start", F.col("before") + within).drop("before")
