"""Flat token files: ids one after another, documents parted by a separator id, no index.

Files are read in blocks.  A vectorised search finds the separators of each
block; the tokens and the last separator before each block, summed over the
blocks in order, then tell where its first document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.llm.tables import slices
from sluice.llm.tokens import TEXT_BYTES, encoder, shared_tokenizer

BLOCK_TOKENS = 1 << 20


def _ids(tokenizer: Broadcast, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value).encode
        for batch in slices(batches, "text", TEXT_BYTES):
            ids, at = encode(batch.column("text"))
            data = pa.py_buffer(ids.astype(f"<u{width}"))
            ends = pa.py_buffer(at * width)
            yield pa.record_batch([pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, ends, data]).cast(pa.binary())], names=["ids"])

    return run


def write_token_file(docs: DataFrame, folder: str, separator: int = 50256, tokenizer: str | None = None, width: int = 2) -> None:
    """Tokenize ``docs`` (``text``) into flat files of ``width``-byte little-endian ids in ``folder``.

    ``separator`` follows every document and must be an id that no text gives.
    NULL text is empty.  Each partition of ``docs`` becomes a file.
    """
    ids = docs.select(F.col("text").cast("string")).mapInArrow(_ids(shared_tokenizer(docs.sparkSession, tokenizer), width), "ids binary")
    # the separator's bytes stand where the text writer ends a line
    line_end = separator.to_bytes(width, "little").decode("latin-1")
    ids.select(F.col("ids").cast("string")).write.option("encoding", "ISO-8859-1").option("lineSep", line_end).text(folder)


def document_places(docs: DataFrame) -> DataFrame:
    """Where :func:`write_token_file` puts each row of ``docs``: ``part`` (the number in the file's name), ``document`` and ``doc_id``.

    ``docs`` must be read as it was for writing: the same files, not shuffled.
    """
    place = F.monotonically_increasing_id()
    return docs.select(F.shiftright(place, 33).alias("part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("document"), F.col("doc_id").cast("long"))


def _blocks(mark: bytes, cut: bytes, block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            file, split = batch.column("file"), batch.column("split")
            other = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(split[1:], split[:-1]))
            edges = [0, *(np.flatnonzero(other) + 1), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                data = np.frombuffer(cut.join([*batch.column("value").slice(a, b - a).to_pylist(), b""]), dtype=np.uint8)
                hit = np.ones(max(len(data) - len(mark) + 1, 0), dtype=bool)
                for i, byte in enumerate(mark):
                    hit &= data[i : i + len(hit)] == byte
                found, low = np.flatnonzero(hit), np.arange(0, len(data), block_bytes)
                ends = [x - y for x, y in zip(np.split(found, np.searchsorted(found, low[1:])), low)]
                sizes = np.diff(low, append=len(data))
                same = [pa.repeat(batch.column(name)[a], len(low)) for name in ("file", "size", "split")]
                columns = [*same, pa.array(number + np.arange(len(low))), pa.array(sizes), pa.array(ends, pa.list_(pa.int64()))]
                number += len(low)
                yield pa.record_batch(columns, names=["file", "size", "split", "block", "bytes", "ends"])

    return run


def document_lengths(spark: SparkSession, folder: str, separator: int = 50256, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Count the tokens of every document in the flat token files of ``folder``.

    Returns ``file``, ``document`` (its number in the file, from 0), ``start``
    (tokens of the file before it, separators included) and ``n_tokens``
    (without the separator).  Tokens after the last separator are a document
    that was cut short, and are listed as one.  An empty file has none.

    Files may have any size: Spark's text reader splits them at a byte that the
    separator does not hold, and a task keeps one batch of such lines.
    """
    mark = separator.to_bytes(width, "little")
    cut = next(x for x in range(0x0A, 0x80) if x not in mark)
    files = spark.read.option("lineSep", chr(cut)).text(folder)
    place = [F.col(f"_metadata.{x}").alias(y) for x, y in (("file_name", "file"), ("file_size", "size"), ("file_block_start", "split"))]
    lines = files.select(*place, F.col("value").cast("binary").alias("value"))
    found = "file string, size long, split long, block long, bytes long, ends array<long>"
    blocks = lines.mapInArrow(_blocks(mark, bytes([cut]), block_tokens * width), found)
    order = Window.partitionBy("file").orderBy("split", "block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("first", F.coalesce(F.sum("bytes").over(before), F.lit(0)))
    # bytes like a separator's that lie across two ids are none
    whole = F.filter(F.transform("ends", lambda x: x + F.col("first")), lambda x: x % width == 0)
    blocks = blocks.withColumn("ends", F.transform(whole, lambda x: (x / width).cast("long")))
    is_last = F.lead("block").over(order).isNull()
    stop = (F.least(F.col("first") + F.col("bytes"), "size") / width).cast("long")
    carried = F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before) + 1, F.lit(0))
    earlier = F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0))
    blocks = blocks.select("file", is_last.alias("is_last"), stop.alias("stop"), carried.alias("carried"), earlier.alias("earlier"), "ends")
    last = F.when(F.size("ends") > 0, F.try_element_at("ends", F.lit(-1)) + 1).otherwise(F.col("carried"))
    ends = F.when(F.col("is_last") & (F.col("stop") > last), F.concat("ends", F.array("stop"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("carried"), F.transform("ends", lambda x: x + 1))
    found = blocks.withColumn("starts", starts).withColumn("ends", ends).select("file", "earlier", "starts", F.posexplode("ends").alias("at", "end"))
    start = F.element_at("starts", F.col("at") + 1)
    return found.select("file", (F.col("earlier") + F.col("at")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
