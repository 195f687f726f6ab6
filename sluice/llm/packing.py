"""Packing tokenized documents into sequences of one length.

A document is cut into full sequences and a rest.  Rests are dealt into random
groups by a hash, and each group is packed alone, first fit decreasing: the
largest rest first, each into the first sequence with room.  A tournament tree
over the sequences' room finds that sequence in logarithmic time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import slices, stored
from sluice.llm.tokens import TEXT_BYTES, encoder, shared_tokenizer

#: Documents in a group; larger groups pad less, smaller ones take less memory.
GROUP = 20_000


class Bins:
    """Bins of one capacity, in the order they were opened, for at most ``most`` items."""

    def __init__(self, capacity: int, most: int):
        self._leaves = 1 << max(0, math.ceil(math.log2(max(most, 1))))
        self._room = [capacity] * (2 * self._leaves)
        self._capacity = capacity

    def place(self, size: int) -> tuple[int, int]:
        """Put an item into the first bin with room; returns the bin and where the item starts."""
        room, at = self._room, 1
        while at < self._leaves:
            at *= 2
            if room[at] < size:
                at += 1
        offset = self._capacity - room[at]
        room[at] -= size
        found = at - self._leaves
        while at > 1:  # the winner of each match is the larger room
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
        return found, offset


def _pieces(tokenizer: Broadcast, end_id: int, length: int):
    """Checksums of each document's sequences and of its rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value).encode
        for batch in slices(batches, "text", TEXT_BYTES):
            ids, at = encode(batch.column("text"))
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            at = at + np.arange(len(at))
            sums = [[zlib.crc32(ids[k : min(k + length, b)]) for k in range(a, b, length)] for a, b in zip(at, at[1:])]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(at)), pa.array(sums, pa.list_(pa.int64()))], names=["doc_id", "doc_tokens", "sums"])

    return run


def _packed(length: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_tokens", "doc_id"], kind="stable")
        tokens = group["doc_tokens"].to_numpy()
        full, rest = tokens // length, tokens % length
        base = int(group["group"].iloc[0]) << 40
        bins = Bins(length, int((rest > 0).sum()))
        placed = np.zeros((len(group), 2), dtype=np.int64)
        for i in np.argsort(-rest, kind="stable"):
            if rest[i]:
                placed[i] = bins.place(int(rest[i]))
        used = int(placed[rest > 0, 0].max(initial=-1)) + 1
        count = full + (rest > 0)
        row = np.repeat(np.arange(len(group)), count)
        part = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        is_full = part < full[row]
        return pd.DataFrame(
            {
                "doc_id": group["doc_id"].to_numpy()[row],
                "start": part * length,
                "length": np.where(is_full, length, rest[row]),
                "ids_crc32": np.concatenate(group["sums"].to_numpy()),
                "doc_tokens": tokens[row],
                "sequence_id": base + np.where(is_full, used + np.cumsum(is_full) - 1, placed[row, 0]),
                "offset": np.where(is_full, 0, placed[row, 1]),
            }
        )

    return run


def packed_sequences(docs: DataFrame, length: int = 2048, end_id: int = 1, tokenizer: str | None = None, seed: int = 1) -> DataFrame:
    """Pack all of ``docs`` (``doc_id``, ``text``) into sequences of ``length`` tokens.

    A document is the ids of its text and ``end_id``; NULL text is empty.
    Returns a row for each piece: ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place
    there, without gaps from 0).  What is left of a sequence is padding.
    Repeated rows are packed as often as they come, and rows without an id
    like others.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = docs.mapInArrow(_pieces(shared_tokenizer(docs.sparkSession, tokenizer), end_id, length), "doc_id long, doc_tokens long, sums array<long>")
    pieces = stored(pieces, "pieces")
    groups = max(1, math.ceil(pieces.count() / GROUP))
    # the checksum tells documents with one id apart, so that no id can fill a group
    group = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "sums"), F.lit(groups)).alias("group")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return pieces.select("*", group).groupBy("group").applyInPandas(_packed(length), schema)
