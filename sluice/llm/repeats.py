"""Passages that occur more than once, found at growing lengths and removed.

Windows of half the length are looked at first.  Of each full window only the
half whose hash is smallest counts, so that equal windows choose alike and a
small part of all halves is compared.  Windows whose half is repeated, and
only those, are then compared at twice that length.  Words that a repeated
window covers are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import slices, stored
from sluice.llm.words import split_words, window_hashes, window_places


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` successive values, by doubling."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def _chosen(column: pa.Array, window: int) -> tuple:
    """Words, the places and rows of windows, the hashes of halves, and the half that each window chooses."""
    words, half = split_words(column), (window + 1) // 2
    place, row = window_places(words.first, window)
    hashes = window_hashes(words.hash, half)
    least = _slide(np.minimum, hashes, window - half + 1)[place] if len(place) else hashes[:0]
    return words, place, row, hashes, least


def _halves(window: int):
    """Each text's chosen halves; those that occur in it more than once are listed twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, place, row, hashes, least = _chosen(batch.column("text"), window)
            steps = window - (window + 1) // 2 + 1
            by_window = np.zeros(len(hashes) + steps - 1, dtype=np.uint64)
            by_window[place + steps - 1] = least
            # a half is chosen if it is the smallest of any window that holds it
            at = np.flatnonzero((_slide(np.maximum, by_window, steps) == hashes) & (hashes > 0)) if len(place) else place
            of = np.searchsorted(words.first, at, side="right") - 1
            order = np.lexsort((hashes[at], of))
            value, of = hashes[at][order], of[order]
            same = np.zeros(len(value) + 2, dtype=bool)
            same[1:-1][1:] = (value[1:] == value[:-1]) & (of[1:] == of[:-1])
            keep = ~(same[1:-1] & same[:-2])  # the first two of equal ones
            value, edges = value[keep], np.searchsorted(of[keep], np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(value.view(np.int64)))
            whole = [hashlib.sha256(b" ".join((x.as_buffer().to_pybytes() if x.is_valid else b"").split())).hexdigest() for x in batch.column("text").cast(pa.binary())]
            yield pa.record_batch([batch.column("doc_id"), batch.column("key"), pa.array(np.diff(words.first)), pa.array(whole), lists], names=["doc_id", "key", "n_words", "sha256", "halves"])

    return run


def _windows(window: int):
    """Start and hash of each window whose chosen half is among ``halves``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, place, row, _, least = _chosen(batch.column("text"), window)
            edges, known = np.searchsorted(row, np.arange(batch.num_rows + 1)), batch.column("halves")
            keep = np.concatenate([np.isin(least[a:b], known[i].values.to_numpy().view(np.uint64)) for i, (a, b) in enumerate(zip(edges, edges[1:]))])
            place, row = place[keep], row[keep]
            edges = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            start = pa.ListArray.from_arrays(edges, pa.array((place - words.first[row]).astype(np.int32)))
            value = pa.ListArray.from_arrays(edges, pa.array(window_hashes(words.hash, window)[place].view(np.int64)))
            yield pa.record_batch([batch.column("key"), start, value], names=["key", "start", "value"])

    return run


def _without(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            removed, kept = [], []
            for text, start in zip(batch.column("text").cast(pa.binary()), batch.column("start")):
                words, start = text.as_buffer().to_pybytes().split(), start.values.to_numpy()
                cover = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(cover, start, 1)
                np.add.at(cover, start + window, -1)
                keep = np.cumsum(cover[:-1]) == 0
                removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join(compress(words, keep)))
            yield pa.record_batch([batch.column("key"), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["key", "removed", "kept_text"])

    return run


def _repeated(rows: DataFrame, value: str) -> DataFrame:
    """The rows whose ``value`` occurs more than once."""
    again = rows.groupBy(value).agg(F.count("*").alias("n")).where("n > 1").select(value)
    return rows.join(again, value)


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove passages of at least ``window`` words that occur again anywhere in ``docs`` (``doc_id``, ``text``).

    A word goes if a window of ``window`` successive words covers it whose
    words also start at another place, in the same or another text; all of
    them go, the first as well.  Texts are compared as they were given.
    Returns for each row ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` (of the words left, joined by one space) and
    ``kept_text``: the words left where some were removed, else NULL.

    NULL and empty texts have no words, and texts under ``window`` words keep
    all.  Repeated rows are repeats of one another, also without an id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("key", F.md5("text"))
    halves = stored(docs.mapInArrow(_halves(window), "doc_id long, key string, n_words long, sha256 string, halves array<long>"), "halves")
    # equal texts are compared once, and lose all their words
    texts = halves.groupBy("key").agg(F.count("*").alias("copies"))
    one = halves.dropDuplicates(["key"]).select("key", F.explode("halves").alias("half"))
    found = _repeated(one, "half").groupBy("key").agg(F.collect_set("half").alias("halves"))
    doubled = docs.select("key", "text").join(found, "key").dropDuplicates(["key"])
    doubled = stored(doubled, "candidates")
    windows = stored(doubled.mapInArrow(_windows(window), "key string, start array<int>, value array<long>"), "windows")
    windows = windows.select("key", F.explode(F.arrays_zip("start", "value")).alias("w")).select("key", "w.start", "w.value")
    starts = _repeated(windows, "value").groupBy("key").agg(F.collect_list("start").alias("start"))
    rest = doubled.select("key", "text").join(starts, "key").mapInArrow(_without(window), "key string, removed long, kept_text string")

    all_gone = (F.col("copies") > 1) & (F.col("n_words") >= window)
    result = halves.select("doc_id", "key", "n_words", "sha256").join(texts, "key").join(rest, "key", "left")
    kept_text = F.when(all_gone, F.lit("")).otherwise(F.col("kept_text"))
    return result.select(
        "doc_id",
        "n_words",
        F.when(all_gone, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.coalesce(F.sha2(kept_text, 256), "sha256").alias("kept_sha256"),
        kept_text.alias("kept_text"),
    )
