"""Stretches of text that repeat themselves over and over.

A run is a stretch of words with a period: words so far apart are identical.
A word that a run of four periods contains occurs in it four times at least.
So a text is cut at every word that is rarer, and each piece again at the words
that are rare within it, until nothing changes; most texts then have little
left.  What is left is scanned for lags: at each window length, how far it is
to the next equal window.  Within a run of period ``q`` that distance is ``q``
from every word on, for windows of between ``q`` and ``2 * q`` words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import slices
from sluice.llm.words import split_words

#: A run has so many periods and so many words at least.
PERIODS, WORDS = 4, 6


def _pieces(word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that are frequent enough in their piece of a text, and the piece each is in."""
    place, piece = np.arange(len(word)), text
    while len(place):
        _, name, count = np.unique(piece * len(word) + word[place], return_inverse=True, return_counts=True)
        keep = count[name] >= PERIODS
        keep &= np.bincount(piece)[piece] >= WORDS
        if keep.all():
            break
        place, piece = place[keep], piece[keep]
        new = (np.diff(place, prepend=-2) != 1) | (np.diff(piece, prepend=-1) != 0)
        piece = np.cumsum(new) - 1
    return place, piece


def find_runs(word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and period.

    ``word`` are the words of texts that follow one another, as numbers, and
    ``text`` tells, in rising order, which text each is of.
    """
    word = np.unique(word, return_inverse=True)[1]
    place, piece = _pieces(word, text)
    n = len(place)
    size = np.bincount(piece, minlength=1)[piece] if n else place
    left = np.searchsorted(piece, piece, side="right") - np.arange(n)
    name = np.unique(piece * len(word) + word[place], return_inverse=True)[1] if n else place
    found, width = [np.zeros((3, 0), dtype=np.int64)], 1
    while True:
        window = 2 * width
        at = np.flatnonzero((left >= window) & (size >= PERIODS * width))
        if not len(at):
            break
        key = name[at] * n + name[at + width]
        order = np.argsort(key, kind="stable")
        same = np.diff(key[order]) == 0
        at = at[order]
        name = np.zeros(n, dtype=np.int64)
        name[at[1:]] = np.cumsum(~same)
        lag = np.zeros(n + 1, dtype=np.int64)
        lag[at[:-1][same]] = np.diff(at)[same]
        edge = np.flatnonzero(np.diff(lag, prepend=0))
        start, period, steps = edge[:-1], lag[edge[:-1]], np.diff(edge)
        length = steps + window + period - 1
        good = (period >= width) & (period < window) & (length >= np.maximum(WORDS, PERIODS * period))
        found.append(np.stack([place[start[good]], length[good], period[good]]))
        width = window
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"))
        text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        start, length, period = find_runs(words.hash, text)
        cover = np.zeros(len(text) + 1, dtype=np.int64)
        np.add.at(cover, start + period, 1)
        np.add.at(cover, start + length, -1)
        keep = np.cumsum(cover[:-1]) == 0
        kept = []
        for i, value in enumerate(batch.column("text").cast(pa.binary())):
            found = (value.as_py() or b"").split()
            kept.append(b" ".join(compress(found, keep[words.first[i] : words.first[i + 1]])))
        own = np.searchsorted(start, words.first)
        values = [start - np.repeat(words.first[:-1], np.diff(own)), length, period]
        runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in values], names=["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(own.astype(np.int32)), runs)
        yield pa.record_batch([batch.column("doc_id"), runs, pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed_text"])


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of each text of ``docs`` (``doc_id``, ``text``) and keep one period of each.

    A run has at least six words and four periods, its period is the smallest
    possible, and no word next to it continues it.  Returns for each row
    ``doc_id``, ``runs`` (``start``, the number of its first word, ``length``
    and ``period``, in order) and ``collapsed_text``: the words that no run
    holds after its first period, joined by single spaces.

    NULL and empty texts have no runs and an empty ``collapsed_text``.  Rows
    are judged one by one, so repeated ones and those without an id are results
    of their own; without rows there are none.  No row leaves its task, and a
    task holds some megabytes of text at a time, or one text that is longer.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_collapsed, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
