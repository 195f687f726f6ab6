"""Vectorised hashing of words, and of runs of words, over Arrow text columns.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Hashes are 64 bits wide, depend on the
bytes alone and are the same on every machine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed in one step; bounds the working memory whatever a text's length.
BLOCK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CODE = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODE[_IS_SPACE] = 0
_PLACE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of a batch of texts, one after another.

    ``data`` holds the texts' bytes, ``start`` and ``end`` each word's place in
    it, ``hash`` its hash, and ``first[i]:first[i + 1]`` the words of text ``i``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and the offsets of its rows; NULL has none."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def _edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a text's end also ends a word."""
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool) -> np.ndarray:
    """A polynomial over the bytes of each word, taken in blocks of about ``BLOCK_BYTES``.

    Bytes are weighted by their place in the block, and each word's sum is
    then divided by the weight of its first byte.
    """
    out = np.empty(len(start), dtype=np.uint64)
    code = _BYTE_CODE[_LOWER] if fold_case else _BYTE_CODE
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + BLOCK_BYTES, side="right")))
        value = code[data[low : end[to - 1]]]
        up, down = _weights(len(value))
        value *= up[: len(value)]
        begin = start[at:to] - low
        out[at:to] = np.add.reduceat(value, begin) * down[begin]
        at = to
    return mix(out + (end - start).astype(np.uint64))


@lru_cache(maxsize=1)
def _block_weights() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_PLACE, BLOCK_BYTES), _powers(pow(_PLACE, -1, 2**64), BLOCK_BYTES)


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the place factor and of its inverse; only one word longer than a block needs more."""
    return _block_weights() if n <= BLOCK_BYTES else (_powers(_PLACE, n), np.ones(1, dtype=np.uint64))


def split_words(column: pa.Array, fold_case: bool = False) -> Words:
    """Find and hash the words of every text; ``fold_case`` lower-cases A to Z first."""
    data, offsets = text_bytes(column)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none, none, np.zeros(0, dtype=np.uint64), np.zeros(len(column) + 1, dtype=np.int64))
    start, end = _edges(data, offsets)
    return Words(data, start, end, _hash_words(data, start, end, fold_case), np.searchsorted(start, offsets))


def window_hashes(word_hash: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, built by doubling.

    The result is ``size - 1`` shorter than the input (or empty).  Windows that
    cross from one text into the next are for the caller to leave out.
    """
    n = len(word_hash) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, total_size = np.zeros(n, dtype=np.uint64), 0
    run, run_size = word_hash, 1
    while True:
        if size & run_size:
            total = mix(total * _STEP + run[total_size : total_size + n])
            total_size += run_size
        if total_size == size:
            return total
        run = mix(run[:-run_size] * _STEP + run[run_size:])
        run_size *= 2


def window_places(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``size`` words start, and the text each lies in."""
    count = np.maximum(np.diff(first) - size + 1, 0)
    row = np.repeat(np.arange(len(count)), count)
    return np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[:-1][row], row
