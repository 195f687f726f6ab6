"""Token ids of whole Arrow text columns, and where the tokenizer comes from.

Byte-level BPE never joins a word with the white space or word before it,
other than one leading space, nor a letter with the mark after it.  Texts are
therefore cut at such places, each distinct piece is encoded once in a worker,
and the ids are put together again.  The result equals encoding each text as a
whole.
"""

from __future__ import annotations

import ctypes
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from sluice.llm.words import text_bytes

#: Pieces whose ids a worker remembers, about 40 bytes each.
REMEMBERED = 2_000_000
#: Text encoded at once; the working memory is some 30 times as large.
TEXT_BYTES = 4 << 20
#: A piece without white space but for a leading space.
PLAIN = r"^ ?[!-~\p{L}]+$"

# Bytes that surely start a character other than white space, and ASCII ones that are such a character.
_STARTS = np.zeros(256, dtype=bool)
_STARTS[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
_SOLID = np.zeros(256, dtype=bool)
_SOLID[0x21:0x7F] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = _SOLID & ~_LETTER
_MARK[0x30:0x3A] = False


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file's JSON; by default byte_bpe_50k.json in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def shared_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer as a broadcast, so that executors need no copy of the file."""
    return spark.sparkContext.broadcast(tokenizer_text(path))


def _release() -> None:
    """Give free memory back to the system; allocators would keep it while the worker waits for its next task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


class Encoder:
    """Encodes text columns; special tokens' names in a text are ordinary text."""

    def __init__(self, text: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(text)
        self._tokenizer.encode_special_tokens = True
        (self._line,) = self._encode(["\n"])[0]
        self._forget()

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids, self._start = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Add pieces that are not known and return their places; plain ones are encoded as lines of one text."""
        plain = pc.match_substring_regex(pieces, PLAIN)
        lines, others = pieces.filter(plain), pieces.filter(pc.invert(plain))
        parts, length = [self._ids], [np.diff(self._start)]
        for low in range(0, len(lines), 20_000):
            text = "".join(f"{x}\n" for x in lines.slice(low, 20_000).to_pylist())
            ids = np.array(self._encode([text])[0], dtype=np.uint32)
            is_line = ids == self._line
            parts.append(ids[~is_line])
            length.append(np.diff(np.flatnonzero(is_line), prepend=-1) - 1)
        for ids in self._encode(others.to_pylist()):
            parts.append(np.array(ids, dtype=np.uint32))
            length.append(np.array([len(ids)]))
        place = np.empty(len(pieces), dtype=np.int64)
        is_plain = plain.to_numpy(zero_copy_only=False)
        place[np.append(np.flatnonzero(is_plain), np.flatnonzero(~is_plain))] = np.arange(len(pieces)) + len(self._pieces)
        self._pieces = pa.concat_arrays([self._pieces, lines, others])
        self._ids, self._start = np.concatenate(parts), np.append(0, np.cumsum(np.concatenate(length)))
        return place

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, one after another, and the offsets of the rows; NULL has none."""
        found = self._encode_column(column)
        _release()
        return found

    def _encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(column) + 1, dtype=np.int64)
        cut = np.zeros(len(data) + 1, dtype=bool)
        starts, solid, line = _STARTS[data], _SOLID[data], data == 0x0A
        cut[1:-2] |= (data[1:-1] == 0x20) & starts[2:]  # before a word's leading space
        cut[1:-1] |= line[1:] & solid[:-1]  # before white space
        cut[2:-1] |= starts[2:] & line[1:-1] & solid[:-2]  # after a single line feed
        cut[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]  # between a letter and a mark
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))])
        pieces = pieces.dictionary_encode()
        if len(self._pieces) > REMEMBERED:
            self._forget()
        known = pc.index_in(pieces.dictionary, value_set=self._pieces)
        new, known = known.is_null(), known.fill_null(-1).to_numpy().astype(np.int64)
        if (known < 0).any():
            known[known < 0] = self._learn(pieces.dictionary.filter(new))
        which = known[pieces.indices.to_numpy()]
        start = self._start[which]
        n = self._start[which + 1] - start
        end = np.cumsum(n)
        out = self._ids[np.repeat(start - end + n, n) + np.arange(end[-1])]
        return out, np.append(0, end)[np.searchsorted(edges, offsets)]


@lru_cache(maxsize=2)
def encoder(text: str) -> Encoder:
    """One encoder for each tokenizer in a Python worker."""
    return Encoder(text)
