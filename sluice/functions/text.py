"""Byte payloads to text.

Brokers deliver bytes.  Spark casts BINARY to STRING without checking the
encoding, so the checks below run on that raw cast:

* ``is_valid_utf8`` follows the Unicode definition of well-formed UTF-8: no
  stray continuation byte, truncated sequence, overlong form, surrogate or
  code point above U+10FFFF.
* ``make_valid_utf8`` replaces each maximal ill-formed subsequence with one
  U+FFFD, the substitution the Unicode standard recommends, and keeps every
  valid character, including a byte-order mark, NUL and CR.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_utf8(data: Column) -> Column:
    return F.is_valid_utf8(data.cast("string"))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing ill-formed parts with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def code_points(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text)
