"""Column expressions over JSON message text, built on Spark's VARIANT type.

Every function here returns a ``Column`` made of built-in expressions, so the
checks run inside whole-stage code generation with no Python worker.

Why VARIANT rather than a struct: ``from_json`` with a struct turns numbers and objects
into strings when the target is a string, accepts repeated keys and cannot
tell a missing key from a JSON ``null``.  Read as VARIANT it is a strict
RFC 8259 reader (no single quotes, unquoted keys, trailing commas, leading
zeros, raw control characters, byte-order marks or repeated keys at any
depth), returns NULL instead of failing, and keeps the JSON type of every
value.  ``try_variant_get`` casts generously (``true`` reads as 1, ``" 7"``
as 7), so every typed read below is guarded by a type test first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type names reported by schema_of_variant for JSON scalars.
INTEGER_TYPE = "BIGINT"
STRING_TYPE = "STRING"
NULL_TYPE = "VOID"
BOOLEAN_TYPE = "BOOLEAN"
FLOATING_TYPES = ("DOUBLE", "FLOAT")

# An optional sign followed by ASCII digits, over the whole string.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

# The JSON number grammar of RFC 8259, over the whole string.
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

INT_MIN = -2147483648
INT_MAX = 2147483647


# The reader's own limits on lengths are lifted: they would make a valid message
# malformed because of its size.  That on nesting, 1,000 levels, stays, since the
# reader recurses and a hostile message could overflow an executor's stack.
READER_OPTIONS = {
    "maxStringLen": str(INT_MAX),
    "maxNumLen": str(INT_MAX),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse(text: Column) -> Column:
    """Strict JSON parse; NULL for NULL text or anything that is not JSON."""
    return F.from_json(text, "variant", READER_OPTIONS)


# A number outside strings, with what lies between it and the last one.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r'\G([^"0-9-]*+(?:' + _STRING + r'[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def number_text(text: Column, name: str) -> Column:
    """The number under top-level key ``name`` as it is written in ``text``.

    JSON readers turn numbers into values, which changes their text (``1e2``,
    ``1.50``, ``-0``), so every number is put in quotes before reading.
    """
    quoted = F.regexp_replace(text, _NUMBER, '$1"$2"')
    return F.from_json(quoted, "map<string,string>", READER_OPTIONS)[name]


def key_path(name: str) -> str:
    """A variant path selecting the top-level key ``name`` exactly."""
    if '"' not in name:
        return '$["' + name + '"]'
    if "'" not in name:
        return "$['" + name + "']"
    raise ValueError(f"field name {name!r} holds both quote characters")


def member(v: Column, name: str) -> Column:
    """The value under key ``name``: NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(v, key_path(name), "variant")


def type_of(v: Column) -> Column:
    """JSON type of a variant as a type string (``BIGINT``, ``STRING``, ``OBJECT<..>``...)."""
    return F.schema_of_variant(v)


def is_object(vtype: Column) -> Column:
    """True when the type string is that of a JSON object; never NULL."""
    return F.coalesce(vtype.startswith("OBJECT"), F.lit(False))


def is_number(vtype: Column) -> Column:
    return (
        (vtype == INTEGER_TYPE)
        | vtype.startswith("DECIMAL")
        | vtype.isin(*FLOATING_TYPES)
    )


def as_int(v: Column) -> Column:
    """Read a numeric variant as INT, truncating toward zero; NULL out of range."""
    return F.try_variant_get(v, "$", "int")


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def strict_int_ok(v: Column, vtype: Column) -> Column:
    """A JSON integer literal (no fraction, no exponent) within 32 bits."""
    return (vtype == INTEGER_TYPE) & as_int(v).isNotNull()


def coerced_int(v: Column, vtype: Column) -> Column:
    """The id as a lenient reader takes it, or NULL when it cannot be read.

    Any JSON number is truncated toward zero; a string of an optional sign and
    ASCII digits is read as its value; the result must fit in 32 bits.
    """
    text = as_string(v)
    return F.when(is_number(vtype), as_int(v)).when(
        (vtype == STRING_TYPE) & text.rlike(SIGNED_DIGITS), text.try_cast("int")
    )


def coercing_int_ok(v: Column, vtype: Column) -> Column:
    return F.coalesce(coerced_int(v, vtype).isNotNull(), F.lit(False))


def string_ok(vtype: Column) -> Column:
    return vtype == STRING_TYPE


def key_count(v: Column) -> Column:
    """Number of top-level keys of an object variant."""
    return F.size(top_level_keys(v))


def top_level_keys(v: Column) -> Column:
    """Array of the top-level key names of an object variant."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))


def whole_int(v: Column, vtype: Column) -> Column:
    """A number, or a string holding a JSON number, whose value is whole and fits INT.

    Returns the INT value, or NULL when the value is fractional, out of range
    or not a number at all.  Used by the lenient binder.  Integer literals are
    read directly; others are judged by their digits and exponent, as a cast
    would round them first.
    """
    text = F.when(vtype == STRING_TYPE, as_string(v)).when(is_number(vtype), F.to_json(v))
    before, after = F.regexp_extract(text, r"^-?([0-9]+)", 1), F.regexp_extract(text, r"\.([0-9]+)", 1)
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1)
    exponent = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int"))
    digits = F.concat(before, after)
    leading = F.rtrim(digits, F.lit("0"))
    # the value is the leading digits followed by so many zeros
    zeros = exponent.cast("long") - F.length(after) + F.length(digits) - F.length(leading)
    leading = F.ltrim(leading, F.lit("0"))
    fits = (zeros >= 0) & (F.length(leading) + zeros <= 10)
    size = F.when(fits, F.rpad(leading, (F.length(leading) + zeros).cast("int"), F.lit("0")).cast("long"))
    value = F.when(leading == "", F.lit(0)).otherwise(F.when(text.startswith("-"), -size).otherwise(size))
    whole = text.rlike(JSON_NUMBER) & value.between(INT_MIN, INT_MAX)
    return F.when(vtype == INTEGER_TYPE, as_int(v)).when(whole, value.cast("int"))
