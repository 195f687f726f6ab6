"""A plain-Python reading of the validation rules, used to check the Spark jobs.

It follows the rules message by message with the standard ``json`` module,
independently of how the library builds its column expressions.
"""

from __future__ import annotations

import json
import math
import re

WS = " \t\n\r"
SIGNED_DIGITS = re.compile(r"[+-]?[0-9]+")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


# Stands for a number rendered as text, whose exact spelling is not compared.


class Repeated(ValueError):
    pass


class _Int(int):
    """An integer written without fraction or exponent."""


class _Float(float):
    """Any other number."""


def _as_written(kind, value, text):
    number = kind(value)
    number.text = text
    return number


def _pairs(items):
    seen = {}
    for k, v in items:
        if k in seen:
            raise Repeated(k)
        seen[k] = v
    return seen


def _reject_constant(name):
    raise ValueError(name)


_decoder = json.JSONDecoder(
    object_pairs_hook=_pairs, parse_int=lambda s: _as_written(_Int, int(s), s), parse_float=lambda s: _as_written(_Float, s, s), parse_constant=_reject_constant
)


def parse_object(text):
    """The first JSON value of ``text`` if it is an object, else None."""
    if text is None:
        return None
    i = 0
    while i < len(text) and text[i] in WS:
        i += 1
    try:
        value, _ = _decoder.raw_decode(text, i)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def strict_int(v):
    return isinstance(v, _Int) and INT_MIN <= v <= INT_MAX


def coerced_int(v):
    """The id the coercing policy reads, or None."""
    if _is_number(v):
        if isinstance(v, float) and (math.isinf(v) or math.isnan(v)):
            return None
        t = int(v)
        return t if INT_MIN <= t <= INT_MAX else None
    if isinstance(v, str) and SIGNED_DIGITS.fullmatch(v):
        t = int(v)
        return t if INT_MIN <= t <= INT_MAX else None
    return None


ACCOUNT_FIELDS = (("id", "int"), ("name", "string"), ("surname", "string"))


def judge(text, policy="strict", fields=ACCOUNT_FIELDS, count_keys=False):
    """(reason, failed field, values) for one message."""
    obj = parse_object(text)
    if obj is None:
        return "malformed", None, None
    values = []
    for name, kind in fields:
        if name not in obj:
            return "missing_field", name, None
        v = obj[name]
        if kind == "string":
            if not isinstance(v, str):
                return "type_mismatch", name, None
            values.append(v)
        elif policy == "strict":
            if not strict_int(v):
                return "type_mismatch", name, None
            values.append(int(v))
        else:
            c = coerced_int(v)
            if c is None:
                return "type_mismatch", name, None
            values.append(c)
    if count_keys and len(obj) != len(fields):
        return "field_count", None, None
    return None, None, tuple(values)


def verdict(text, policy="strict", fields=ACCOUNT_FIELDS, count_keys=False):
    """(reason, values) for one message."""
    reason, _, values = judge(text, policy, fields, count_keys)
    return reason, values


def lenient(text):
    """The record a lenient binder makes of ``text``, or None when it skips it."""
    obj = parse_object(text)
    if obj is None:
        return None
    if "id" not in obj or obj["id"] is None:
        ident = 0
    else:
        v = obj["id"]
        if isinstance(v, str):
            try:
                v = json.loads(v, parse_constant=_reject_constant)
            except ValueError:
                return None
            if not _is_number(v) or not re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", obj["id"]):
                return None
        if not _is_number(v):
            return None
        if isinstance(v, float):
            if math.isinf(v) or math.isnan(v) or v != math.floor(v):
                return None
            v = int(v)
        if not INT_MIN <= v <= INT_MAX:
            return None
        ident = int(v)
    names = []
    for key in ("name", "surname"):
        v = obj.get(key)
        if v is None:
            names.append(None)
        elif isinstance(v, str):
            names.append(v)
        elif isinstance(v, bool):
            names.append("true" if v else "false")
        elif _is_number(v):
            names.append(v.text)
        else:
            return None
    return ident, names[0], names[1]
