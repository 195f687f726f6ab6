"""Randomized payloads: the gate against the Python oracle, and the laws between policies."""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from sluice.operators.parse import lenient_rows
from sluice.operators.validate import COERCING, STRICT, Gate, rejected
from tests import oracle

ints = st.one_of(
    st.integers(-(2**31), 2**31 - 1),
    st.integers(-(2**70), 2**70),
    st.sampled_from([0, -1, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**63 - 1, 2**63]),
)
floats = st.floats(allow_nan=False, allow_infinity=False, width=64)
digit_strings = st.from_regex(r"\A[+-]?[0-9]{1,12}\Z")
numeric_strings = st.sampled_from(["1e2", "7.0", "-0", "+7", "07", " 7", "7.5", "2147483648", "-2147483648", "1E1"])
scalars = st.one_of(ints, floats, st.text(max_size=8), digit_strings, numeric_strings, st.booleans(), st.none())
values = st.recursive(
    scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=3), inner, max_size=3)),
    max_leaves=6,
)
keys = st.sampled_from(["id", "name", "surname", "ID", "Name", "extra", "x"])
objects = st.dictionaries(keys, values, max_size=5)


def _render(draw_obj, style):
    ascii_only, spaced = style
    sep = (", ", ": ") if spaced else (",", ":")
    return json.dumps(draw_obj, ensure_ascii=ascii_only, separators=sep)


@st.composite
def payloads(draw):
    obj = draw(objects)
    text = _render(obj, (draw(st.booleans()), draw(st.booleans())))
    mutation = draw(st.sampled_from(["none", "none", "none", "truncate", "comma", "repeat", "array", "suffix", "prefix", "null"]))
    if mutation == "truncate" and len(text) > 1:
        text = text[: draw(st.integers(0, len(text) - 1))]
    elif mutation == "comma" and text.endswith("}") and len(text) > 2:
        text = text[:-1] + ",}"
    elif mutation == "repeat" and obj:
        k = next(iter(obj))
        text = "{" + json.dumps(k) + ":1," + text[1:]
    elif mutation == "array":
        text = "[" + text + "]"
    elif mutation == "suffix":
        text = text + draw(st.sampled_from([" junk", "{}", "}", ",1"]))
    elif mutation == "prefix":
        text = draw(st.sampled_from([" ", "\n\t", "x", "﻿"])) + text
    elif mutation == "null":
        return None
    return text


def _frame(spark, texts):
    schema = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("value", T.StringType())])
    return spark.createDataFrame(list(enumerate(texts)), schema)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads(), min_size=50, max_size=300))
def test_gate_matches_oracle_and_laws(spark, texts):
    df = _frame(spark, texts)
    strict, coercing = Gate(policy=STRICT), Gate(policy=COERCING)
    prepared = coercing.prepare(strict.prepare(df))
    out = prepared.select(
        "msg_id",
        strict.reason().alias("s"),
        coercing.reason().alias("c"),
        *[v.alias("s_" + f) for v, f in zip(strict.values(), ("id", "name", "surname"))],
        *[v.alias("c_" + f) for v, f in zip(coercing.values(), ("id", "name", "surname"))],
    ).collect()
    for r in out:
        text = texts[r["msg_id"]]
        s_reason, s_values = oracle.verdict(text, "strict")
        c_reason, c_values = oracle.verdict(text, "coercing")
        assert r["s"] == s_reason, text
        assert r["c"] == c_reason, text
        if s_reason is None:
            assert (r["s_id"], r["s_name"], r["s_surname"]) == s_values
            assert r["c"] is None
        if c_reason is None:
            assert (r["c_id"], r["c_name"], r["c_surname"]) == c_values
            assert None not in c_values
        if r["s"] != r["c"]:
            # Only an id the coercing policy reads can change the verdict; it
            # then either accepts or stops at a later field.
            assert r["s"] == "type_mismatch"
            assert r["c"] in (None, "missing_field", "type_mismatch")


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads(), min_size=30, max_size=200))
def test_split_is_a_partition(spark, texts):
    df = _frame(spark, texts)
    gate = Gate(policy=STRICT)
    labelled = gate.label(df)
    accepted = Counter(r["msg_id"] for r in gate.accepted(labelled, keep=["msg_id"]).collect())
    dead = Counter((r["msg_id"], r["value"]) for r in rejected(labelled).collect())
    assert sum(accepted.values()) + sum(dead.values()) == len(texts)
    for (i, value), _ in dead.items():
        assert value == texts[i]
        assert i not in accepted


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads(), min_size=30, max_size=200))
def test_lenient_matches_oracle(spark, texts):
    got = {r["msg_id"]: (r["id"], r["name"], r["surname"]) for r in lenient_rows(_frame(spark, texts), keep=["msg_id"]).collect()}
    for i, text in enumerate(texts):
        want = oracle.lenient(text)
        if want is None:
            assert i not in got, text
            continue
        assert got[i][0] == want[0], text
        for have, expect in zip(got[i][1:], want[1:]):
            assert have == expect, text


# Byte strings mixing valid text with stray, truncated, overlong and surrogate
# sequences, made up for the test.
byte_parts = st.one_of(
    st.text(max_size=4).map(lambda t: t.encode("utf-8")),
    st.sampled_from([b"\x80", b"\xbf", b"\xc0\xaf", b"\xe0\x80\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80",
                     b"\xe2\x82", b"\xf0\x9f\x98", b"\xff", b"\xef\xbb\xbf", b"\x00", b"\r\n"]),
)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(byte_parts, max_size=6).map(b"".join), min_size=20, max_size=200))
def test_utf8_checks_match_python(spark, blobs):
    from pyspark.sql import functions as F

    from sluice.functions.text import decode_utf8, is_valid_utf8

    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(blobs)], "i int, data binary")
    rows = df.select("i", is_valid_utf8(F.col("data")).alias("ok"), decode_utf8(F.col("data")).alias("text")).collect()
    for r in rows:
        raw = blobs[r["i"]]
        try:
            raw.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert r["ok"] == valid, raw
        assert r["text"] == raw.decode("utf-8", errors="replace"), raw
