"""Verdicts of both policies on hand-written payloads, one per kind of fault."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from sluice.operators.validate import COERCING, STRICT, Gate

AB = '"name":"A","surname":"B"'

# (label, payload, strict verdict, coercing verdict); an int is the accepted id.
CASES = [
    ("valid", '{"id":1,' + AB + "}", 1, 1),
    ("nested extra key", '{"id":1,' + AB + ',"x":{"y":[1]}}', 1, 1),
    ("reordered, spaced", '{ "surname":"B", "name":"A", "id":1 }', 1, 1),
    ("two lines", '{"id":1,\n' + AB + "}", 1, 1),
    ("empty strings", '{"id":0,"name":"","surname":""}', 0, 0),
    ("unicode, escapes", '{"id":1,"name":"Zoë","surname":"O\\"李"}', 1, 1),
    ("largest id", '{"id":2147483647,' + AB + "}", 2147483647, 2147483647),
    ("smallest id", '{"id":-2147483648,' + AB + "}", -2147483648, -2147483648),
    ("negative zero", '{"id":-0,' + AB + "}", 0, 0),
    ("over 32 bits", '{"id":2147483648,' + AB + "}", "type_mismatch", "type_mismatch"),
    ("over 64 bits", '{"id":99999999999999999999,' + AB + "}", "type_mismatch", "type_mismatch"),
    ("integer string", '{"id":"7",' + AB + "}", "type_mismatch", 7),
    ("signed string", '{"id":"+7",' + AB + "}", "type_mismatch", 7),
    ("negative string", '{"id":"-7",' + AB + "}", "type_mismatch", -7),
    ("padded string", '{"id":" 7",' + AB + "}", "type_mismatch", "type_mismatch"),
    ("fraction string", '{"id":"7.5",' + AB + "}", "type_mismatch", "type_mismatch"),
    ("word", '{"id":"abc",' + AB + "}", "type_mismatch", "type_mismatch"),
    ("fraction", '{"id":7.9,' + AB + "}", "type_mismatch", 7),
    ("negative fraction", '{"id":-7.9,' + AB + "}", "type_mismatch", -7),
    ("whole decimal", '{"id":7.0,' + AB + "}", "type_mismatch", 7),
    ("exponent", '{"id":1e2,' + AB + "}", "type_mismatch", 100),
    ("exponent of one", '{"id":7e0,' + AB + "}", "type_mismatch", 7),
    ("fraction near the top", '{"id":2147483647.5,' + AB + "}", "type_mismatch", 2147483647),
    ("huge exponent", '{"id":1e300,' + AB + "}", "type_mismatch", "type_mismatch"),
    ("string beyond 32 bits", '{"id":"2147483648",' + AB + "}", "type_mismatch", "type_mismatch"),
    ("boolean id", '{"id":true,' + AB + "}", "type_mismatch", "type_mismatch"),
    ("null id", '{"id":null,' + AB + "}", "type_mismatch", "type_mismatch"),
    ("numeric name", '{"id":1,"name":5,"surname":"B"}', "type_mismatch", "type_mismatch"),
    ("object name", '{"id":1,"name":{"a":1},"surname":"B"}', "type_mismatch", "type_mismatch"),
    ("null name", '{"id":1,"name":null,"surname":"B"}', "type_mismatch", "type_mismatch"),
    ("array surname", '{"id":1,"name":"A","surname":["B"]}', "type_mismatch", "type_mismatch"),
    ("wrong type, then missing", '{"id":"abc","name":"A"}', "type_mismatch", "type_mismatch"),
    ("missing, then wrong type", '{"name":5,"surname":"B"}', "missing_field", "missing_field"),
    ("no id", "{" + AB + "}", "missing_field", "missing_field"),
    ("upper-case key", '{"ID":1,' + AB + "}", "missing_field", "missing_field"),
    ("empty object", "{}", "missing_field", "missing_field"),
    ("truncated", '{"id":1,"name":"A"', "malformed", "malformed"),
    ("plain text", "hello", "malformed", "malformed"),
    ("empty text", "", "malformed", "malformed"),
    ("blank text", "   ", "malformed", "malformed"),
    ("array", '[{"id":1,' + AB + "}]", "malformed", "malformed"),
    ("scalar", "42", "malformed", "malformed"),
    ("json null", "null", "malformed", "malformed"),
    ("sql null", None, "malformed", "malformed"),
    ("repeated key", '{"id":1,"id":2,' + AB + "}", "malformed", "malformed"),
    ("repeated nested key", '{"id":1,' + AB + ',"x":{"a":1,"a":2}}', "malformed", "malformed"),
    ("leading zeros", '{"id":007,' + AB + "}", "malformed", "malformed"),
    ("single quotes", "{'id':1,'name':'A','surname':'B'}", "malformed", "malformed"),
    ("unquoted keys", '{id:1,name:"A",surname:"B"}', "malformed", "malformed"),
    ("trailing comma", '{"id":1,' + AB + ",}", "malformed", "malformed"),
    ("byte-order mark", '﻿{"id":1,' + AB + "}", "malformed", "malformed"),
    ("raw tab in a string", '{"id":1,"name":"A\tB","surname":"B"}', "malformed", "malformed"),
    ("raw NUL in a string", '{"id":1,"name":"A\u0000","surname":"B"}', "malformed", "malformed"),
    ("leading white space", ' \r\n\t{"id":1,' + AB + "}", 1, 1),
    ("text after the object", '{"id":1,' + AB + "} junk", 1, 1),
    ("two objects", '{"id":1,' + AB + '}{"id":2,' + AB + "}", 1, 1),
    ("long surname", '{"id":1,"name":"A","surname":"' + "é" * 20000 + '"}', 1, 1),
    ("deep nesting", '{"id":1,' + AB + ',"x":' + "[" * 900 + "]" * 900 + "}", 1, 1),
    ("nesting that could overflow a stack", '{"id":1,' + AB + ',"x":' + "[" * 1500 + "]" * 1500 + "}", "malformed", "malformed"),
    ("long number", '{"id":' + "9" * 1200 + "," + AB + "}", "type_mismatch", "type_mismatch"),
    ("very long surname", '{"id":1,"name":"A","surname":"' + "b" * 21_000_000 + '"}', 1, 1),
]


@pytest.fixture(scope="module")
def labelled(spark):
    schema = T.StructType(
        [
            T.StructField("case", T.StringType()),
            T.StructField("value", T.StringType()),
        ]
    )
    df = spark.createDataFrame([(c[0], c[1]) for c in CASES], schema)
    strict, coercing = Gate(policy=STRICT), Gate(policy=COERCING)
    prepared = coercing.prepare(strict.prepare(df))
    out = prepared.select(
        "case",
        strict.reason().alias("strict"),
        strict.values()[0].alias("strict_id"),
        coercing.reason().alias("coercing"),
        coercing.values()[0].alias("coercing_id"),
    ).collect()
    return {r["case"]: r for r in out}


@pytest.mark.parametrize("case,payload,want_strict,want_coercing", CASES, ids=[c[0] for c in CASES])
def test_verdicts(labelled, case, payload, want_strict, want_coercing):
    row = labelled[case]
    for policy, want in (("strict", want_strict), ("coercing", want_coercing)):
        if isinstance(want, int):
            assert row[policy] is None, (policy, row)
            assert row[policy + "_id"] == want, (policy, row)
        else:
            assert row[policy] == want, (policy, row)
