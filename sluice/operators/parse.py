"""Lenient binding of messages to typed rows.

``lenient_rows`` binds messages the way a forgiving object mapper would: it
skips what cannot bind, defaults a missing id to 0 and renders numbers and
booleans given as names as their JSON text.  Rows that a gate accepts come
from ``Gate.rows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import json as J
from sluice.operators.validate import STRICT, Gate
from sluice.schema import ACCOUNT_SCHEMA

_BOUND = "__sluice_bound_"


def _lenient_text(v: Column, vtype: Column, number: Column) -> tuple[Column, Column]:
    """(binds, value) for a name field under lenient binding; ``number`` is read only where it is one."""
    absent = v.isNull() | (vtype == J.NULL_TYPE)
    plain = vtype.isin(J.STRING_TYPE, J.BOOLEAN_TYPE)
    value = F.when(plain, J.as_string(v)).when(J.is_number(vtype), number)
    return absent | plain | J.is_number(vtype), value


def lenient_rows(
    messages: DataFrame,
    schema: T.StructType = ACCOUNT_SCHEMA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Bind well-formed messages to records, skipping those that cannot bind.

    An int field that is absent or JSON null becomes 0; a JSON number, or a
    string holding a JSON number, binds when its value is whole and fits in 32
    bits.  A string field takes a JSON string as sent, a number or boolean as
    its JSON text, and NULL when absent or null; an object or array skips the
    message.  Malformed text is skipped too.
    """
    gate = Gate(schema, STRICT)
    prepared = gate.prepare(messages)
    # Each field's bound value and whether it binds, computed once per row
    # (through a generator) and then read by both the filter and the output.
    parts = []
    for i, field in enumerate(schema.fields):
        v = gate.member(field.name)
        t = gate.member_type(field.name)
        if isinstance(field.dataType, T.IntegerType):
            absent = v.isNull() | (t == J.NULL_TYPE)
            number = J.whole_int(v, t)
            ok = absent | number.isNotNull()
            value = F.when(absent, F.lit(0)).otherwise(number)
        else:
            ok, value = _lenient_text(v, t, J.number_text(F.col(gate.value_col), field.name))
            value = value.cast("string")
        parts += [F.coalesce(ok, F.lit(False)).alias(f"{_BOUND}ok{i}"), value.alias(f"{_BOUND}v{i}")]
    bound = prepared.select(*[F.col(c) for c in keep], gate.is_object().alias(_BOUND + "obj"), F.inline(F.array(F.struct(*parts))))
    binds = F.col(_BOUND + "obj")
    for i in range(len(schema.fields)):
        binds = binds & F.col(f"{_BOUND}ok{i}")
    return bound.where(binds).select(
        *[F.col(c) for c in keep],
        *[F.col(f"{_BOUND}v{i}").alias(f.name) for i, f in enumerate(schema.fields)],
    )
