"""The validation gate: label each message with why it is rejected, or NULL.

A message is checked in a fixed order and the first failure wins:

1. ``malformed`` - the text is NULL, is not one well-formed JSON object, or
   repeats a key at any depth.  Text after the first complete object is
   ignored.
2. For each schema field in order: ``missing_field`` when the key is absent
   (keys are case-sensitive; a JSON ``null`` counts as present), then
   ``type_mismatch`` when the value does not have the field's type.
3. ``field_count`` (optional, off by default) when the object has a number of
   top-level keys other than the number of schema fields.

Two policies decide what "has the field's type" means:

* ``strict`` - an int field needs a JSON integer literal (no fraction or
  exponent) within 32 bits; a string field needs a JSON string.
* ``coercing`` - an int field also takes any JSON number, truncated toward
  zero, and a JSON string of an optional sign and ASCII digits, as long as the
  value fits in 32 bits.  String fields are as strict.

The message is parsed exactly once.  Catalyst would otherwise copy the parse
into every place the parsed value is used (each check, the filter on the
verdict, the typed projection), because a filter is pushed through a
projection by substituting the expression.  Producing the parsed value with a
generator (``explode`` of a one-element array) stops that substitution: the
later projections and filters read its output column.  The same trick keeps
each field lookup and each type test to one evaluation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import json as J
from sluice.schema import ACCOUNT_SCHEMA, check_supported

STRICT = "strict"
COERCING = "coercing"
POLICIES = (STRICT, COERCING)

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
TYPE_MISMATCH = "type_mismatch"
FIELD_COUNT = "field_count"
REASONS = (MALFORMED, MISSING_FIELD, TYPE_MISMATCH, FIELD_COUNT)

# Label used by reports for messages with a NULL reason.
ACCEPTED = "accepted"

HIDDEN_PREFIX = "__sluice_"


def _tag(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:10]


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


class Gate:
    """Validation of one text column against one schema under one policy.

    ``label(df)`` keeps every input row and column and adds ``reason``;
    ``accepted``/``rejected`` split a labelled frame; ``values()`` are the
    typed fields of an accepted message.  The same gate works on batch and
    streaming DataFrames.
    """

    def __init__(
        self,
        schema: T.StructType = ACCOUNT_SCHEMA,
        policy: str = STRICT,
        count_keys: bool = False,
        value_col: str = "value",
    ) -> None:
        if policy not in POLICIES:
            raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")
        self.schema = check_supported(schema)
        self.policy = policy
        self.count_keys = count_keys
        self.value_col = value_col
        for f in schema.fields:
            J.key_path(f.name)

    # -- hidden columns --------------------------------------------------
    @property
    def _v(self) -> str:
        return f"{HIDDEN_PREFIX}v_{_tag(self.value_col)}"

    @property
    def _vt(self) -> str:
        return f"{HIDDEN_PREFIX}vt_{_tag(self.value_col)}"

    def _f(self, name: str) -> str:
        return f"{HIDDEN_PREFIX}f_{_tag(self.value_col + chr(0) + name)}"

    def _t(self, name: str) -> str:
        return f"{HIDDEN_PREFIX}t_{_tag(self.value_col + chr(0) + name)}"

    # -- public handles on the prepared columns --------------------------------
    def document(self) -> Column:
        """The parsed message (VARIANT); NULL when the text is not JSON."""
        return _q(self._v)

    def member(self, name: str) -> Column:
        """The value under key ``name`` of the parsed message; NULL when absent."""
        return _q(self._f(name))

    def member_type(self, name: str) -> Column:
        """JSON type string of the value under key ``name``."""
        return _q(self._t(name))

    def has_all_keys(self) -> Column:
        """True when every schema key is present, whatever its value."""
        present = F.lit(True)
        for name in self.names:
            present = present & self.member(name).isNotNull()
        return present

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the parsed message, each field's value and each field's type.

        Idempotent: columns already present (from another gate over the same
        text column) are reused, so several policies share one parse.
        """
        cols = set(df.columns)
        if self._v not in cols:
            parsed = F.explode(F.array(J.parse(_q(self.value_col))))
            df = df.select("*", parsed.alias(self._v))
        todo = [n for n in self.names if self._f(n) not in cols]
        need_vt = self._vt not in cols
        if todo or need_vt:
            parts = [J.member(_q(self._v), n).alias(self._f(n)) for n in todo]
            if need_vt:
                parts.append(J.type_of(_q(self._v)).alias(self._vt))
            df = df.select("*", F.inline(F.array(F.struct(*parts))))
        todo_t = [n for n in self.names if self._t(n) not in cols]
        if todo_t:
            parts = [J.type_of(_q(self._f(n))).alias(self._t(n)) for n in todo_t]
            df = df.select("*", F.inline(F.array(F.struct(*parts))))
        return df

    # -- expressions over prepared columns -----------------------------------
    def _type_ok(self, field: T.StructField, policy: str) -> Column:
        v, t = _q(self._f(field.name)), _q(self._t(field.name))
        if isinstance(field.dataType, T.StringType):
            return J.string_ok(t)
        if policy == STRICT:
            return J.strict_int_ok(v, t)
        return J.coercing_int_ok(v, t)

    def is_object(self) -> Column:
        return J.is_object(_q(self._vt))

    def reason(self, policy: str | None = None, count_keys: bool | None = None) -> Column:
        """The first failure as a string, or NULL when the message is accepted."""
        policy = self.policy if policy is None else policy
        count_keys = self.count_keys if count_keys is None else count_keys
        expr = F.when(~self.is_object(), F.lit(MALFORMED))
        for field in self.schema.fields:
            expr = expr.when(_q(self._f(field.name)).isNull(), F.lit(MISSING_FIELD))
            expr = expr.when(~self._type_ok(field, policy), F.lit(TYPE_MISMATCH))
        if count_keys:
            expr = expr.when(
                J.key_count(_q(self._v)) != F.lit(len(self.schema.fields)), F.lit(FIELD_COUNT)
            )
        return expr.otherwise(F.lit(None).cast("string"))

    def failed_field(self, policy: str | None = None) -> Column:
        """The first schema field that is absent or wrongly typed, else NULL."""
        policy = self.policy if policy is None else policy
        expr = F.when(~self.is_object(), F.lit(None).cast("string"))
        for field in self.schema.fields:
            bad = _q(self._f(field.name)).isNull() | ~self._type_ok(field, policy)
            expr = expr.when(bad, F.lit(field.name))
        return expr.otherwise(F.lit(None).cast("string"))

    def values(self, policy: str | None = None) -> list[Column]:
        """Typed field values, named and typed as the schema says.

        Meaningful on accepted messages only; elsewhere they may be NULL.
        """
        policy = self.policy if policy is None else policy
        out = []
        for field in self.schema.fields:
            v, t = _q(self._f(field.name)), _q(self._t(field.name))
            if isinstance(field.dataType, T.StringType):
                value = J.as_string(v)
            elif policy == STRICT:
                value = J.as_int(v)
            else:
                value = J.coerced_int(v, t)
            out.append(value.cast(field.dataType).alias(field.name))
        return out

    # -- DataFrame helpers ---------------------------------------------------
    def label(self, df: DataFrame, reason_col: str = "reason") -> DataFrame:
        """Prepare ``df`` and add the verdict column."""
        return self.prepare(df).withColumn(reason_col, self.reason())

    def reasons(
        self, df: DataFrame, keep: Sequence[str] = (), reason_col: str = "reason"
    ) -> DataFrame:
        """``keep`` columns plus the verdict, one row per input row."""
        return self.prepare(df).select(*[_q(c) for c in keep], self.reason().alias(reason_col))

    def accepted(
        self, labelled: DataFrame, keep: Sequence[str] = (), reason_col: str = "reason"
    ) -> DataFrame:
        """Typed rows of the accepted messages, after any ``keep`` columns."""
        return labelled.where(_q(reason_col).isNull()).select(
            *[_q(c) for c in keep], *self.values()
        )

    def rows(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Validate and project in one step: typed rows of accepted messages."""
        prepared = self.prepare(df)
        return prepared.where(self.reason().isNull()).select(
            *[_q(c) for c in keep], *self.values()
        )


def visible(df: DataFrame) -> list[str]:
    """Columns of ``df`` without the gate's hidden ones."""
    return [c for c in df.columns if not c.startswith(HIDDEN_PREFIX)]


def rejected(labelled: DataFrame, reason_col: str = "reason", keep_reason: bool = False) -> DataFrame:
    """The rejected messages with their original columns, unchanged."""
    cols = [c for c in visible(labelled) if keep_reason or c != reason_col]
    return labelled.where(_q(reason_col).isNotNull()).select(*[_q(c) for c in cols])


def accepted_text(labelled: DataFrame, reason_col: str = "reason") -> DataFrame:
    """The accepted messages with their original columns, unchanged."""
    cols = [c for c in visible(labelled) if c != reason_col]
    return labelled.where(_q(reason_col).isNull()).select(*[_q(c) for c in cols])
