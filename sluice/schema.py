"""Declared message schemas.

A schema is a ``StructType`` whose fields are all required JSON keys of the
message object, in the order the gate checks them.  Only 32-bit integer and
string fields are supported: those are the types the account record needs,
and the gate refuses anything else before a job starts rather than letting a
plan fail half way through a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The account record: id INT, name STRING, surname STRING, all required.
ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("surname", T.StringType(), False),
    ]
)

# The one-field schema of event properties: k INT, required.
PROPS_SCHEMA = T.StructType([T.StructField("k", T.IntegerType(), False)])

# Names used in declared-schema tables for the two supported field types.
SPEC_TYPES = {"int": T.IntegerType(), "string": T.StringType()}


class UnsupportedSchemaError(ValueError):
    """The schema has a field type the gate cannot check."""


def check_supported(schema: T.StructType) -> T.StructType:
    """Return ``schema`` if every field is an int or a string, else raise."""
    if not schema.fields:
        raise UnsupportedSchemaError("a message schema needs at least one field")
    names = [f.name for f in schema.fields]
    if len(set(names)) != len(names):
        raise UnsupportedSchemaError(f"repeated field names in {names}")
    bad = [
        f"{f.name} {f.dataType.simpleString()}"
        for f in schema.fields
        if not isinstance(f.dataType, (T.IntegerType, T.StringType))
    ]
    if bad:
        raise UnsupportedSchemaError(
            "only int and string fields can be validated; unsupported: " + ", ".join(bad)
        )
    return schema


def schema_from_specs(specs: DataFrame, schema_name: str) -> T.StructType:
    """Build a schema from a field-spec table.

    ``specs`` has columns ``schema_name, position, field_name, field_type``;
    the fields of ``schema_name`` are taken in ``position`` order and are all
    required.  ``field_type`` must be ``int`` or ``string``.
    """
    rows = (
        specs.where(F.col("schema_name") == F.lit(schema_name))
        .select("position", "field_name", "field_type")
        .distinct()
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise UnsupportedSchemaError(f"no fields declared for schema {schema_name!r}")
    positions = [r["position"] for r in rows]
    if len(set(positions)) != len(positions):
        raise UnsupportedSchemaError(
            f"schema {schema_name!r} declares two fields at one position"
        )
    fields = []
    for r in rows:
        kind = r["field_type"]
        if kind not in SPEC_TYPES:
            raise UnsupportedSchemaError(
                f"field {r['field_name']!r} of schema {schema_name!r} has type {kind!r}; "
                "only 'int' and 'string' are supported"
            )
        fields.append(T.StructField(r["field_name"], SPEC_TYPES[kind], False))
    return check_supported(T.StructType(fields))


def same_columns(left: T.StructType, right: T.StructType) -> list[str]:
    """Differences in column names and types between two schemas.

    Nullability is ignored: Parquet does not enforce it, so a table written
    from non-null rows reads back nullable.  Column order is ignored too:
    Parquet columns are read by name.  An empty list means compatible.
    """
    diffs = []
    lcols = {f.name: f.dataType for f in left.fields}
    rcols = {f.name: f.dataType for f in right.fields}
    for name, dtype in lcols.items():
        if name not in rcols:
            diffs.append(f"{name}: only in the table ({dtype.simpleString()})")
        elif _strip_nullability(dtype) != _strip_nullability(rcols[name]):
            diffs.append(
                f"{name}: table has {dtype.simpleString()}, rows have {rcols[name].simpleString()}"
            )
    for name, dtype in rcols.items():
        if name not in lcols:
            diffs.append(f"{name}: only in the rows ({dtype.simpleString()})")
    return diffs


def _strip_nullability(dtype: T.DataType) -> str:
    return dtype.simpleString()
