"""Plan shapes: one parse per message, no shuffle in the gate, no Python workers."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from sluice.operators.route import disposition, rules_from_table
from sluice.operators.validate import Gate
from sluice.plans import batch
from sluice.schema import UnsupportedSchemaError, schema_from_specs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _parses(plan: str) -> int:
    return plan.count("from_json(VariantType") + plan.count("from_json(variant")


@pytest.mark.parametrize(
    "job", ["validate_strict", "parse_rows", "parse_lenient", "classify_both_policies", "coercion_gain"]
)
def test_one_parse_no_python(spark, sf_small, job):
    plan = _plan(getattr(batch, job)(spark, sf_small))
    assert _parses(plan) == 1, plan
    assert "EvalPython" not in plan and "ArrowEval" not in plan


def test_gate_adds_no_shuffle(spark, sf_small):
    raw = batch.read_table(spark, sf_small, "inbound_messages")
    gate = Gate()
    for df in (gate.reasons(raw, keep=["msg_id"]), gate.rows(raw, keep=["msg_id"])):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert _parses(plan) == 1


@pytest.mark.parametrize("job", ["account_versions", "topic_conflicts", "account_changes", "stale_accounts"])
def test_no_table_of_accounts_is_broadcast(spark, sf_small, job):
    plan = _plan(getattr(batch, job)(spark, sf_small))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan, plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(batch.validate_strict(spark, sf_small))
    assert "ReadSchema: struct<msg_id:bigint,value:string>" in plan


def test_examples_limit_before_shuffle(spark, sf_small):
    plan = _plan(batch.dead_letter_examples(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_declared_schema_refuses_other_types(spark):
    specs = spark.createDataFrame(
        [("s", 1, "a", "int"), ("s", 2, "b", "double")],
        "schema_name string, position int, field_name string, field_type string",
    )
    with pytest.raises(UnsupportedSchemaError, match="double"):
        schema_from_specs(specs, "s")
    with pytest.raises(UnsupportedSchemaError):
        Gate(T.StructType([T.StructField("x", T.LongType())]))


def test_rules_table(spark):
    rules = spark.createDataFrame(
        [("r", "malformed", "fail"), ("r", "type_mismatch", "drop")],
        "rule_set string, reason string, disposition string",
    )
    got = rules_from_table(rules, "r")
    assert got["malformed"] == "fail" and got["missing_field"] == "dead_letter"
    df = spark.createDataFrame([(None,), ("malformed",), ("type_mismatch",), ("field_count",)], "reason string")
    out = [r[0] for r in df.select(disposition(df.reason, got)).collect()]
    assert out == ["accept", "fail", "drop", "dead_letter"]
