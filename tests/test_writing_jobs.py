"""Every named job that writes, at the smallest size, against the batch jobs it must equal."""

from __future__ import annotations

from collections import Counter

import pytest

from sluice.operators.validate import Gate
from sluice.plans import batch, streams
from tests import oracle


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _twice(bag):
    return Counter({k: 2 * v for k, v in bag.items()})


@pytest.fixture(scope="module")
def parsed(spark, sf_small):
    return _bag(batch.parse_rows(spark, sf_small).select("id", "name", "surname"))


def test_sources(spark, sf_small):
    wire = batch.read_table(spark, sf_small, "wire_messages").collect()
    want = Counter((r["msg_id"], bytes(r["data"]).decode("utf-8", errors="replace")) for r in wire)
    assert _bag(streams.source_wire_decoded(spark, sf_small)) == want
    assert _bag(streams.source_messages(spark, sf_small)) == _bag(
        batch.messages(spark, sf_small).select("msg_id", "value")
    )


def test_sinks(spark, sf_small, parsed):
    created = streams.sink_create_table(spark, sf_small)
    assert created.schema.simpleString() == "struct<id:int,name:string,surname:string>"
    assert _bag(created) == parsed
    assert _bag(streams.sink_append(spark, sf_small)) == _twice(parsed)
    assert _bag(streams.sink_dead_letters(spark, sf_small)) == _bag(
        batch.route_rejected(spark, sf_small).select("value")
    )
    legacy = batch.read_table(spark, sf_small, "legacy_account_table")
    assert _bag(streams.sink_schema_check(spark, sf_small)) == _bag(legacy)


def test_strict_ingests(spark, sf_small, parsed):
    assert _bag(streams.ingest_strict(spark, sf_small)) == parsed
    assert _bag(streams.ingest_declared_schema(spark, sf_small)) == parsed
    assert _bag(streams.ingest_rerun_same_checkpoint(spark, sf_small)) == parsed
    assert _bag(streams.ingest_new_checkpoint(spark, sf_small)) == _twice(parsed)
    dest = _bag(batch.destination(spark, sf_small))
    assert _bag(streams.ingest_append_existing(spark, sf_small)) == dest + parsed
    want = Counter()
    for m in batch.messages(spark, sf_small).collect():
        reason = oracle.verdict(m["value"])[0]
        if reason is not None:
            want[(m["value"], reason)] += 1
    assert _bag(streams.ingest_with_reasons(spark, sf_small)) == want
    dead = Counter()
    for (value, reason), copies in want.items():
        if reason in ("missing_field", "malformed"):
            dead[(value,)] += copies
    assert _bag(streams.ingest_strict_drop_mismatch(spark, sf_small)) == dead


def test_other_ingests(spark, sf_small):
    assert _bag(streams.ingest_coercing(spark, sf_small)) == _bag(
        batch.extract_coerced(spark, sf_small).select("id", "name", "surname")
    )
    assert _bag(streams.ingest_coercing_batch(spark, sf_small)) == _bag(
        batch.extract_coerced(spark, sf_small).select("id", "name", "surname")
    )
    field_count = Gate(count_keys=True).rows(batch.messages(spark, sf_small))
    assert _bag(streams.ingest_field_count(spark, sf_small)) == _bag(field_count)
    wire_rows = _bag(Gate().rows(batch.decoded(batch.read_table(spark, sf_small, "wire_messages"))))
    assert _bag(streams.ingest_wire_strict(spark, sf_small)) == wire_rows
    parsed = _bag(batch.parse_rows(spark, sf_small).select("id", "name", "surname"))
    assert _bag(streams.ingest_all_sources(spark, sf_small)) == parsed + wire_rows
    events = batch.read_table(spark, sf_small, "events").collect()
    want = Counter()
    for r in events:
        reason, values = oracle.verdict(r["props"], fields=(("k", "int"),))
        if reason is None:
            want[(r["event_id"], values[0])] += 1
    assert _bag(streams.ingest_event_props(spark, sf_small)) == want


def test_fail_rule_stops_the_stream(spark, sf_small):
    out = streams.ingest_fail_on_malformed(spark, sf_small).collect()[0]
    assert out["outcome"] == "failed"
    assert "malformed" in out["error"]
    assert out["rows_stored"] == 0
