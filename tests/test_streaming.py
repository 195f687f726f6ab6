"""Streaming ingest, sinks and restarts on small message files built here."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.operators.validate import COERCING, STRICT, Gate
from sluice.plans import batch
from sluice.sinks import tables
from sluice.sources.tables import MESSAGE_SCHEMA, stream_messages
from sluice.streaming.ingest import IngestJob
from tests import oracle

AB = '"name":"A","surname":"B"'
T0 = dt.datetime(2026, 5, 4, 10, 0, 0)

# Made-up payloads covering every verdict, with a repeated id and a NULL.
PAYLOADS = [
    '{"id":1,' + AB + "}",
    '{"id":2,' + AB + ',"extra":true}',
    '{"id":"3",' + AB + "}",
    '{"id":4.5,' + AB + "}",
    '{"id":5,"name":5,"surname":"B"}',
    '{"id":6,"name":"A"}',
    '{"id":7,"name":"A"',
    "[8]",
    None,
    "",
    '{"id":9,' + AB + "} trailing",
    '{"id":10,"name":"Zoë","surname":"O\\"李"}',
]


def _rows(copies=1):
    out = []
    for i, p in enumerate(PAYLOADS * copies):
        out.append((i, T0 + dt.timedelta(minutes=i), None, p))
    return out


def _stage(spark, folder, files=3, copies=1):
    df = spark.createDataFrame(_rows(copies), MESSAGE_SCHEMA)
    df.repartition(files).write.parquet(folder)
    return df


def _job(workdir, policy=STRICT, **kw):
    return IngestJob(
        gate=Gate(policy=policy),
        table=os.path.join(workdir, "table"),
        dead_letters=os.path.join(workdir, "dead"),
        checkpoint=os.path.join(workdir, "checkpoint"),
        **kw,
    )


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_equals_batch_and_partitions_input(spark, workdir):
    source = _stage(spark, os.path.join(workdir, "in"))
    job = _job(os.path.join(workdir, "s"))
    job.run(stream_messages(spark, os.path.join(workdir, "in"), max_files_per_trigger=1))
    once = _job(os.path.join(workdir, "b"))
    once.run_batch(source)
    assert _bag(job.rows(spark)) == _bag(once.rows(spark))
    assert _bag(job.dead(spark)) == _bag(once.dead(spark))
    rows = _bag(job.rows(spark))
    assert rows == Counter({(1, "A", "B"): 1, (2, "A", "B"): 1, (9, "A", "B"): 1, (10, "Zoë", 'O"李'): 1})
    dead = Counter(r[0] for r in job.dead(spark).collect())
    assert sum(dead.values()) + sum(rows.values()) == len(PAYLOADS)
    assert dead[None] == 1 and dead[""] == 1 and dead["[8]"] == 1


def test_coercing_accepts_more(spark, workdir):
    _stage(spark, os.path.join(workdir, "in"))
    job = _job(os.path.join(workdir, "c"), policy=COERCING)
    job.run(stream_messages(spark, os.path.join(workdir, "in")))
    ids = sorted(r["id"] for r in job.rows(spark).collect())
    assert ids == [1, 2, 3, 4, 9, 10]


@pytest.mark.parametrize("policy", [STRICT, COERCING])
def test_restart_after_stop_between_writes(spark, workdir, policy):
    _stage(spark, os.path.join(workdir, "in"), files=4, copies=3)
    clean = _job(os.path.join(workdir, "clean"), policy=policy)
    clean.run(stream_messages(spark, os.path.join(workdir, "in"), max_files_per_trigger=1))

    job = _job(os.path.join(workdir, "crash"), policy=policy)

    def stop(batch_id):
        if batch_id == 1:
            raise RuntimeError("stopped between the writes on purpose")

    job.after_table_write = stop
    with pytest.raises(Exception):
        job.run(stream_messages(spark, os.path.join(workdir, "in"), max_files_per_trigger=1))
    job.after_table_write = None
    job.run(stream_messages(spark, os.path.join(workdir, "in"), max_files_per_trigger=1))
    assert _bag(job.rows(spark)) == _bag(clean.rows(spark))
    assert _bag(job.dead(spark)) == _bag(clean.dead(spark))


def test_same_checkpoint_writes_nothing_new_checkpoint_appends(spark, workdir):
    _stage(spark, os.path.join(workdir, "in"))
    job = _job(os.path.join(workdir, "j"))
    def stream():
        return stream_messages(spark, os.path.join(workdir, "in"))

    job.run(stream())
    first_rows, first_dead = _bag(job.rows(spark)), _bag(job.dead(spark))
    job.run(stream())
    assert _bag(job.rows(spark)) == first_rows
    job.checkpoint = job.checkpoint + "-new"
    job.run(stream())
    assert _bag(job.rows(spark)) == Counter({k: 2 * v for k, v in first_rows.items()})
    assert _bag(job.dead(spark)) == Counter({k: 2 * v for k, v in first_dead.items()})


def test_drop_and_fail_rules(spark, workdir):
    _stage(spark, os.path.join(workdir, "in"))
    job = _job(os.path.join(workdir, "drop"), rules={"type_mismatch": "drop"})
    job.run(stream_messages(spark, os.path.join(workdir, "in")))
    dead = [r[0] for r in job.dead(spark).collect()]
    assert '{"id":"3",' + AB + "}" not in dead and len(dead) == 5
    failing = _job(os.path.join(workdir, "fail"), rules={"malformed": "fail"})
    with pytest.raises(Exception, match="fail rule"):
        failing.run(stream_messages(spark, os.path.join(workdir, "in")))
    assert failing.rows(spark).count() == 0


def test_dead_letters_carry_reasons(spark, workdir):
    source = _stage(spark, os.path.join(workdir, "in"))
    job = _job(os.path.join(workdir, "r"), with_reason=True)
    job.run_batch(source)
    reasons = Counter(r["reason"] for r in job.dead(spark).collect())
    assert reasons == Counter({"malformed": 4, "type_mismatch": 3, "missing_field": 1})


def test_schema_check_refuses_other_columns(spark, workdir):
    path = os.path.join(workdir, "legacy")
    legacy = spark.createDataFrame([(1, "A", "B", T0)], "id long, name string, surname string, created timestamp")
    tables.append(legacy, path)
    rows = spark.createDataFrame([(2, "C", "D")], "id int, name string, surname string")
    with pytest.raises(tables.SchemaMismatchError, match="id"):
        tables.append(rows, path)
    assert tables.read_back(spark, path, legacy.schema).count() == 1
    fresh = os.path.join(workdir, "fresh")
    tables.append(rows, fresh)
    tables.append(rows, fresh)
    back = tables.read_back(spark, fresh, rows.schema)
    assert back.schema.simpleString() == "struct<id:int,name:string,surname:string>"
    assert back.count() == 2


def test_table_jobs_match_batch_jobs(spark, sf_small):
    from sluice.plans import streams

    parse = Counter((r["id"], r["name"], r["surname"]) for r in batch.parse_rows(spark, sf_small).collect())
    assert _bag(streams.ingest_strict(spark, sf_small)) == parse
    assert _bag(streams.ingest_strict_batch(spark, sf_small)) == parse
    assert _bag(streams.sink_append(spark, sf_small)) == Counter({k: 2 * v for k, v in parse.items()})
    latest = _bag(batch.latest_account_state(spark, sf_small))
    assert _bag(streams.streaming_latest_account_state(spark, sf_small)) == latest
    assert _bag(streams.streaming_upsert_accounts(spark, sf_small)) == _bag(
        streams.upsert_latest_accounts(spark, sf_small)
    )
    assert _bag(streams.streaming_reason_counts(spark, sf_small)) == _bag(
        batch.hourly_reason_counts(spark, sf_small)
    )
    dedup = _bag(streams.ingest_dedup_strict(spark, sf_small))
    firsts = batch.dedupe_redeliveries(spark, sf_small)
    assert dedup == _bag(Gate().rows(firsts))
    gain = Counter()
    for r in batch.coercion_gain(spark, sf_small).collect():
        gain[tuple(oracle.verdict(r["value"], "coercing")[1])] += 1
    assert _bag(streams.replay_dead_letters(spark, sf_small)) == gain


def test_dead_letter_writer_hook(spark, workdir):
    source = _stage(spark, os.path.join(workdir, "in"))
    seen = []

    def keep(dead, name):
        seen.extend(r["value"] for r in dead.collect())

    job = _job(os.path.join(workdir, "hook"), publish_dead_letters=keep)
    job.run(stream_messages(spark, os.path.join(workdir, "in")))
    assert Counter(seen) == Counter(r["value"] for r in Gate().label(source).where("reason is not null").collect())


def test_dedupe_remembers_ids_across_restarts(spark, workdir):
    from sluice.streaming.dedupe import first_copies

    rows = _rows()
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(os.path.join(workdir, "in", "a"))
    job = _job(os.path.join(workdir, "d"))
    folder = os.path.join(workdir, "in", "*")
    job.run(first_copies(stream_messages(spark, folder)))
    spark.createDataFrame(rows[:5], MESSAGE_SCHEMA).write.parquet(os.path.join(workdir, "in", "b"))
    job.run(first_copies(stream_messages(spark, folder)))
    assert job.rows(spark).count() == 4
    assert job.dead(spark).count() == len(rows) - 4


def test_running_counts_survive_restart(spark, workdir):
    from sluice.operators.reports import hour_start, verdict
    from sluice.streaming.aggregates import ChangeLog

    _stage(spark, os.path.join(workdir, "in"), files=3)
    schema = "window_start timestamp, reason string, messages long"

    def counts():
        labelled = Gate().reasons(stream_messages(spark, os.path.join(workdir, "in"), 1), keep=["publish_time"])
        return labelled.groupBy(
            hour_start(F.col("publish_time")).alias("window_start"), verdict(F.col("reason")).alias("reason")
        ).agg(F.count(F.lit(1)).alias("messages"))

    log = ChangeLog(os.path.join(workdir, "log"), ["window_start", "reason"], os.path.join(workdir, "ck"))
    log.run(counts())
    from pyspark.sql import types as T

    st = T._parse_datatype_string(schema)
    first = _bag(log.current(spark, st))
    log.run(counts())
    assert _bag(log.current(spark, st)) == first
    assert sum(r[2] for r in first) == len(PAYLOADS)


def test_command_line(spark, workdir):
    from sluice.__main__ import main

    _stage(spark, os.path.join(workdir, "in"))
    out = os.path.join(workdir, "cli")
    main(
        [
            "--input", os.path.join(workdir, "in"),
            "--table", out + "/table",
            "--dead-letters", out + "/dead",
            "--checkpoint", out + "/ck",
            "--policy", "coercing",
        ]
    )
    job = _job(out, policy=COERCING)
    job.dead_letters = out + "/dead"
    assert sorted(r["id"] for r in job.rows(spark).collect()) == [1, 2, 3, 4, 9, 10]
    assert job.dead(spark).count() == len(PAYLOADS) - 6


def _write(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(folder)


def _msg(i, ts, ident, name):
    return (i, ts, None, '{"id":%d,"name":"%s","surname":"S"}' % (ident, name))


def test_late_rows_never_overwrite_newer_state(spark, workdir):
    from pyspark.sql import types as T

    from sluice.operators.accounts import latest_state
    from sluice.streaming.aggregates import ChangeLog

    _write(spark, os.path.join(workdir, "in", "1"), [_msg(1, T0, 7, "old"), _msg(2, T0 + dt.timedelta(hours=2), 7, "new")])
    _write(spark, os.path.join(workdir, "in", "2"), [_msg(3, T0 + dt.timedelta(hours=1), 7, "late"), _msg(4, T0, 8, "other")])
    rows = Gate().rows(stream_messages(spark, os.path.join(workdir, "in", "*"), 1), keep=["msg_id", "publish_time"])
    log = ChangeLog(os.path.join(workdir, "log"), ["id"], os.path.join(workdir, "ck"))
    log.run(latest_state(rows))
    schema = T._parse_datatype_string(
        "id int, name string, surname string, publish_time timestamp, msg_id long"
    )
    got = {r["id"]: r["name"] for r in log.current(spark, schema).collect()}
    assert got == {7: "new", 8: "other"}


def test_watermark_discards_rows_beyond_it(spark, workdir):
    from pyspark.sql import types as T

    from sluice.streaming.aggregates import ChangeLog, hourly_counts_with_watermark

    first = [_msg(i, T0 + dt.timedelta(hours=i), i, "a") for i in range(4)]
    _write(spark, os.path.join(workdir, "in", "1"), first)
    _write(spark, os.path.join(workdir, "in", "2"), [_msg(11, T0 + dt.timedelta(hours=2, minutes=30), 11, "in time")])
    # A row is judged late against the watermark in effect during the previous
    # batch, so the late row comes two batches after the rows that moved it.
    _write(spark, os.path.join(workdir, "in", "3"), [_msg(10, T0, 10, "too late")])
    rows = Gate().rows(stream_messages(spark, os.path.join(workdir, "in", "*"), 1), keep=["publish_time"])
    log = ChangeLog(os.path.join(workdir, "log"), ["window_start"], os.path.join(workdir, "ck"))
    log.run(hourly_counts_with_watermark(rows, "1 hour"))
    schema = T._parse_datatype_string("window_start timestamp, messages long")
    got = {r["window_start"]: r["messages"] for r in log.current(spark, schema).collect()}
    assert got[T0] == 1
    assert got[T0 + dt.timedelta(hours=2)] == 2


def test_broker_record_mapping(spark):
    from sluice.sinks.topics import to_broker_records
    from sluice.sources.tables import from_broker_records

    # Records shaped like the Kafka source's rows, made up for the test.
    records = spark.createDataFrame(
        [
            (bytearray(b"acct-1"), bytearray(b'{"id":1,"name":"A","surname":"B"}'), 0, 5, T0),
            (None, bytearray(b"\xff{}"), 3, 7, T0),
        ],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    msgs = from_broker_records(records).collect()
    assert [m["msg_id"] for m in msgs] == [5, 3 * (1 << 40) + 7]
    assert msgs[0]["ordering_key"] == "acct-1" and msgs[1]["ordering_key"] is None
    assert msgs[1]["value"] == "�{}"
    rows = Gate().rows(from_broker_records(records)).collect()
    assert [tuple(r) for r in rows] == [(1, "A", "B")]
    out = to_broker_records(spark.createDataFrame([("x",), (None,)], "value string")).collect()
    assert [r["value"] for r in out] == ["x", None]
