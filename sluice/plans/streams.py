"""Named jobs that write: sinks, streaming ingests and running aggregates.

Each job takes a Spark session and the folder of source tables, writes its
outputs to a fresh folder under the session's shared checkpoint folder (see
``sluice.workspace``), runs until the input is drained and returns what it
wrote, read back.  The message topic is replayed as a file stream.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice import workspace
from sluice.operators import accounts
from sluice.operators.erasure import without_account
from sluice.operators.reports import hour_start, verdict
from sluice.operators.route import rules_from_table
from sluice.operators.validate import COERCING, STRICT, Gate
from sluice.plans.batch import DESTINATION, MESSAGES, WIRE, messages, strict_rows
from sluice.schema import ACCOUNT_SCHEMA, PROPS_SCHEMA, schema_from_specs
from sluice.sinks import tables
from sluice.sinks.compact import compact
from sluice.sinks.days import DAY, DailyTable
from sluice.sinks.merged import MergedTable
from sluice.sources.replay import arrivals
from sluice.sources.tables import (
    MESSAGE_SCHEMA,
    read_table,
    stream_messages,
    stream_parquet,
    stream_wire_decoded,
    table_path,
)
from sluice.streaming.aggregates import ChangeLog, hourly_counts_with_watermark
from sluice.streaming.dedupe import first_copies
from sluice.streaming.ingest import IngestJob


def _job(spark: SparkSession, label: str, gate: Gate, **kw) -> IngestJob:
    home = workspace.new_folder(spark, label)
    return IngestJob(
        gate=gate,
        table=f"{home}/table",
        dead_letters=f"{home}/dead_letters",
        checkpoint=f"{home}/checkpoint",
        **kw,
    )


def _message_stream(spark: SparkSession, base: str) -> DataFrame:
    return stream_messages(spark, table_path(base, MESSAGES))


def _ingest(spark: SparkSession, base: str, label: str, gate: Gate, **kw) -> IngestJob:
    job = _job(spark, label, gate, **kw)
    job.run(_message_stream(spark, base))
    return job


# -- sources -------------------------------------------------------------------


def _drain(stream: DataFrame, spark: SparkSession, label: str, schema: T.StructType) -> DataFrame:
    home = workspace.new_folder(spark, label)
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{home}/out")
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(f"{home}/out")


def source_messages(spark: SparkSession, base: str) -> DataFrame:
    """The message topic read as a stream: id and payload text as stored."""
    stream = _message_stream(spark, base).select("msg_id", "value")
    return _drain(stream, spark, "source-messages", T.StructType([MESSAGE_SCHEMA["msg_id"], MESSAGE_SCHEMA["value"]]))


def source_wire_decoded(spark: SparkSession, base: str) -> DataFrame:
    """The byte topic read as a stream, payloads decoded as UTF-8 with replacement."""
    stream = stream_wire_decoded(spark, table_path(base, WIRE)).select("msg_id", "value")
    return _drain(stream, spark, "source-wire", T.StructType([MESSAGE_SCHEMA["msg_id"], MESSAGE_SCHEMA["value"]]))


# -- sinks -------------------------------------------------------------------------


def sink_create_table(spark: SparkSession, base: str) -> DataFrame:
    """First write of accepted rows creates the table from the row schema."""
    path = workspace.new_folder(spark, "sink-create") + "/table"
    rows = strict_rows(spark, base).select(*ACCOUNT_SCHEMA.fieldNames())
    tables.append(rows, path)
    return tables.read_back(spark, path, rows.schema)


def sink_append(spark: SparkSession, base: str) -> DataFrame:
    """The same accepted rows appended twice; both writes stay."""
    path = workspace.new_folder(spark, "sink-append") + "/table"
    rows = strict_rows(spark, base).select(*ACCOUNT_SCHEMA.fieldNames())
    tables.append(rows, path)
    tables.append(rows, path)
    return tables.read_back(spark, path, rows.schema)


def sink_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    """The strict gate's rejected messages written verbatim and read back."""
    job = _job(spark, "sink-dead-letters", Gate(policy=STRICT))
    job.run_batch(messages(spark, base))
    return job.dead(spark)


def sink_schema_check(spark: SparkSession, base: str) -> DataFrame:
    """Appending account rows to a table of another schema is refused.

    The destination starts as a snapshot of ``legacy_account_table``; the
    append raises before writing, and the destination is returned unchanged.
    """
    path = workspace.new_folder(spark, "sink-schema-check") + "/table"
    legacy = read_table(spark, base, "legacy_account_table")
    tables.append(legacy, path)
    rows = strict_rows(spark, base).select(*ACCOUNT_SCHEMA.fieldNames())
    try:
        tables.append(rows, path)
    except tables.SchemaMismatchError:
        pass
    else:
        raise AssertionError("the append to a table of another schema was not refused")
    return tables.read_back(spark, path, legacy.schema)


# -- ingest jobs -------------------------------------------------------------------


def ingest_strict(spark: SparkSession, base: str) -> DataFrame:
    """Streaming strict ingest; returns the account table read back."""
    return _ingest(spark, base, "ingest-strict", Gate(policy=STRICT)).rows(spark)


def ingest_coercing(spark: SparkSession, base: str) -> DataFrame:
    """Streaming coercing ingest; returns the account table read back."""
    return _ingest(spark, base, "ingest-coercing", Gate(policy=COERCING)).rows(spark)


def ingest_strict_batch(spark: SparkSession, base: str) -> DataFrame:
    """The strict ingest over the message table in one batch run."""
    job = _job(spark, "ingest-strict-batch", Gate(policy=STRICT))
    job.run_batch(messages(spark, base))
    return job.rows(spark)


def ingest_coercing_batch(spark: SparkSession, base: str) -> DataFrame:
    """The coercing ingest over the message table in one batch run."""
    job = _job(spark, "ingest-coercing-batch", Gate(policy=COERCING))
    job.run_batch(messages(spark, base))
    return job.rows(spark)


def ingest_strict_drop_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Strict ingest that drops wrongly typed messages; returns the dead letters."""
    rules = {"type_mismatch": "drop"}
    return _ingest(spark, base, "ingest-drop", Gate(policy=STRICT), rules=rules).dead(spark)


def ingest_fail_on_malformed(
    spark: SparkSession, base: str, rule_set: str = "reference_strict"
) -> DataFrame:
    """Strict ingest under a rule set that fails on malformed text.

    The stream stops at the first micro-batch holding a message whose rule
    is ``fail``; rows of the batches committed before it stay.  Returns one
    row describing how the run ended and the table rows then stored.
    """
    rules = rules_from_table(read_table(spark, base, "disposition_rules"), rule_set)
    job = _job(spark, "ingest-fail", Gate(policy=STRICT), rules=rules)
    error = None
    try:
        job.run(_message_stream(spark, base))
    except Exception as exc:  # a stop by a fail rule is the outcome reported
        cause = [line for line in str(exc).splitlines() if "fail rule" in line]
        if not cause:
            raise
        error = cause[0].strip()
    stored = job.rows(spark).agg(F.count(F.lit(1)).alias("rows_stored"))
    return stored.select(
        F.lit("failed" if error else "drained").alias("outcome"),
        F.lit(error).cast("string").alias("error"),
        "rows_stored",
    )


def ingest_with_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Strict ingest whose dead letters carry the reason; returns the dead letters."""
    job = _ingest(spark, base, "ingest-reasons", Gate(policy=STRICT), with_reason=True)
    return job.dead(spark)


def ingest_field_count(spark: SparkSession, base: str) -> DataFrame:
    """Strict ingest that also rejects messages with keys beyond the schema."""
    gate = Gate(policy=STRICT, count_keys=True)
    return _ingest(spark, base, "ingest-field-count", gate).rows(spark)


def ingest_append_existing(spark: SparkSession, base: str) -> DataFrame:
    """Strict ingest into a table that already holds a snapshot of the destination."""
    job = _job(spark, "ingest-append", Gate(policy=STRICT))
    tables.append(read_table(spark, base, DESTINATION), job.table)
    job.run(_message_stream(spark, base))
    return job.rows(spark)


def ingest_wire_strict(spark: SparkSession, base: str) -> DataFrame:
    """Strict streaming ingest of byte payloads decoded as UTF-8."""
    job = _job(spark, "ingest-wire", Gate(policy=STRICT))
    job.run(stream_wire_decoded(spark, table_path(base, WIRE)))
    return job.rows(spark)


def ingest_all_sources(spark: SparkSession, base: str) -> DataFrame:
    """One strict ingest fed by the text topic and the decoded byte topic."""
    text = _message_stream(spark, base).select("msg_id", "publish_time", "value")
    wire = stream_wire_decoded(spark, table_path(base, WIRE)).select(
        "msg_id", "publish_time", "value"
    )
    job = _job(spark, "ingest-all", Gate(policy=STRICT))
    job.run(text.unionByName(wire))
    return job.rows(spark)


def ingest_declared_schema(
    spark: SparkSession, base: str, schema_name: str = "account"
) -> DataFrame:
    """Strict ingest whose schema is read from ``field_specs``."""
    schema = schema_from_specs(read_table(spark, base, "field_specs"), schema_name)
    return _ingest(spark, base, "ingest-declared", Gate(schema, STRICT)).rows(spark)


def ingest_event_props(spark: SparkSession, base: str) -> DataFrame:
    """Strict ingest of ``events.props`` against ``k INT``, event id passing through."""
    events_path = table_path(base, "events")
    schema = read_table(spark, base, "events").schema
    job = _job(
        spark,
        "ingest-props",
        Gate(PROPS_SCHEMA, STRICT, value_col="props"),
        dead_letter_cols=("props",),
        describe_col="event_id",
        keep=(T.StructField("event_id", T.LongType()),),
    )
    job.run(stream_parquet(spark, events_path, schema))
    return job.rows(spark)


def ingest_dedup_strict(spark: SparkSession, base: str) -> DataFrame:
    """Strict ingest of the first copy of each message id."""
    job = _job(spark, "ingest-dedup", Gate(policy=STRICT))
    stream = first_copies(_message_stream(spark, base))
    job.run(stream)
    return job.rows(spark)


def ingest_rerun_same_checkpoint(spark: SparkSession, base: str) -> DataFrame:
    """Run the strict stream to the end, then again on its checkpoint: nothing new."""
    job = _ingest(spark, base, "ingest-rerun", Gate(policy=STRICT))
    job.run(_message_stream(spark, base))
    return job.rows(spark)


def ingest_new_checkpoint(spark: SparkSession, base: str) -> DataFrame:
    """Run the strict stream twice into the same outputs, the second time on a new checkpoint."""
    job = _ingest(spark, base, "ingest-new-checkpoint", Gate(policy=STRICT))
    job.checkpoint = job.checkpoint + "-second"
    job.run(_message_stream(spark, base))
    return job.rows(spark)


def replay_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    """Re-ingest the strict job's dead letters under the coercing policy."""
    first = _ingest(spark, base, "replay-first", Gate(policy=STRICT))
    replay = _job(spark, "replay-second", Gate(policy=COERCING), describe_col=None)
    dead = stream_parquet(spark, first.dead_letters + "/*", first.dead_letter_schema)
    replay.run(dead)
    return replay.rows(spark)


# -- running aggregates ------------------------------------------------------------

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("messages", T.LongType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("surname", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("msg_id", T.LongType()),
    ]
)


def _change_log(spark: SparkSession, label: str, keys) -> ChangeLog:
    home = workspace.new_folder(spark, label)
    return ChangeLog(f"{home}/log", keys, f"{home}/checkpoint")


def streaming_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running strict verdict counts per publish hour; late rows count."""
    gate = Gate(policy=STRICT)
    labelled = gate.reasons(_message_stream(spark, base), keep=["publish_time"])
    counts = labelled.groupBy(
        hour_start(F.col("publish_time")).alias("window_start"),
        verdict(F.col("reason")).alias("reason"),
    ).agg(F.count(F.lit(1)).alias("messages"))
    log = _change_log(spark, "streaming-reason-counts", ["window_start", "reason"])
    log.run(counts)
    return log.current(spark, COUNT_SCHEMA)


def _stream_latest(spark: SparkSession, base: str) -> DataFrame:
    rows = Gate(policy=STRICT).rows(_message_stream(spark, base), keep=["msg_id", "publish_time"])
    return accounts.latest_state(rows)


def streaming_latest_account_state(spark: SparkSession, base: str) -> DataFrame:
    """Newest accepted name and surname per account, kept over the stream."""
    log = _change_log(spark, "streaming-latest", ["id"])
    log.run(_stream_latest(spark, base))
    return log.current(spark, STATE_SCHEMA).drop("msg_id")


def _destination(spark: SparkSession, base: str, label: str) -> MergedTable:
    """A destination to merge into, which starts as a snapshot of the account table."""
    table = MergedTable(workspace.new_folder(spark, label) + "/table")
    table.fill(read_table(spark, base, DESTINATION))
    return table


def upsert_latest_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Merge the newest accepted state of each account into the destination."""
    table = _destination(spark, base, "upsert")
    table.merge(accounts.latest_state(strict_rows(spark, base)), "upsert")
    return table.read(spark).select(*ACCOUNT_SCHEMA.fieldNames())


def streaming_upsert_accounts(spark: SparkSession, base: str, parts: int = 3) -> DataFrame:
    """Streaming merge of the newest accepted state per account into the destination.

    The topic arrives in ``parts`` parts.  Each micro-batch is validated once:
    rejected messages go to dead letters as in the strict ingest, and the
    batch's newest state per account is merged into the destination, where a
    late message never replaces a newer state.
    """
    table = _destination(spark, base, "streaming-upsert")
    job = _job(
        spark,
        "streaming-upsert",
        Gate(policy=STRICT),
        keep=(STATE_SCHEMA["msg_id"], STATE_SCHEMA["publish_time"]),
        reduce_rows=accounts.latest_state,
        write_rows=table.merge,
    )
    for path in _arrivals(spark, base, "streaming-upsert", parts):
        job.run(stream_messages(spark, path))
    return table.read(spark).select(*ACCOUNT_SCHEMA.fieldNames())


def _arrivals(spark: SparkSession, base: str, label: str, parts: int) -> Iterator[str]:
    folder = workspace.new_folder(spark, label) + "/topic"
    return arrivals(spark, table_path(base, MESSAGES), MESSAGE_SCHEMA, folder, parts)


def watermarked_hourly_counts(
    spark: SparkSession, base: str, delay: str = "2 hours", parts: int = 4
) -> DataFrame:
    """Hourly counts of accepted messages; rows later than the watermark are discarded.

    The topic arrives in ``parts`` parts.  A message is left out if its hour
    had ended ``delay`` before the newest accepted message of the parts before.
    """
    log = _change_log(spark, "watermarked-counts", ["window_start"])
    for path in _arrivals(spark, base, "watermarked-counts", parts):
        rows = Gate(policy=STRICT).rows(stream_messages(spark, path), keep=["publish_time"])
        log.run(hourly_counts_with_watermark(rows, delay))
    return log.current(spark, T.StructType([COUNT_SCHEMA["window_start"], COUNT_SCHEMA["messages"]]))


# -- upkeep of stored data ---------------------------------------------------------


def backfill_day(spark: SparkSession, base: str, day: str = "2026-05-06") -> DataFrame:
    """Ingest one publish day again under the coercing policy, in a destination kept by day."""
    home = workspace.new_folder(spark, "backfill")
    stored = DailyTable(f"{home}/table", f"{home}/dead_letters")
    stored.append(messages(spark, base), Gate(policy=STRICT))
    stored.replace(messages(spark, base), Gate(policy=COERCING), datetime.date.fromisoformat(day))
    return stored.rows(spark).select(DAY, *ACCOUNT_SCHEMA.fieldNames())


def compact_destination(spark: SparkSession, base: str, files: int = 16) -> DataFrame:
    """Rewrite the destination as a few even files in id order, so that a look-up reads little."""
    folder = workspace.new_folder(spark, "compact") + "/table"
    return compact(read_table(spark, base, DESTINATION), folder, files)


def erase_account(spark: SparkSession, base: str, account_id: int = 4242) -> DataFrame:
    """Write the archive, the destination and the dead letters without one account.

    The dead letters are those of a strict ingest, kept with their ordering
    key so that they can be told by it.  Returns the archive read back.
    """
    home = workspace.new_folder(spark, "erase")
    job = _job(spark, "erase-ingest", Gate(policy=STRICT), dead_letter_cols=("ordering_key", "value"))
    job.run(_message_stream(spark, base))
    left = {
        "archive": without_account(messages(spark, base), account_id),
        "destination": read_table(spark, base, DESTINATION).where(~F.col("id").eqNullSafe(account_id)),
        "dead_letters": without_account(job.dead(spark), account_id),
    }
    for name, rows in left.items():
        tables.append(rows, f"{home}/{name}")
    return tables.read_back(spark, f"{home}/archive", MESSAGE_SCHEMA)


# -- brokers -------------------------------------------------------------------------


def ingest_broker_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    dead_letter_topic: str,
    table: str,
    checkpoint: str,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Strict ingest from a Kafka topic, dead letters published to a second topic.

    Starts the stream and returns its handle; rows land in ``table`` exactly
    once, dead letters reach ``dead_letter_topic`` at least once.
    """
    from sluice.sinks.topics import kafka_publisher
    from sluice.sources.tables import stream_broker_topic

    job = IngestJob(
        gate=Gate(policy=STRICT),
        table=table,
        dead_letters=None,
        checkpoint=checkpoint,
        publish_dead_letters=kafka_publisher(servers, dead_letter_topic, options),
    )
    return job.start(stream_broker_topic(spark, servers, topic, options), available_now=False)
