"""Named batch jobs over a folder of Parquet tables.

Each job takes a Spark session and the folder holding the tables, and
returns a DataFrame; nothing is collected.  The message topic is
``inbound_messages`` (text payloads), the byte topic ``wire_messages``, the
destination ``account_table``, and the broker's own records ``topic_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import is_valid_utf8
from sluice.operators import accounts, reports, timeline
from sluice.operators.parse import lenient_rows
from sluice.operators.route import disposition, rules_from_table
from sluice.operators.validate import COERCING, STRICT, Gate, accepted_text, rejected
from sluice.schema import PROPS_SCHEMA, schema_from_specs
from sluice.sources.tables import decoded, read_table

MESSAGES = "inbound_messages"
WIRE = "wire_messages"
DESTINATION = "account_table"
RECORDS = "topic_records"

STRICT_GATE = Gate(policy=STRICT)
COERCING_GATE = Gate(policy=COERCING)


def messages(spark: SparkSession, base: str) -> DataFrame:
    """The message topic."""
    return read_table(spark, base, MESSAGES)


def wire(spark: SparkSession, base: str) -> DataFrame:
    """The byte topic."""
    return read_table(spark, base, WIRE)


def _reasons(spark: SparkSession, base: str, gate: Gate) -> DataFrame:
    return gate.reasons(messages(spark, base), keep=["msg_id"])


def _both(spark: SparkSession, base: str) -> DataFrame:
    """Messages with the strict and the coercing verdict, from one parse."""
    prepared = COERCING_GATE.prepare(STRICT_GATE.prepare(messages(spark, base)))
    return prepared.select(
        "msg_id",
        "publish_time",
        "value",
        STRICT_GATE.reason().alias("strict_reason"),
        COERCING_GATE.reason().alias("coercing_reason"),
        *[c.alias("c_" + f) for c, f in zip(COERCING_GATE.values(), ("id", "name", "surname"))],
    )


def strict_rows(spark: SparkSession, base: str) -> DataFrame:
    """Strictly accepted messages as typed rows, with id and publish time."""
    return STRICT_GATE.rows(messages(spark, base), keep=["msg_id", "publish_time"])


# -- checks and verdicts -------------------------------------------------------


def validate_strict(spark: SparkSession, base: str) -> DataFrame:
    """First reason the strict policy rejects each message for, or NULL."""
    return _reasons(spark, base, STRICT_GATE)


def validate_coercing(spark: SparkSession, base: str) -> DataFrame:
    """First reason the coercing policy rejects each message for, or NULL."""
    return _reasons(spark, base, COERCING_GATE)


def check_well_formed(spark: SparkSession, base: str) -> DataFrame:
    """Whether each message is one well-formed JSON object."""
    prepared = STRICT_GATE.prepare(messages(spark, base))
    return prepared.select("msg_id", STRICT_GATE.is_object().alias("ok"))


def check_required_fields(spark: SparkSession, base: str) -> DataFrame:
    """Whether each well-formed message has every schema key, whatever its value."""
    gate = STRICT_GATE
    prepared = gate.prepare(messages(spark, base)).where(gate.is_object())
    return prepared.select("msg_id", gate.has_all_keys().alias("ok"))


def check_field_count(spark: SparkSession, base: str) -> DataFrame:
    """Strict verdicts with the top-level key-count check switched on."""
    return _reasons(spark, base, Gate(policy=STRICT, count_keys=True))


def classify_both_policies(spark: SparkSession, base: str) -> DataFrame:
    """Strict and coercing verdicts side by side, from one parse per message."""
    return _both(spark, base).select("msg_id", "strict_reason", "coercing_reason")


def validate_strict_field(spark: SparkSession, base: str) -> DataFrame:
    """Strict verdict with the first schema field that failed."""
    prepared = STRICT_GATE.prepare(messages(spark, base))
    return prepared.select(
        "msg_id",
        STRICT_GATE.reason().alias("reason"),
        STRICT_GATE.failed_field().alias("field"),
    )


def validate_event_props(spark: SparkSession, base: str) -> DataFrame:
    """Strict verdict on each event's ``props`` against the schema ``k INT``."""
    gate = Gate(PROPS_SCHEMA, STRICT, value_col="props")
    return gate.reasons(read_table(spark, base, "events"), keep=["event_id"])


def validate_declared_schema(
    spark: SparkSession, base: str, schema_name: str = "account"
) -> DataFrame:
    """Strict verdicts against a schema declared in ``field_specs``."""
    schema = schema_from_specs(read_table(spark, base, "field_specs"), schema_name)
    return _reasons(spark, base, Gate(schema, STRICT))


def check_valid_utf8(spark: SparkSession, base: str) -> DataFrame:
    """Whether each byte payload is well-formed UTF-8."""
    wire = read_table(spark, base, WIRE)
    return wire.select("msg_id", is_valid_utf8(F.col("data")).alias("valid"))


def validate_wire(spark: SparkSession, base: str) -> DataFrame:
    """Strict verdicts on byte payloads decoded as UTF-8 with replacement."""
    return STRICT_GATE.reasons(decoded(wire(spark, base)), keep=["msg_id"])


def validate_wire_coercing(spark: SparkSession, base: str) -> DataFrame:
    """Coercing verdicts on byte payloads decoded as UTF-8 with replacement."""
    return COERCING_GATE.reasons(decoded(wire(spark, base)), keep=["msg_id"])


# -- routing and typed rows ----------------------------------------------------


def route_accepted(spark: SparkSession, base: str) -> DataFrame:
    """Accepted branch of the strict split, as raw text."""
    labelled = STRICT_GATE.label(messages(spark, base).select("msg_id", "value"))
    return accepted_text(labelled)


def route_rejected(spark: SparkSession, base: str) -> DataFrame:
    """Rejected branch of the strict split, as raw text."""
    labelled = STRICT_GATE.label(messages(spark, base).select("msg_id", "value"))
    return rejected(labelled)


def route_dispositions(
    spark: SparkSession, base: str, rule_set: str = "reference_strict"
) -> DataFrame:
    """What a named rule set does with each message; labels only."""
    rules = rules_from_table(read_table(spark, base, "disposition_rules"), rule_set)
    verdicts = _reasons(spark, base, STRICT_GATE)
    return verdicts.select(
        "msg_id", "reason", disposition(F.col("reason"), rules).alias("disposition")
    )


def parse_rows(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the strictly accepted messages."""
    return STRICT_GATE.rows(messages(spark, base), keep=["msg_id"])


def extract_coerced(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the messages the coercing policy accepts, ids coerced."""
    return COERCING_GATE.rows(messages(spark, base), keep=["msg_id"])


def parse_lenient(spark: SparkSession, base: str) -> DataFrame:
    """Lenient binding of well-formed messages to account records."""
    return lenient_rows(messages(spark, base), keep=["msg_id"])


def coercion_gain(spark: SparkSession, base: str) -> DataFrame:
    """Messages only the coercing policy accepts, with the id it reads."""
    both = _both(spark, base)
    return both.where(
        F.col("strict_reason").isNotNull() & F.col("coercing_reason").isNull()
    ).select("msg_id", "value", F.col("c_id").alias("id"))


# -- reports -------------------------------------------------------------------


def reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages per verdict under each policy."""
    return reports.reason_counts(
        _both(spark, base), [("strict", "strict_reason"), ("coercing", "coercing_reason")]
    )


def policy_transition_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Messages per pair of strict and coercing verdicts."""
    return reports.transition_matrix(_both(spark, base), "strict_reason", "coercing_reason")


def hourly_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Strict verdict counts per UTC publish hour."""
    labelled = STRICT_GATE.reasons(messages(spark, base), keep=["publish_time"])
    return reports.hourly_reason_counts(labelled)


def payload_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payload length per verdict."""
    labelled = STRICT_GATE.reasons(messages(spark, base), keep=["value"])
    return reports.length_quantiles(labelled)


def approx_distinct_accounts_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct accepted accounts per UTC publish hour."""
    return reports.distinct_per_hour(strict_rows(spark, base))


def approx_top_accounts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten accounts with the most accepted messages."""
    return reports.top_keys(strict_rows(spark, base).select("id"), k)


def extra_key_counts(spark: SparkSession, base: str) -> DataFrame:
    """Top-level keys beyond the schema in well-formed messages."""
    labelled = STRICT_GATE.label(messages(spark, base).select("value"))
    return reports.extra_key_counts(labelled, STRICT_GATE)


def dead_letter_examples(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The n smallest message ids per strict reason, with their text."""
    labelled = STRICT_GATE.label(messages(spark, base).select("msg_id", "value"))
    return reports.examples_per_reason(rejected(labelled, keep_reason=True), n)


def dedupe_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """One row per message id."""
    return reports.dedupe_by_id(messages(spark, base))


def publisher_retry_report(spark: SparkSession, base: str) -> DataFrame:
    """Payload texts sent under more than one message id."""
    return reports.publisher_retries(messages(spark, base))


# -- accounts ------------------------------------------------------------------


def destination(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, DESTINATION)


def latest_account_state(spark: SparkSession, base: str) -> DataFrame:
    """Newest accepted name and surname per account."""
    return accounts.latest_state(strict_rows(spark, base)).drop("msg_id")


def accepted_per_account(spark: SparkSession, base: str) -> DataFrame:
    """Accepted messages and distinct surnames per account."""
    return accounts.accepted_per_account(strict_rows(spark, base))


def account_history(spark: SparkSession, base: str, account_id: int = 4242) -> DataFrame:
    """Every strictly accepted message of one account.

    A strict id stands in the text digit by digit, so other texts are left out unparsed.
    """
    mentioned = messages(spark, base).where(F.col("value").contains(str(account_id)))
    return accounts.history(STRICT_GATE.rows(mentioned, keep=["msg_id", "publish_time"]), account_id)


def new_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accepted accounts the destination does not hold yet."""
    return accounts.new_accounts(strict_rows(spark, base), destination(spark, base))


def account_changes(spark: SparkSession, base: str) -> DataFrame:
    """Known accounts whose newest accepted state the destination lacks."""
    latest = accounts.latest_state(strict_rows(spark, base))
    return accounts.account_changes(latest, destination(spark, base))


def destination_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Destination rows stored more than once."""
    return accounts.duplicates(destination(spark, base))


def account_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every name and surname that each account had, and from when to when."""
    return timeline.versions(strict_rows(spark, base))


def stale_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts about which newer messages were rejected than the last one accepted."""
    return accounts.stale(STRICT_GATE.label(messages(spark, base)), STRICT_GATE)


def reconcile_destination(spark: SparkSession, base: str) -> DataFrame:
    """Accounts as accepted that the destination stores more or less often than they were sent."""
    return accounts.reconcile(strict_rows(spark, base), destination(spark, base))


# -- topics compared and measured ------------------------------------------------


def topic_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Messages of the byte topic that contradict what the text topic had last said at their time."""
    said = STRICT_GATE.rows(decoded(wire(spark, base)), keep=["msg_id", "publish_time"])
    return timeline.conflicts(said, strict_rows(spark, base))


def watermark_lag(spark: SparkSession, base: str) -> DataFrame:
    """How many records of each topic arrive how many hours behind the newest, to choose a watermark delay."""
    return timeline.lag_behind_newest(read_table(spark, base, RECORDS))


# -- data-quality reports ------------------------------------------------------


def ordering_key_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Accepted messages whose ordering key names another account than the payload.

    Ordering keys have the form ``acct-<id>``; a message with a key for one
    account and a payload for another is ordered with the wrong account's
    messages.  Messages without a key are not listed.
    """
    rows = STRICT_GATE.rows(messages(spark, base), keep=["msg_id", "publish_time", "ordering_key"])
    expected = F.concat(F.lit("acct-"), F.col("id").cast("string"))
    return rows.where(
        F.col("ordering_key").isNotNull() & (F.col("ordering_key") != expected)
    ).select("msg_id", "publish_time", "id", "ordering_key")


def redelivery_counts(spark: SparkSession, base: str) -> DataFrame:
    """Message ids the broker delivered more than once, with their number of copies."""
    return (
        messages(spark, base)
        .groupBy("msg_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def wire_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Byte payloads per UTF-8 validity and strict verdict after decoding."""
    labelled = STRICT_GATE.reasons(
        decoded(wire(spark, base).withColumn("valid_utf8", is_valid_utf8(F.col("data")))),
        keep=["valid_utf8"],
    )
    return labelled.groupBy(
        "valid_utf8", reports.verdict(F.col("reason")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("messages"))


def latest_state_ties(spark: SparkSession, base: str) -> DataFrame:
    """Accounts whose newest accepted state is a tie between different names."""
    return accounts.newest_ties(strict_rows(spark, base))
