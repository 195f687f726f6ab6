"""Run the ingest job from the command line.

Run it with ``python -m sluice`` where PySpark is installed, or pass this
file to ``spark-submit`` (with the package shipped via ``--py-files``).

::

    python -m sluice --input s3a://bucket/topic/ --table s3a://bucket/accounts \\
        --dead-letters s3a://bucket/accounts-dlq --checkpoint s3a://bucket/ck/accounts

By default the job drains what is in the input folder and stops; with
``--every`` it keeps running and starts a micro-batch at that interval.

``--table`` takes a folder or the name of a catalog table (``db.accounts``).
Messages may come from a Kafka topic, and dead letters go to one::

    python -m sluice --brokers broker:9092 --topic accounts --dead-letter-topic accounts-dlq \\
        --table db.accounts --checkpoint s3a://bucket/ck/accounts --every '1 minute'
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.route import rules_from_table
from sluice.operators.validate import POLICIES, STRICT, Gate
from sluice.schema import ACCOUNT_SCHEMA, schema_from_specs
from sluice.sinks.topics import kafka_publisher
from sluice.sources.tables import stream_broker_topic, stream_messages, stream_wire_decoded
from sluice.streaming.ingest import IngestJob


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="sluice", description="Validate JSON messages into a table.")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder of Parquet message files")
    source.add_argument("--topic", help="Kafka topic to read messages from")
    p.add_argument("--bytes", action="store_true", help="payloads are bytes in a 'data' column")
    p.add_argument("--table", required=True, help="destination: a folder or the name of a catalog table")
    rejects = p.add_mutually_exclusive_group(required=True)
    rejects.add_argument("--dead-letters", help="dead-letter folder")
    rejects.add_argument("--dead-letter-topic", help="Kafka topic to publish dead letters to")
    p.add_argument("--brokers", help="Kafka bootstrap servers, for topics")
    p.add_argument("--checkpoint", required=True, help="streaming checkpoint folder")
    p.add_argument("--policy", choices=POLICIES, default=STRICT)
    p.add_argument("--count-keys", action="store_true", help="reject keys beyond the schema")
    p.add_argument("--with-reason", action="store_true", help="store the reason with dead letters")
    p.add_argument("--field-specs", help="Parquet table of declared schemas")
    p.add_argument("--schema-name", default="account")
    p.add_argument("--rules", help="Parquet table of dispositions per reason")
    p.add_argument("--rule-set", default="default")
    p.add_argument("--max-files-per-trigger", type=int)
    p.add_argument("--every", help="processing-time trigger, e.g. '1 minute'")
    args = p.parse_args(argv)
    if (args.topic or args.dead_letter_topic) and not args.brokers:
        p.error("topics need --brokers")
    if args.with_reason and args.dead_letter_topic:
        p.error("records in a topic carry no reason; --with-reason needs --dead-letters")
    return args


def build(spark: SparkSession, args: argparse.Namespace) -> tuple[IngestJob, DataFrame]:
    """The job and the message stream that the arguments describe."""
    schema = ACCOUNT_SCHEMA
    if args.field_specs:
        schema = schema_from_specs(spark.read.parquet(args.field_specs), args.schema_name)
    rules = rules_from_table(spark.read.parquet(args.rules), args.rule_set) if args.rules else None
    job = IngestJob(
        gate=Gate(schema, args.policy, args.count_keys),
        table=args.table,
        dead_letters=args.dead_letters,
        checkpoint=args.checkpoint,
        rules=rules,
        with_reason=args.with_reason,
        publish_dead_letters=kafka_publisher(args.brokers, args.dead_letter_topic) if args.dead_letter_topic else None,
    )
    if args.topic:
        return job, stream_broker_topic(spark, args.brokers, args.topic)
    read = stream_wire_decoded if args.bytes else stream_messages
    return job, read(spark, args.input, args.max_files_per_trigger)


def main(argv=None) -> None:
    args = parse_args(argv)
    job, messages = build(SparkSession.builder.appName("sluice-ingest").getOrCreate(), args)
    query = job.start(messages, available_now=not args.every, processing_time=args.every)
    query.awaitTermination()


if __name__ == "__main__":
    main()
