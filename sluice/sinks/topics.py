"""Publishing dead letters to a Kafka topic.

Each dead letter becomes one record whose value is the rejected text
unchanged (NULL stays NULL).  Kafka has no idempotent batch folder, so a
micro-batch replayed after a failure may publish its records twice: the
topic is at-least-once, while the table stays exactly once.  Needs the Kafka
connector on the class path.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_broker_records(dead: DataFrame) -> DataFrame:
    """Dead letters as Kafka records: the text, unchanged, as the record value."""
    return dead.select(F.col("value").cast("string").alias("value"))


def kafka_publisher(
    servers: str, topic: str, options: Mapping[str, str] | None = None
) -> Callable[[DataFrame, str], None]:
    """A dead-letter writer for ``IngestJob`` that publishes to ``topic``."""

    def publish(dead: DataFrame, batch_name: str) -> None:
        writer = (
            to_broker_records(dead)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
        )
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()

    return publish
