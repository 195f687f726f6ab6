"""Running aggregates over the message stream.

Each runs as a Structured Streaming aggregation whose state lives in the
checkpoint, emitted in update mode: every micro-batch writes the groups it
changed, with the batch id, to a change-log folder (idempotently, as the
ingest job does).  Reading the result back keeps, per group, the row of the
latest batch, which is the group's current value.

No watermark is set on the verdict counts and the account state: a row
counts whenever it arrives, however late.  The state then grows with the
number of groups (hours times reasons, or accounts), so it is kept on disk.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.sinks import tables
from sluice.streaming.state import state_on_disk

BATCH_COL = "__sluice_batch"


class ChangeLog:
    """A streaming aggregate written as a change log and read back as a table.

    A log belongs to one checkpoint, whose batch ids order its changes; a new
    checkpoint needs a new ``path``.
    """

    def __init__(self, path: str, keys: Sequence[str], checkpoint: str) -> None:
        self.path = path
        self.keys = list(keys)
        self.checkpoint = checkpoint
        self._ready = threading.Event()
        self._run: dict = {}

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._ready.wait()
        name = f"batch-{self._run['id']}-{batch_id:012d}"
        stamped = batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        tables.write_once(stamped, f"{self.path.rstrip('/')}/{name}")

    def start(self, aggregated: DataFrame, available_now: bool = True) -> StreamingQuery:
        self._ready.clear()
        writer = (
            aggregated.writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        with state_on_disk(aggregated.sparkSession):
            query = writer.start()
        self._run["id"] = str(query.id)
        self._ready.set()
        return query

    def run(self, aggregated: DataFrame) -> None:
        self.start(aggregated).awaitTermination()

    def current(self, spark: SparkSession, schema) -> DataFrame:
        """The latest value of every group: the one its last written batch holds."""
        from pyspark.sql import types as T

        full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
        log = tables.read_back(spark, self.path, full)
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("v")
        return log.groupBy(*self.keys).agg(latest).select(
            *self.keys, *[F.col("v." + c).alias(c) for c in values]
        )


def hourly_counts_with_watermark(rows: DataFrame, delay: str, time_col: str = "publish_time") -> DataFrame:
    """Rows per publish hour, discarding rows older than the watermark.

    The watermark trails the greatest publish time seen by ``delay``.  Spark
    judges a row late against the watermark reached by the end of the batch
    before the one before its own, so a row whose hour had closed by then is
    not counted, and the state of closed hours is dropped.
    """
    return (
        rows.withWatermark(time_col, delay)
        .groupBy(F.window(time_col, "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("w.start").alias("window_start"), "messages")
    )
