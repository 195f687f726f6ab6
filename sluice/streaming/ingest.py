"""The ingest job: validate a message stream, append rows, dead-letter the rest.

::

    messages --> gate --> accepted: typed rows --> append to the table
                     +-> rejected: text as it came --> dead-letter folder

The same job runs on a stream (``start``) and on a table (``run_batch``).
Each micro-batch is labelled once and cached, so the two writes share one
parse; the cache holds one micro-batch, which the sources bound by bytes, and
spills to disk under memory pressure.  A lost executor only costs recomputing
its part of the batch from the source files.  A table may have any size, so
``run_batch`` caches nothing and reads it once for each output.

Writes are idempotent per micro-batch (see ``sluice.sinks.tables``), and the
streaming checkpoint records which batches finished, so stopping the job at
any point, even between the table write and the dead-letter write, and
restarting it on the same checkpoint leaves every message in its output
exactly once.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.route import check_rules, enforce
from sluice.operators.validate import Gate, visible
from sluice.sinks import tables
from sluice.streaming.state import state_on_disk

_ROW = "__sluice_row_"


@dataclass
class IngestJob:
    """Validate messages with ``gate``; rows to ``table``, rejects to ``dead_letters``.

    ``rules`` maps reasons to ``dead_letter`` (the default), ``drop`` or
    ``fail``.  ``with_reason`` adds the rejection reason next to the
    dead-lettered text.  ``dead_letter_cols`` are the input columns kept in
    the dead-letter output, by default the payload text alone.
    ``keep`` names input columns (with their types) stored in front of the
    typed fields.  ``reduce_rows`` turns each batch's typed rows into what is
    stored (one newest row per account, say), and ``reduced_schema`` is then
    the stored schema.  ``after_table_write`` is called with the batch id
    between the two writes of each batch, for instrumentation.

    ``table`` is a folder or the name of a catalog table.  ``write_rows``
    replaces it by another writer, such as a merge into a destination
    (``sluice.sinks.merged``), and ``publish_dead_letters`` the dead-letter
    folder, by a Kafka topic (``sluice.sinks.topics``), say.  Both are called
    with the batch's rows and a name that only this batch has.
    """

    gate: Gate
    table: str | None
    dead_letters: str | None
    checkpoint: str | None = None
    rules: Mapping[str, str] | None = None
    with_reason: bool = False
    dead_letter_cols: Sequence[str] = ("value",)
    describe_col: str | None = "msg_id"
    keep: Sequence[T.StructField] = ()
    reduce_rows: Callable[[DataFrame], DataFrame] | None = None
    write_rows: Callable[[DataFrame, str], None] | None = None
    publish_dead_letters: Callable[[DataFrame, str], None] | None = None
    reduced_schema: T.StructType | None = None
    after_table_write: Callable[[int], None] | None = None
    _ready: threading.Event = field(default_factory=threading.Event, repr=False)
    _run: dict = field(default_factory=dict, repr=False)

    # -- schema ----------------------------------------------------------------
    @property
    def row_schema(self) -> T.StructType:
        if self.reduced_schema is not None:
            return self.reduced_schema
        fields = list(self.keep) + list(self.gate.schema.fields)
        return T.StructType([T.StructField(f.name, f.dataType, True) for f in fields])

    @property
    def dead_letter_schema(self) -> T.StructType:
        fields = [T.StructField(c, T.StringType(), True) for c in self.dead_letter_cols]
        if self.with_reason:
            fields.append(T.StructField("reason", T.StringType(), True))
        return T.StructType(fields)

    def check(self, spark: SparkSession) -> None:
        """Refuse to start when the existing table has other columns."""
        if self.write_rows is None:
            tables.check_schema(spark, self.table, self.row_schema)
        if self.rules is not None:
            check_rules(self.rules)

    # -- one batch -------------------------------------------------------------
    def _split(self, batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Label a batch and return (labels, typed rows, dead letters).

        The labels hold the input columns, the reason and the typed values,
        not the parsed documents; where they are cached, the batch is parsed once.
        """
        labelled = self.gate.label(batch)
        if self.rules is not None:
            what = None
            if self.describe_col and self.describe_col in batch.columns:
                what = F.col(self.describe_col)
            labelled = enforce(labelled, self.rules, describe=what)
        names = self.gate.names
        typed = [c.alias(_ROW + n) for c, n in zip(self.gate.values(), names)]
        keep = [F.col(c) for c in visible(labelled) if c != "reason"]
        labelled = labelled.select(*keep, F.col("reason"), *typed)
        rows = labelled.where(F.col("reason").isNull()).select(
            *[F.col(f.name) for f in self.keep], *[F.col(_ROW + n).alias(n) for n in names]
        )
        if self.reduce_rows is not None:
            rows = self.reduce_rows(rows)
        dead_cols = [F.col(c) for c in self.dead_letter_cols]
        if self.with_reason:
            dead_cols.append(F.col("reason"))
        dead = labelled.where(F.col("reason").isNotNull()).select(*dead_cols)
        return labelled, rows, dead

    def _write(self, rows: DataFrame, dead: DataFrame, name: str, batch_id: int) -> None:
        if self.write_rows is not None:
            self.write_rows(rows, name)
        else:
            tables.write_load(rows, self.table, name)
        if self.after_table_write is not None:
            self.after_table_write(batch_id)
        if self.publish_dead_letters is not None:
            self.publish_dead_letters(dead, name)
        else:
            tables.write_load(dead, self.dead_letters, name)

    def write_batch(self, batch: DataFrame, batch_id: int, run_id: str) -> None:
        labelled, rows, dead = self._split(batch)
        labelled.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write(rows, dead, f"{run_id}-{batch_id:012d}", batch_id)
        finally:
            labelled.unpersist()

    def run_batch(self, messages: DataFrame) -> None:
        """Ingest a table once: append its rows and dead letters."""
        self.check(messages.sparkSession)
        _, rows, dead = self._split(messages)
        self._write(rows, dead, uuid.uuid4().hex, 0)

    # -- streaming -------------------------------------------------------------
    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._ready.wait()
        self.write_batch(batch, batch_id, self._run["id"])

    def start(
        self,
        messages: DataFrame,
        available_now: bool = True,
        processing_time: str | None = None,
        query_name: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming job on ``messages`` and return its handle.

        The query id, kept in the checkpoint, names the batch folders, so a
        restart on the same checkpoint replays into the same folders.
        """
        if not self.checkpoint:
            raise ValueError("a streaming ingest needs a checkpoint location")
        self.check(messages.sparkSession)
        self._ready.clear()
        writer = messages.writeStream.foreachBatch(self._on_batch).option(
            "checkpointLocation", self.checkpoint
        )
        if query_name:
            writer = writer.queryName(query_name)
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        with state_on_disk(messages.sparkSession):
            query = writer.start()
        self._run["id"] = str(query.id)
        self._ready.set()
        return query

    def run(self, messages: DataFrame) -> None:
        """Run the stream until its input is drained."""
        query = self.start(messages, available_now=True)
        query.awaitTermination()

    # -- reading the outputs ------------------------------------------------------
    def rows(self, spark: SparkSession) -> DataFrame:
        return tables.read_back(spark, self.table, self.row_schema)

    def dead(self, spark: SparkSession) -> DataFrame:
        if self.dead_letters is None:
            raise ValueError("this job publishes its dead letters elsewhere")
        return tables.read_back(spark, self.dead_letters, self.dead_letter_schema)
