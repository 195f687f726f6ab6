"""A destination into which the newest state of each account is merged.

Plain Parquet files cannot be updated, so the table lies in buckets by id, and
a merge writes the buckets that it touches anew, in a folder of its own.
Readers take each bucket from the newest finished folder that has it.  So a
merge is there as a whole or not at all, a merge that is replayed after a
failure changes nothing, and buckets without changes are never rewritten.
Older folders stay, for readers that have started on them; a storage rule may
expire those that newer ones replace.  One job at a time may merge.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.accounts import latest_state
from sluice.sinks.tables import exists, subfolders

#: A row's publish time and message id are NULL where it was there before any merge.
SCHEMA = "id int, name string, surname string, publish_time timestamp, msg_id long"


class MergedTable:
    """The table in the folder ``path``; the number of ``buckets`` must stay the same."""

    def __init__(self, path: str, buckets: int = 64) -> None:
        self.path = path.rstrip("/")
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int")

    def _merges(self, spark: SparkSession) -> list[str]:
        """Names of the finished merges, oldest first."""
        found = subfolders(spark, self.path) if exists(spark, self.path) else []
        return sorted(x for x in found if exists(spark, f"{self.path}/{x}/_SUCCESS"))

    def _current(self, spark: SparkSession) -> dict[str, str]:
        """The newest folder of each bucket."""
        newest: dict[str, str] = {}
        for merge in reversed(self._merges(spark)):
            for bucket in subfolders(spark, f"{self.path}/{merge}"):
                newest.setdefault(bucket, f"{self.path}/{merge}/{bucket}")
            if len(newest) == self.buckets:
                break
        return newest

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows as they are now."""
        return self._read(spark, list(self._current(spark).values()))

    def _write(self, rows: DataFrame, name: str) -> None:
        before = self._merges(rows.sparkSession)
        number = int(before[-1].split("-")[0]) + 1 if before else 0
        rows = rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{number:09d}-{name}")

    def fill(self, rows: DataFrame) -> None:
        """Start with ``rows`` (``id, name, surname``), copies and several names of one id included."""
        if self._merges(rows.sparkSession):
            raise ValueError(f"{self.path} holds rows already")
        unknown = [F.lit(None).cast("timestamp").alias("publish_time"), F.lit(None).cast("long").alias("msg_id")]
        self._write(rows.select("id", "name", "surname", *unknown), "fill")

    def merge(self, states: DataFrame, name: str) -> None:
        """Replace the rows of each id in ``states`` by its newest one.

        ``states`` has one row per id, with the columns of ``SCHEMA``.  A state
        that is older than the stored one changes nothing.  ``name`` tells the
        merges apart: one that is finished is not done again.
        """
        spark = states.sparkSession
        if any(x.endswith(f"-{name}") for x in self._merges(spark)):
            return
        states = states.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = {f"bucket={x.bucket}" for x in states.select(self._bucket().alias("bucket")).distinct().collect()}
            current = self._read(spark, [path for bucket, path in self._current(spark).items() if bucket in touched])
            columns = current.columns
            newest = latest_state(current.where("publish_time is not null").unionByName(states.select(columns)))
            kept = current.where("publish_time is null").join(states.select("id"), "id", "left_anti")
            self._write(kept.select(columns).unionByName(newest), name)
        finally:
            states.unpersist()
