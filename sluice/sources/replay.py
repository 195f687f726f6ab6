"""Replaying a stored topic in the order in which its messages arrived."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sinks.tables import exists, move


def arrivals(spark: SparkSession, path: str, schema: T.StructType, folder: str, parts: int) -> Iterator[str]:
    """Let the topic at ``path`` arrive in ``parts`` parts of equal length, one at a time.

    The topic's rows are taken in the order of its files and of the rows in
    them.  They are cut up in one pass, without a shuffle, next to ``folder``;
    then each part in turn is moved there, and the path to stream from is
    yielded.  A stream that is drained in between sees the parts one by one.
    """
    rows = spark.read.schema(schema).parquet(path)
    place = ["_metadata.file_path", "_metadata.row_index"]
    files = rows.groupBy("_metadata.file_path").agg(F.max("_metadata.file_modification_time").alias("written"), (F.max("_metadata.row_index") + 1).alias("size"))
    order = Window.orderBy("written", "file_path")
    files = files.select("file_path", (F.sum("size").over(order) - F.col("size")).alias("earlier"), F.sum("size").over(Window.partitionBy()).alias("total"))
    part = F.floor((F.col("earlier") + F.col("row_index")) * parts / F.col("total"))
    cut = rows.select("*", *place).join(files, "file_path").select(*schema.fieldNames(), part.alias("part"))
    waiting = f"{folder.rstrip('/')}-waiting"
    cut.write.partitionBy("part").parquet(waiting)
    for k in range(parts):
        if exists(spark, f"{waiting}/part={k}"):
            move(spark, f"{waiting}/part={k}", f"{folder}/{k:06d}")
            yield f"{folder}/*"
