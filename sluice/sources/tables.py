"""Reading message topics and tables, as batch or as stream.

A topic is kept as Parquet: a payload may hold line breaks, which a line-based
text format would split.  Batch readers return the table as it is; stream
readers declare the schema up front (a streaming file source cannot infer it
safely) and take every file under the path as part of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import decode_utf8

# Columns of a text topic: broker id, publish time, ordering key and payload.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("ordering_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Columns of a byte topic.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
    ]
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def decoded(wire: DataFrame, data_col: str = "data", value_col: str = "value") -> DataFrame:
    """Replace the byte payload by its UTF-8 text, other columns passing through."""
    cols = [F.col(c) for c in wire.columns if c != data_col]
    return wire.select(*cols, decode_utf8(F.col(data_col)).alias(value_col))


#: New files that one micro-batch takes, in bytes; a single larger file is one batch.
BATCH_BYTES = 4 << 30


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a streaming file source accepts.

    The file source wants a folder or a glob.  A single file is turned into a
    glob that matches only that file, so one Parquet file can be replayed as
    a topic.
    """
    if _is_file(spark, path) and not any(c in path for c in "*?[{"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read every Parquet file under ``path`` as a stream with a declared schema.

    A micro-batch takes ``max_files_per_trigger`` files, or by default as many
    as ``BATCH_BYTES`` allow.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(stream_path(spark, path))


def stream_messages(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A text topic stored as Parquet, as a stream of ``MESSAGE_SCHEMA`` rows."""
    return stream_parquet(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def stream_wire_decoded(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A byte topic stored as Parquet, as a stream with payloads decoded to text."""
    return decoded(stream_parquet(spark, path, WIRE_SCHEMA, max_files_per_trigger))


def from_broker_records(records: DataFrame) -> DataFrame:
    """Kafka records (``key, value, partition, offset, timestamp``) as messages.

    The payload bytes are decoded as UTF-8 with replacement; the partition
    number and the offset within it form the message id, so a redelivered
    record keeps its id.
    """
    return records.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("key").cast("string").alias("ordering_key"),
        decode_utf8(F.col("value")).alias("value"),
    )


def stream_broker_topic(
    spark: SparkSession, servers: str, topic: str, options: dict[str, str] | None = None
) -> DataFrame:
    """A Kafka topic as a stream of messages (see ``from_broker_records``).

    Needs the Kafka connector on the class path.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return from_broker_records(reader.load())
