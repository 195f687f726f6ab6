"""Append-only Parquet tables and dead-letter folders.

A table is a folder of Parquet files, or a table of Spark's catalog where a
name is given instead of a path.  Every write to a folder has a sub-folder of its
own, named like a partition (``load=...``), so that any Parquet reader sees
all rows, with a column ``load`` that tells where each came from; that of a
micro-batch holds the streaming query's id and the batch id.  ``read_back``
leaves this column out (``recursiveFileLookup``).  Readers skip the
hidden ``_SUCCESS`` markers and ``_temporary`` folders of uncommitted writes.

A micro-batch that is replayed after a failure finds its sub-folder already
committed (a ``_SUCCESS`` marker) and writes nothing, or finds an attempt
that never committed and replaces it; so each batch lands exactly once even
when the job dies between its writes.  The sub-folder names hold the query
id, so a second query over the same table (a new checkpoint) appends instead
of replacing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sluice.schema import same_columns

# Folders of single writes, in the form of a partition.
LOAD = "load="

DEAD_LETTER_SCHEMA = T.StructType([T.StructField("value", T.StringType())])
DEAD_LETTER_WITH_REASON = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())]
)


class SchemaMismatchError(ValueError):
    """The rows to append do not have the columns of the existing table."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    fs, hpath = _fs(spark, path)
    return [x.getPath().getName() for x in fs.listStatus(hpath) if x.isDirectory()]


def move(spark: SparkSession, path: str, to: str) -> None:
    """Give the folder ``path`` a new place on the same storage."""
    fs, hpath = _fs(spark, path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(to)
    fs.mkdirs(target.getParent())
    if not fs.rename(hpath, target):
        raise OSError(f"cannot move {path} to {to}")


def is_name(table: str) -> bool:
    """Whether ``table`` names a catalog table (``accounts``, ``db.accounts``) rather than a folder."""
    return "/" not in table


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row stored in the table ``path``, read with ``schema``; no rows if it is absent."""
    if is_name(path):
        found = spark.catalog.tableExists(path)
        return spark.table(path).select(schema.fieldNames()) if found else spark.createDataFrame([], schema)
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def existing_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema of the table ``path``, or None when it does not exist or a folder holds no data yet."""
    if is_name(path):
        if not spark.catalog.tableExists(path):
            return None
        return T.StructType([f for f in spark.table(path).schema if f.name != LOAD.rstrip("=")])
    if not exists(spark, path):
        return None
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def check_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Refuse to append ``schema`` rows to an existing table of other columns.

    Names and types are compared; nullability is not, because Parquet reads
    every column back as nullable.
    """
    current = existing_schema(spark, path)
    if current is None:
        return
    diffs = same_columns(current, schema)
    if diffs:
        raise SchemaMismatchError(
            f"cannot append to {path}: " + "; ".join(diffs)
        )


def append(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table ``path``, creating it from ``df``'s schema if absent."""
    check_schema(df.sparkSession, path, df.schema)
    write_load(df, path, uuid.uuid4().hex)


def write_load(df: DataFrame, table: str, load: str) -> None:
    """Add ``df`` to ``table`` as the load ``load``, once: a repeated call adds nothing more.

    In a folder the load has a sub-folder of its own.  A catalog table is
    partitioned by ``load``, and only that partition is written.
    """
    if not is_name(table):
        write_once(df, f"{table.rstrip('/')}/{LOAD}{load}")
        return
    spark, name = df.sparkSession, LOAD.rstrip("=")
    if not spark.catalog.tableExists(table):
        empty = df.where("false").withColumn(name, F.lit(load))
        empty.write.format("parquet").partitionBy(name).saveAsTable(table)
    columns = ", ".join("`" + f.name.replace("`", "``") + "`" for f in existing_schema(spark, table))
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({name} = '{load}') SELECT {columns} FROM {{rows}}", rows=df)


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` to the folder ``path`` unless a committed write is already there.

    Returns False when the folder was already committed.  Used for the
    sub-folder of one micro-batch, whose name only that batch of that query
    ever uses, so a replay after a failure neither loses nor repeats rows.
    """
    spark = df.sparkSession
    if exists(spark, path.rstrip("/") + "/_SUCCESS"):
        return False
    df.write.mode("overwrite").parquet(path)
    return True
