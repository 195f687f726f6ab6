"""Turn a table of documents into packed training sequences.

Each stage takes the documents that the one before it left, and all but the
last return documents again.  ``STAGES`` lists them in order; ``run`` applies
them, with what lies between two stages written to the session's shared
storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.exact_duplicates import exact_duplicates
from sluice.llm.mixing import mixed
from sluice.llm.near_duplicates import near_duplicates
from sluice.llm.packing import packed_sequences
from sluice.llm.quality import text_quality
from sluice.llm.tables import stored


def without_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality model rejects; those without an id stay."""
    rejected = text_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")).where("not kept")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, and one row of each document."""

    name = "_".join(["key", *docs.columns])  # longer than any column's name

    def key(digest: Column) -> Column:
        return F.concat_ws(":", F.col("doc_id").cast("long").cast("string"), digest).alias(name)

    dropped = exact_duplicates(docs).where("not kept").select(key(F.col("text_sha256")))
    keyed = docs.withColumn(name, key(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)))
    return keyed.join(dropped, name, "left_anti").dropDuplicates([name]).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones; those without an id stay."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that sources come near their target weights."""
    return mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    return packed_sequences(docs)


STAGES = [
    ("quality", without_poor_text),
    ("exact duplicates", without_exact_duplicates),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
