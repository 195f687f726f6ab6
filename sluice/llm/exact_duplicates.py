"""Exact duplicates by naming blocks of text, then pairs of names, with integers.

Each text is cut into blocks of ``BLOCK_BYTES`` bytes.  The distinct blocks
are sorted and numbered, so that equal blocks, and only they, have the same
number.  Neighbouring numbers are then paired and the distinct pairs numbered
in the same way, until one number is left for each text.  Texts with the same
number of blocks and the same last number are identical; no hash decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import stored

BLOCK_BYTES = 4096


def _named(parts: DataFrame, *key: str) -> DataFrame:
    """Give each distinct ``key`` of ``parts`` an integer ``name``.

    Keys are dealt by their hash, sorted and counted through, so a lost task
    that runs again gives the same numbers.
    """
    names = parts.select(*key).distinct().sortWithinPartitions(*key).withColumn("name", F.monotonically_increasing_id())
    return parts.join(names, list(key)).drop(*key)


def text_identities(docs: DataFrame, row: Column, text: Column) -> DataFrame:
    """``(row, blocks, name)`` for each row: texts are equal where both ``blocks`` and ``name`` are.

    ``row`` must tell the rows of ``docs`` apart, or be the same only for rows
    with the same text.  NULL text counts as empty.
    """
    data = F.coalesce(text.cast("string"), F.lit("")).cast("binary")
    count = F.greatest(F.ceil(F.octet_length(data) / BLOCK_BYTES), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.substring(F.col("data"), i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    blocks = docs.select(row.alias("row"), data.alias("data"), count.alias("blocks")).select("row", "blocks", F.posexplode(cut).alias("at", "block"))
    level = stored(_named(blocks, "block"), "names")
    longest = level.agg(F.max("blocks")).first()[0] or 1
    done, width = level.where("blocks = 1").select("row", "blocks", "name"), 1
    while width < longest:
        # what is left of a text has a number for each `width` blocks; an odd last one is paired with -1
        pairs = level.where(F.col("blocks") > width).groupBy("row", "blocks", F.floor(F.col("at") / 2).alias("at"))
        pairs = pairs.agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        level, width = stored(_named(pairs, "left", "right"), "names"), width * 2
        done = done.union(level.where((F.col("blocks") > width // 2) & (F.col("blocks") <= width)).select("row", "blocks", "name"))
    return done


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find the documents of ``docs`` (``doc_id``, ``text``) whose texts are identical.

    Returns a row for each document: ``doc_id``, ``keep_id`` (the largest id
    with that text), ``group_size`` (documents with that text), ``kept`` and
    ``text_sha256`` (of the text in UTF-8).  NULL text counts as empty.  Rows
    that repeat both id and text are one document, also where the id is NULL.
    A document without an id stays only where no other has its text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    told = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256).alias("text_sha256")).alias("row"), text.alias("text"))
    names = text_identities(told, F.col("row"), F.col("text")).distinct()
    groups = names.groupBy("blocks", "name").agg(F.max("row.doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    kept = F.col("row.doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return names.join(groups, ["blocks", "name"]).select("row.doc_id", "keep_id", "group_size", kept, "row.text_sha256")
