"""Mixing sources to target weights, by repeating and leaving out documents.

The words of each source are counted and its target found, which gives the
rate at which its documents are taken.  A document is taken floor(rate) times,
and once more with the rate's fraction as probability, decided by a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.llm.tables import stored

WEIGHTS = (5.0, 2.0, 1.0)
#: A table of sources is broadcast up to this many rows, and joined by shuffle beyond.
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Words between spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """``(source, source_size, target, rate)`` from rows of ``(source, size)``.

    Sources in code point order, NULL last, take ``weights`` in turn and share
    all words by them.  No target exceeds ``most`` times its source's size;
    what is over goes to the others by weight.  That equals one level for all,
    ``target = min(weight * level, most * size)``: with sources sorted by the
    level at which they are full, each row can tell the level that would hold
    if all before it were full, and the highest of these is the true one.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1)
    full = most * F.col("source_size")
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - before) / rest
    target = F.least(F.col("weight") * F.max("level").over(every), full)
    found = by_source.withColumn("weight", weight).withColumn("level", level).withColumn("target", target)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return found.select("source", "source_size", "target", rate.alias("rate"))


def _with_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    targets = stored(targets, "targets").withColumnRenamed("source", "of")
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    return rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _draw(seed: int) -> Column:
    """A number from 0 to below 1 that depends on the document and the seed alone."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)


def _copies() -> Column:
    whole = F.floor("rate")
    return (whole + (F.col("draw") < F.col("rate") - whole).cast("long")).alias("copies")


def mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0, seed: int = 1) -> DataFrame:
    """How often a mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size`` (its words), ``source_size`` and ``target``
    (its source's), ``taken`` (words the mix takes, repeats counted) and
    ``copies``.  NULL text has no words; a NULL source is a source of its own,
    and one without any word is not taken.  Equal rows get equal answers.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw(seed).alias("draw")), "sizes")
    found = _with_targets(sizes, source_targets(sizes, weights, most)).withColumn("copies", _copies())
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0, seed: int = 1) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mixture` says."""
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    rows = docs.select(F.struct("*").alias("row"), "source", _draw(seed).alias("draw"))
    copies = _with_targets(rows, source_targets(sizes, weights, most)).select("row", _copies())
    return copies.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
