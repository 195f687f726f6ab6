"""Spark helpers shared by the operators: stored intermediates, graphs, grouped streams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.workspace import new_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder on the session's shared storage and read it back.

    What reads the result starts from the files: nothing before them is
    computed twice, and a lost executor loses none of it.
    """
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def in_groups(df: DataFrame, key: str) -> DataFrame:
    """Bring the rows of each ``key`` together and next to one another, for :func:`groups`."""
    return df.repartition(key).sortWithinPartitions(key)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of each value of ``key``, from batches sorted by it; one group is held at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(edges, edges[1:]):
            if held and keys[a] != last:
                yield pa.concat_batches(held)
                held = []
            last = keys[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.concat_batches(held)


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected edges ``(a, b)`` as ``(node, component)``.

    ``component`` is the smallest node of each; only nodes with an edge to
    another node are listed.  Alternates the large-star and small-star steps,
    each of which links nodes to the smallest neighbour known, until nothing
    changes.  A round is a few aggregations and joins over the edges left.
    """
    a, b = F.col("a"), F.col("b")
    down = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    down, before = stored(down, "edges"), None
    while True:
        mark = tuple(down.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())
        if mark == before or not mark[0]:
            return down.select(a.alias("node"), b.alias("component")).union(down.select(b, b).distinct())
        before = mark
        both = down.union(down.select(b, a))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(b == F.col("m"), a).otherwise(b).alias("a"), F.col("m").alias("b"))
        down = stored(small.where(a != b).distinct(), "edges")
