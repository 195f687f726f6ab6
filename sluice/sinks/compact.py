"""Rewriting a destination's many small files as a few even ones in id order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps within one id at which its rows can be cut, so that a popular id spreads over several files.
_STEPS = 1 << 20


def compact(rows: DataFrame, folder: str, files: int) -> DataFrame:
    """Write ``rows`` (with an ``id`` of 32 bits) to ``folder`` as at most ``files`` even files, and read them back.

    Adds the column ``file``, the file's number from 0 in id order; rows
    without an id come first.  The files' limits are quantiles of the id, and
    of a random number where one id fills more than a file.  ``folder`` must
    be new: what ``rows`` were read from is left alone, and may be given up
    once this returns, as all new files are there by then.
    """
    place = F.coalesce(F.col("id").cast("long"), F.lit(-(1 << 31) - 1)) * _STEPS + F.floor(F.rand(17) * _STEPS)
    placed = rows.withColumn("__sluice_place", place)
    shares = [k / files for k in range(1, files)]
    limits = placed.agg(F.percentile_approx("__sluice_place", shares, 10_000)).first()[0] if shares else None
    passed = [(F.col("__sluice_place") > limit).cast("int") for limit in limits or []]
    placed = placed.withColumn("file", sum(passed, F.lit(0))).drop("__sluice_place")
    placed.repartition("file").sortWithinPartitions("file", "id").write.partitionBy("file").parquet(folder)
    return rows.sparkSession.read.schema(placed.schema).parquet(folder)
