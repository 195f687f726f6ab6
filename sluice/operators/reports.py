"""Reports over labelled messages: counts, sketches and samples.

All of them are aggregations that Spark combines map-side before the
shuffle, so a verdict or an hour holding a large share of the messages adds
only one partial row per task.  Approximate reports use Spark's mergeable
HLL and KLL sketches, with their error set well inside what the report
promises.  Where a few groups would otherwise receive one partial result
from every task of a very large scan (sketches per hour or per verdict,
samples per reason), the merge runs in two levels: first within groups of
input partitions, then per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.text import code_points
from sluice.operators.validate import ACCEPTED, MALFORMED, Gate


def verdict(reason: Column) -> Column:
    """The reason, with ``accepted`` standing for NULL."""
    return F.coalesce(reason, F.lit(ACCEPTED))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    return F.window(ts, "1 hour").start


def reason_counts(labelled: DataFrame, policies: Sequence[tuple[str, str]]) -> DataFrame:
    """Messages per verdict under each policy.

    ``policies`` pairs a policy name with the column holding its reason.  One
    scan feeds every policy: the reasons are unpivoted with ``stack`` before
    a single aggregation.
    """
    pairs = ", ".join(f"'{name}', `{col}`" for name, col in policies)
    return (
        labelled.select(F.expr(f"stack({len(policies)}, {pairs}) as (policy, reason)"))
        .groupBy("policy", verdict(F.col("reason")).alias("reason"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def transition_matrix(labelled: DataFrame, first: str, second: str) -> DataFrame:
    """Messages per pair of verdicts from two reason columns."""
    return labelled.groupBy(
        verdict(F.col(first)).alias(f"{first}"), verdict(F.col(second)).alias(f"{second}")
    ).agg(F.count(F.lit(1)).alias("messages"))


def hourly_reason_counts(labelled: DataFrame, time_col: str = "publish_time") -> DataFrame:
    """Messages per publish hour and verdict; late rows count in their own hour."""
    return labelled.groupBy(
        hour_start(F.col(time_col)).alias("window_start"),
        verdict(F.col("reason")).alias("reason"),
    ).agg(F.count(F.lit(1)).alias("messages"))


QUANTILES = (0.5, 0.9, 0.99)

# KLL sketch size: the rank error is well under 1% of the group at this k.
KLL_K = 1000

# Partial sketches are merged in two levels: first within groups of this many
# input partitions, then per verdict, so no single task merges one sketch per
# input partition of a very large table.
MERGE_FAN_IN = 1024


def length_quantiles(labelled: DataFrame, value_col: str = "value", k: int = KLL_K) -> DataFrame:
    """Approximate quantiles of payload length (code points) per verdict.

    Lengths go into mergeable KLL sketches: one per verdict per group of
    input partitions, merged per verdict, then queried at the three ranks.
    """
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    reason = verdict(F.col("reason")).alias("reason")
    partial = (
        labelled.where(F.col(value_col).isNotNull())
        .groupBy(reason, F.pmod(F.spark_partition_id(), F.lit(MERGE_FAN_IN)).alias("part"))
        .agg(F.kll_sketch_agg_bigint(code_points(F.col(value_col)).cast("long"), k).alias("sketch"))
    )
    merged = partial.groupBy("reason").agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select(
        "reason", F.posexplode(F.kll_sketch_get_quantile_bigint("sketch", qs)).alias("i", "length")
    ).select(
        "reason",
        F.element_at(qs, F.col("i") + 1).cast("double").alias("q"),
        F.col("length").cast("int").alias("length"),
    )


# HLL sketch size (log2 of the bucket count): relative error about 0.8%.
HLL_LG_K = 14


def distinct_per_hour(
    rows: DataFrame, key_col: str = "id", time_col: str = "publish_time", lg_k: int = HLL_LG_K
) -> DataFrame:
    """Approximate distinct keys per UTC hour.

    HLL sketches are built per hour and group of input partitions, unioned
    per hour, then estimated, so no task merges one sketch per input
    partition of a very large table.
    """
    hour = hour_start(F.col(time_col)).alias("window_start")
    part = F.pmod(F.spark_partition_id(), F.lit(MERGE_FAN_IN)).alias("part")
    partial = rows.groupBy(hour, part).agg(
        F.hll_sketch_agg(F.col(key_col), lg_k).alias("sketch")
    )
    merged = partial.groupBy("window_start").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(
        "window_start", F.hll_sketch_estimate("sketch").cast("long").alias("accounts")
    )


def top_keys(rows: DataFrame, k: int, key_col: str = "id") -> DataFrame:
    """The ``k`` keys with the most rows, with their counts.

    The counts are exact: a partial count per task is shuffled by key, and the
    final ranking keeps only ``k`` rows per task before a single merge, so no
    task ever sorts the whole key space.  Ties are broken by the smaller key.
    """
    counts = rows.groupBy(key_col).agg(F.count(F.lit(1)).alias("messages"))
    return counts.orderBy(F.col("messages").desc(), F.col(key_col).asc()).limit(k)


def extra_key_counts(
    messages: DataFrame, gate: Gate, reason_col: str = "reason"
) -> DataFrame:
    """Top-level keys outside the schema, over messages that are well formed.

    ``messages`` must be labelled by ``gate``.  Returns, per key, how many
    messages carry it and how many of those the gate accepts.
    """
    names = [f.name for f in gate.schema.fields]
    keys = J.top_level_keys(gate.document())
    exploded = messages.where(
        F.coalesce(F.col(reason_col) != F.lit(MALFORMED), F.lit(True))
    ).select(
        F.explode(F.array_distinct(F.filter(keys, lambda k: ~k.isin(*names)))).alias("key"),
        F.col(reason_col).isNull().cast("long").alias("ok"),
    )
    return exploded.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("ok").alias("accepted")
    )


def examples_per_reason(
    rejected: DataFrame, n: int, id_col: str = "msg_id", reason_col: str = "reason"
) -> DataFrame:
    """The ``n`` smallest message ids per reason, copies of an id counted once.

    A dense rank with a filter ``<= n`` is planned with a group limit before
    its shuffle, so each task sends at most ``n`` ids per group.  Ranking
    first within groups of input partitions and then per reason keeps the
    last merge to ``n`` rows per group, however many tasks the scan had.
    Copies of one id share a rank and are identical, so they are removed
    from the small result.
    """
    part = F.pmod(F.spark_partition_id(), F.lit(MERGE_FAN_IN))
    within = Window.partitionBy(reason_col, "__part").orderBy(F.col(id_col).asc())
    first = (
        rejected.withColumn("__part", part)
        .withColumn("__rank", F.dense_rank().over(within))
        .where(F.col("__rank") <= n)
    )
    overall = Window.partitionBy(reason_col).orderBy(F.col(id_col).asc())
    ranked = first.withColumn("rank", F.dense_rank().over(overall)).where(F.col("rank") <= n)
    return ranked.dropDuplicates([reason_col, id_col]).select(
        F.col(reason_col).alias("reason"),
        F.col("rank").cast("int").alias("rank"),
        F.col(id_col).alias("msg_id"),
        "value",
    )


def publisher_retries(messages: DataFrame) -> DataFrame:
    """Payload texts sent under two or more message ids.

    Copies of one message id count once.  Few texts are repeated, so repeated
    hashes are found first, and only texts with one of those are shuffled.
    """
    messages = messages.where(F.col("value").isNotNull()).withColumn("hash", F.xxhash64("value"))
    again = messages.groupBy("hash").agg(F.min("msg_id").alias("a"), F.max("msg_id").alias("b")).where("a < b")
    return (
        messages.join(again.select("hash"), "hash", "left_semi")
        .groupBy("value")
        .agg(
            F.countDistinct("msg_id").alias("ids"),
            F.min("publish_time").alias("first_publish"),
            F.max("publish_time").alias("last_publish"),
        )
        .where(F.col("ids") >= 2)
    )


def dedupe_by_id(messages: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """One row per message id; copies of an id are identical, so any will do."""
    return messages.dropDuplicates([id_col])
