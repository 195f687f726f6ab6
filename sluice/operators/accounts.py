"""Account-level views over accepted messages and the destination table.

Inputs are typed rows (``id, name, surname`` plus, where needed,
``msg_id, publish_time``) and the destination table (``id, name, surname``).
Messages are aggregated per id before they are joined, so a very popular
account is collapsed map-side into one row per task.  The destination may hold
many rows of one id; joins to it rely on Spark to split such a partition.
Tables of one row per account are merged in, not broadcast: Spark takes rows
read from JSON for far smaller than they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.validate import COERCING, Gate


def latest_state(rows: DataFrame) -> DataFrame:
    """Newest accepted name and surname per id.

    The newest message has the greatest ``publish_time``, ties broken by the
    greatest ``msg_id``; rows equal in both are copies of one message.
    ``max`` over a struct compares its fields in order and is combined
    map-side, so a hot id costs one row per task in the shuffle.
    """
    newest = F.max(F.struct("publish_time", "msg_id", "name", "surname")).alias("s")
    return rows.groupBy("id").agg(newest).select(
        "id", "s.name", "s.surname", "s.publish_time", "s.msg_id"
    )


def newest_ties(rows: DataFrame) -> DataFrame:
    """Ids whose newest publish time carries more than one (name, surname) pair.

    For such ids the newest state is decided by the message id alone, which
    a publisher may not intend.  Two aggregations, each combined map-side:
    pairs per (id, publish time), then the newest time per id.
    """
    per_time = rows.groupBy("id", "publish_time").agg(
        F.countDistinct("name", "surname").alias("variants")
    )
    newest = per_time.groupBy("id").agg(F.max(F.struct("publish_time", "variants")).alias("s"))
    return newest.where(F.col("s.variants") > 1).select("id", "s.publish_time", "s.variants")


def first_seen(rows: DataFrame) -> DataFrame:
    """Per id: the least publish time and the number of accepted rows."""
    return rows.groupBy("id").agg(
        F.min("publish_time").alias("first_seen"), F.count(F.lit(1)).alias("messages")
    )


def new_accounts(rows: DataFrame, destination: DataFrame) -> DataFrame:
    """Ids of accepted rows that the destination does not hold yet."""
    known = destination.select("id").where(F.col("id").isNotNull()).distinct()
    return first_seen(rows).join(known, "id", "left_anti").select(
        "id", "first_seen", "messages"
    )


def account_changes(latest: DataFrame, destination: DataFrame) -> DataFrame:
    """Ids held by the destination whose newest state it does not record.

    Names compare exactly, so any change in case, blanks or Unicode form
    counts as a change.  The destination is read once, and joined to one row
    per account.
    """
    stored = destination.select("id", F.struct("name", "surname").alias("stored"))
    known = latest.select("id", "name", "surname").hint("merge").join(stored, "id")
    recorded = F.bool_or(F.struct("name", "surname").eqNullSafe(F.col("stored"))).alias("recorded")
    return known.groupBy("id", "name", "surname").agg(recorded).where("not recorded").drop("recorded")


def accepted_per_account(rows: DataFrame) -> DataFrame:
    """Accepted rows and distinct surnames per id."""
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("surname").alias("surnames")
    )


def history(rows: DataFrame, account_id: int) -> DataFrame:
    """Every accepted row of one account, copies kept."""
    return rows.where(F.col("id") == F.lit(account_id)).select(
        "msg_id", "publish_time", "name", "surname"
    )


def duplicates(destination: DataFrame) -> DataFrame:
    """Destination rows stored more than once, with their number of copies."""
    return (
        destination.groupBy("id", "name", "surname")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def stale(labelled: DataFrame, gate: Gate) -> DataFrame:
    """Accounts with rejected messages newer than their last accepted one.

    ``labelled`` holds messages with the verdict of ``gate``.  A rejected
    message concerns the account that its ordering key ``acct-<id>`` names, or
    else the one whose id a lenient reader takes from it.  Order is by publish
    time, then message id; an account without an accepted message is stale
    from its first rejected one.  Copies of a message count once.
    """
    key = F.regexp_extract("ordering_key", r"\Aacct-([0-9]+)\z", 1).try_cast("int")
    read = F.when(gate.is_object(), gate.values(COERCING)[0])
    accepted = F.col("reason").isNull()
    about = F.when(accepted, gate.values()[0]).otherwise(F.coalesce(key, read)).alias("id")
    time = F.struct("publish_time", "msg_id").alias("time")
    known = labelled.select(about, time, accepted.alias("accepted")).where("id is not null").distinct()
    last = known.groupBy("id").agg(F.max(F.when(F.col("accepted"), F.col("time"))).alias("last"))
    newer = ~F.col("accepted") & (F.col("last").isNull() | (F.col("time") > F.col("last")))
    found = known.join(last.hint("merge"), "id").where(newer).groupBy("id", F.col("last.publish_time").alias("last_accepted"))
    return found.agg(F.countDistinct("time.msg_id").alias("rejected"), F.min("time.publish_time").alias("first_rejected"))


def reconcile(rows: DataFrame, destination: DataFrame) -> DataFrame:
    """Distinct ``(id, name, surname)`` that were accepted and are stored unequally often.

    Both inputs are counted in one aggregation, so neither is joined.
    """
    sent = rows.select("id", "name", "surname", F.lit(1).alias("sent"), F.lit(0).alias("stored"))
    stored = destination.select("id", "name", "surname", F.lit(0), F.lit(1))
    counts = sent.union(stored).groupBy("id", "name", "surname")
    return counts.agg(F.sum("sent").alias("sent"), F.sum("stored").alias("stored")).where("sent <> stored")
