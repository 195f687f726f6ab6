"""What came before: questions that depend on the order of messages in time.

Ordering all messages of a popular account, or of a whole topic, would be the
work of one task.  So time is cut into pieces of a minute.  Rows are ordered
within their piece only; what earlier pieces end with comes from a small table
of one row per account (or topic) and piece.  Both lie in the same partitions,
so the rows themselves are shuffled once.  The small table still grows with the
topic, so it is merged in, never broadcast: Spark takes rows read from JSON for
far smaller than they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE = "minute"
_HOUR = 3_600_000_000
_EARLIER = (Window.unboundedPreceding, -1)


def running_max(rows: DataFrame, keys: Sequence[str], time: str, value: str, strictly: bool = False) -> DataFrame:
    """Add ``before``: the greatest ``value`` of the key's rows up to each row's ``time``.

    Rows of the same time count for one another, unless only ``strictly``
    earlier ones do.  ``before`` is NULL where there is none.
    """
    rows = rows.withColumn("piece", F.date_trunc(PIECE, time))
    ends = rows.groupBy(*keys, "piece").agg(F.max(value).alias("end"))
    pieces = Window.partitionBy(*keys).orderBy("piece").rowsBetween(*_EARLIER)
    ends = ends.select(*keys, "piece", F.max("end").over(pieces).alias("carried"))
    own = Window.partitionBy(*keys, "piece").orderBy(F.unix_micros(time))
    own = own.rangeBetween(Window.unboundedPreceding, -1 if strictly else 0)
    found = rows.withColumn("within", F.max(value).over(own)).join(ends.hint("merge"), [*keys, "piece"])
    return found.withColumn("before", F.greatest("carried", "within")).drop("piece", "carried", "within")


def lag_behind_newest(records: DataFrame) -> DataFrame:
    """Records per topic and whole hours that they lie behind the newest publish time seen before them.

    ``records`` has ``topic``, ``arrival_time`` and ``publish_time``.  Only
    records that arrived earlier count as seen; a record that is the newest
    itself, or the first, is 0 hours late.
    """
    seen = running_max(records.select("topic", "arrival_time", "publish_time"), ["topic"], "arrival_time", "publish_time", strictly=True)
    late = F.unix_micros("before") - F.unix_micros("publish_time")
    hours = F.floor(F.greatest(F.coalesce(late, F.lit(0)), F.lit(0)) / _HOUR).cast("int")
    return seen.groupBy("topic", hours.alias("lag_hours")).agg(F.count("*").alias("records"))


def _differs(a: Column, b: Column) -> Column:
    return ~(a["name"].eqNullSafe(b["name"]) & a["surname"].eqNullSafe(b["surname"]))


def conflicts(said: DataFrame, known: DataFrame) -> DataFrame:
    """Messages that contradict the account's state as it was known at their publish time.

    Both frames have ``msg_id, publish_time, id, name, surname``.  The state is
    the newest row of ``known`` for the same id that is not later than the
    message; of equally new ones that with the greatest ``msg_id``.
    """
    row = F.struct("publish_time", "msg_id", "name", "surname")
    none = F.lit(None).cast("struct<publish_time: timestamp, msg_id: long, name: string, surname: string>")
    both = known.select("id", "publish_time", row.alias("state"), none.alias("message"))
    both = both.union(said.select("id", "publish_time", none, row))
    found = running_max(both, ["id"], "publish_time", "state")
    found = found.where(F.col("message").isNotNull() & F.col("before").isNotNull())
    return found.where(_differs(F.col("message"), F.col("before"))).select(
        "message.msg_id",
        "id",
        "message.name",
        "message.surname",
        F.col("before.name").alias("known_name"),
        F.col("before.surname").alias("known_surname"),
        F.col("before.publish_time").alias("known_time"),
    )


def versions(rows: DataFrame) -> DataFrame:
    """Each name and surname that an account had, and from when to when.

    ``rows`` has ``msg_id, publish_time, id, name, surname``.  Messages go by
    ``publish_time``, then ``msg_id``; copies of one count once.  A version
    starts at an account's first message and wherever the name or surname
    differs from the message just before.

    A message's version is the number of starts up to it.  Starts also tell the
    version before them when it ended, so that one aggregation by version
    yields its row.
    """
    rows = rows.select("id", "publish_time", "msg_id", F.struct("name", "surname").alias("state"))
    rows = rows.withColumn("piece", F.date_trunc(PIECE, "publish_time"))
    order = Window.partitionBy("id", "piece").orderBy("publish_time", "msg_id")
    last = F.lag(F.struct("msg_id", "state")).over(order)
    rows = rows.withColumn("last", last)
    first, change = F.col("last").isNull(), _differs(F.col("state"), F.col("last.state"))
    rows = rows.withColumn("change", F.when(first, 0).otherwise(change.cast("int")))

    when = F.struct("publish_time", "msg_id")
    ends = rows.groupBy("id", "piece").agg(
        F.min_by("state", when).alias("opening"), F.max_by("state", when).alias("closing"), F.sum("change").alias("changes")
    )
    pieces = Window.partitionBy("id").orderBy("piece")
    ends = ends.withColumn("before", F.lag("closing").over(pieces))
    starts = F.when(F.col("before").isNull() | _differs(F.col("opening"), F.col("before")), 1).otherwise(0)
    ends = ends.withColumn("starts", starts)
    earlier = F.coalesce(F.sum(F.col("changes") + F.col("starts")).over(pieces.rowsBetween(*_EARLIER)), F.lit(0))
    ends = ends.select("id", "piece", "starts", earlier.alias("earlier"))

    running = F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("running", running).join(ends.hint("merge"), ["id", "piece"])
    start = F.when(first, F.col("starts") == 1).otherwise(F.col("change") == 1)
    version = (F.col("earlier") + F.col("starts") + F.col("running")).cast("int")
    copy = F.coalesce(F.col("last.msg_id") == F.col("msg_id"), F.lit(False))
    own = F.struct(version.alias("version"), F.col("state"), F.col("publish_time").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), F.when(copy, 0).otherwise(1).alias("messages"))
    before = F.struct((version - 1).alias("version"), F.lit(None).cast("struct<name: string, surname: string>").alias("state"), F.lit(None).cast("timestamp").alias("valid_from"), F.col("publish_time").alias("valid_to"), F.lit(0).alias("messages"))
    told = rows.select("id", F.inline(F.when(start & (version > 1), F.array(own, before)).otherwise(F.array(own))))
    return told.groupBy("id", "version").agg(
        F.max("state").alias("state"), F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.sum("messages").alias("messages")
    ).select("id", "version", "state.name", "state.surname", "valid_from", "valid_to", "messages")
