"""Dropping broker redeliveries from a message stream.

A redelivery repeats a message id with identical content.  The stream keeps
the first copy of each id whenever the others arrive, which means the set of
seen ids is kept in the streaming state, on disk, for good.  Pass
``watermark`` when copies are known to arrive within a bounded delay of their
publish time: state is then dropped once the watermark passes, and rows older
than it are discarded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def first_copies(
    stream: DataFrame,
    id_col: str = "msg_id",
    time_col: str = "publish_time",
    watermark: str | None = None,
) -> DataFrame:
    """The first copy of each message id."""
    if watermark is None:
        return stream.dropDuplicates([id_col])
    return stream.withWatermark(time_col, watermark).dropDuplicatesWithinWatermark([id_col])
