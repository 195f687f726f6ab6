"""Hard negatives: rows of another label that score nearly as high as a positive.

The score of two vectors is their inner product.  Each vector is stored with
the mean and the deviation of each of its segments.  The product of the means,
plus or minus the product of the deviations, bounds what a pair of segments
adds to the score.  So pairs are judged by one segment as long as the vector
first, then by ever shorter ones, and only those that may still matter are
scored.  Anchors are taken in blocks of bounded size, each compared with all
rows where those lie; what leaves a task is its best rows for each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import stored

#: Numbers in a vector's shortest segments; segments are merged by fours.
SEGMENT, MERGED = 4, 4
#: Anchors compared at once and the bytes of their vectors, at most; and rows that they are compared with in one step.
ANCHORS, ANCHOR_BYTES, STEP = 4096, 16 << 20, 1024


def _padded(column: pa.Array, dim: int) -> np.ndarray:
    """The vectors of a list column, filled up with zeros."""
    out = np.zeros((len(column), dim))
    out[np.arange(dim) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return out


def _summarised(dim: int):
    """Add the mean and the deviation (root of the summed squares) of each shortest segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = _padded(batch.column("embedding"), dim).reshape(batch.num_rows, -1, SEGMENT)
                mean = parts.mean(axis=2)
                around = np.sqrt(((parts - mean[:, :, None]) ** 2).sum(axis=2))
                lists = [pa.array(list(x), pa.list_(pa.float64())) for x in (mean, around)]
                yield pa.record_batch([*batch.columns, *lists], names=[*batch.schema.names, "means", "deviations"])

    return run


@dataclass
class Vectors:
    """Vectors with their labels and summaries; ``levels`` go from one segment to the shortest ones."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    levels: list[tuple[int, np.ndarray, np.ndarray]]

    @classmethod
    def read(cls, batch: pa.RecordBatch, dim: int) -> Vectors:
        size, mean, around = SEGMENT, *(_padded(batch.column(x), dim // SEGMENT) for x in ("means", "deviations"))
        levels = [(size, mean, around)]
        while mean.shape[1] > 1:
            mean, around = (x.reshape(len(x), -1, MERGED) for x in (mean, around))
            whole = mean.mean(axis=2)
            around = np.sqrt((around**2 + size * (mean - whole[:, :, None]) ** 2).sum(axis=2))
            mean, size = whole, size * MERGED
            levels.append((size, mean, around))
        return cls(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(zero_copy_only=False), _padded(batch.column("embedding"), dim), levels[::-1])


def _best_of(asked: Vectors, low: np.ndarray, high: np.ndarray, same_label: bool, count: int, dim: int):
    """For each anchor and each of its ranges ``low[a, j]`` to ``high[a, j]``: this task's ``count`` best rows within.

    Rows of the anchor's label are looked at, or those of other labels, never the anchor itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor, top = low.copy(), high.max(axis=1)
        labels, label = np.unique(asked.labels, return_inverse=True)
        anchor, slot, row, score = (np.zeros(0, dtype=x) for x in (np.int64, np.int64, np.int64, np.float64))
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                rows = Vectors.read(batch.slice(at, STEP), dim)
                known = np.minimum(np.searchsorted(labels, rows.labels), len(labels) - 1)
                known[labels[known] != rows.labels] = -1
                open_ = ((label[:, None] == known) == same_label) & (asked.ids[:, None] != rows.ids)
                least = floor.min(axis=1)
                for (size, mean, around), (_, own_mean, own_around) in zip(rows.levels, asked.levels):
                    centre, width = size * own_mean @ mean.T, own_around @ around.T
                    width += 1e-9 * (np.abs(centre) + width + 1)  # rounding must not shut a pair out
                    open_ &= (centre + width >= least[:, None]) & (centre - width <= top[:, None])
                a, r = np.nonzero(open_)
                some = np.unique(r)
                exact = asked.values @ rows.values[some].T
                exact = exact[a, np.searchsorted(some, r)]
                for j in range(low.shape[1]):
                    good = (exact >= floor[a, j]) & (exact <= high[a, j])
                    anchor, slot, row, score = (np.concatenate(x) for x in ((anchor, a[good]), (slot, np.full(int(good.sum()), j)), (row, rows.ids[r[good]]), (score, exact[good])))
                order = np.lexsort((row, -score, slot, anchor))
                group = (anchor * low.shape[1] + slot)[order]
                rank = np.arange(len(order)) - np.searchsorted(group, group)
                order, rank, group = order[rank < count], rank[rank < count], group[rank < count]
                anchor, slot, row, score = (x[order] for x in (anchor, slot, row, score))
                # from now on only rows as good as the last of a full range count
                full = rank == count - 1
                floor.ravel()[group[full]] = score[full]
        yield pa.record_batch([pa.array(asked.ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(row), pa.array(score)], names=["anchor_id", "slot", "vec_id", "score"])

    return run


def _best(rows: DataFrame, count: int, *search) -> DataFrame:
    """The ``count`` best rows for each anchor and range, with their ``rank`` from 1."""
    found = rows.mapInArrow(_best_of(*search), "anchor_id long, slot int, vec_id long, score double")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Find hard negatives for the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) that ``anchors`` selects.

    An anchor's positives are the ``positives`` other rows of its label with
    the highest scores.  The hard negatives of an anchor and a positive are the
    ``negatives`` best rows of other labels that score no higher than the
    positive and at least ``percent`` percent as high.  Equal scores go by the
    smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id or a label, and those whose vector is NULL or holds a
    NULL or non-finite component, take no part.  Short vectors are filled up
    with zeros.  Of rows that share an id the least vector counts, so repeated
    rows count once.  A positive that scores below zero has no hard negative.
    No rows, or no anchors, give no result.  Anchors cost one reading of the
    table for each ``ANCHORS`` of them.
    """
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~unfit)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("embedding", "label", "anchor")).alias("row")).select("vec_id", "row.*")
    rows = stored(rows, "vectors")
    count, longest = rows.agg(F.count_if("anchor"), F.max(F.size("embedding"))).first()
    dim = SEGMENT
    while dim < (longest or 0):
        dim *= MERGED
    rows = stored(rows.mapInArrow(_summarised(dim), "vec_id long, embedding array<double>, label string, anchor boolean, means array<double>, deviations array<double>"), "summaries")
    blocks = math.ceil(count * max(1 / ANCHORS, dim * 8 / ANCHOR_BYTES))
    found = []
    for block in range(blocks):
        asked = rows.where("anchor").where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not asked.num_rows:
            continue
        asked = Vectors.read(asked.combine_chunks().to_batches()[0], dim)
        any_score = np.full((len(asked.ids), 1), np.inf)
        near = stored(_best(rows, positives, asked, -any_score, any_score, True, positives, dim), "positives")
        known = near.select("anchor_id", "rank", "score").toArrow()
        high, low = np.full((2, len(asked.ids), positives), -np.inf)
        order = np.argsort(asked.ids)
        at = order[np.searchsorted(asked.ids, known["anchor_id"].to_numpy(), sorter=order)], known["rank"].to_numpy() - 1
        high[at] = known["score"].to_numpy()
        low = np.where(high >= 0, percent * high / 100, np.inf)
        hard = _best(rows, negatives, asked, low, high, False, negatives, dim)
        near = near.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        hard = hard.select("anchor_id", "slot", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        found.append(stored(near.join(hard, ["anchor_id", "slot"]), "negatives"))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if not found:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result.select(columns)
