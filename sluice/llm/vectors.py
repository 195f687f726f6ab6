"""Near-duplicate vectors by search in a flat graph.

1. Equal vectors form a class, and one stands for all.
2. Each vector joins the shards of its nearest leaders, vectors of a bounded
   sample that are unlike one another; so shards overlap.
3. In each shard every vector is linked to near ones in all directions (robust
   pruning), and the lists of all shards are united.
4. Each vector looks for its range: greedily from the shard's medoid, then
   outward for as long as similar vectors turn up.
5. One vector in a hundred is compared with all others.  If the search found
   too few of the links of each, it is repeated with more overlap.  Where none
   of them has a link, this is measured on near copies added for the purpose.

Only true similarities count, so no wrong link can arise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import connected, groups, in_groups, stored

SHARD, SHARD_BLOCK, MOST_LEADERS = 400, 1500, 4096
#: Audited are ids divisible by ``EVERY``, so many at a time; near copies are made of ``COPIED`` vectors at least.
EVERY, ASKED, COPIED = 100, 4000, 1000
#: Neighbours kept for each vector, and how much nearer (in squared distance) to one of them another may be.
DEGREE, SPREAD = 16, 1.44
#: Range search goes on through vectors this far below the threshold.
SLACK = 0.02
QUERIES = 64


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    """Unit vectors in double precision; shorter ones are filled with zeros."""
    out = np.zeros((len(column), dim))
    size = column.value_lengths().to_numpy()
    out[np.arange(dim) < size[:, None]] = column.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _leaders(classes: DataFrame, count: int, dim: int, seed: int) -> np.ndarray:
    """At most ``MOST_LEADERS`` vectors of a sample; near ones are left out, so that no dense group has several."""
    sample = classes.orderBy(F.xxhash64(F.lit(seed), "embedding")).limit(min(count, MOST_LEADERS)).select("embedding").toArrow()
    found = _matrix(sample.column(0).combine_chunks(), dim)
    near = np.triu(found @ found.T > 0.7, 1)
    keep = np.ones(len(found), dtype=bool)
    for i in range(len(found)):
        if keep[i]:
            keep[near[i]] = False
    return found[keep]


def _members(leaders: np.ndarray, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _matrix(batch.column("embedding"), leaders.shape[1]) @ leaders.T
                shards = np.sort(np.argsort(-near, axis=1, kind="stable")[:, :overlap], axis=1)
                yield pa.record_batch([*batch.columns, pa.array(list(shards.astype(np.int32)), pa.list_(pa.int32()))], names=[*batch.schema.names, "shards"])

    return run


def _near_lists(vectors: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours of each vector, none much nearer to a chosen one than to it; -1 fills up."""
    apart = (2 - 2 * vectors @ vectors.T).astype(np.float32)
    np.fill_diagonal(apart, np.inf)
    left, rows, out = apart.copy(), np.arange(len(apart)), []
    for _ in range(min(DEGREE, len(apart) - 1)):
        nearest = left.argmin(axis=1)
        some = np.isfinite(left[rows, nearest])
        if not some.any():
            break
        out.append(np.where(some, nearest, -1))
        left[rows, nearest] = np.inf
        left[SPREAD * apart[nearest] <= apart] = np.inf
    return np.stack(out, axis=1) if out else np.zeros((len(apart), 0), dtype=np.int64)


def _graph(dim: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "part"):
            node = group.column("node").to_numpy()
            near = _near_lists(_matrix(group.column("embedding"), dim))
            lists = pa.array([node[x[x >= 0]] for x in near], pa.list_(pa.int64()))
            yield pa.record_batch([group.column("node"), lists], names=["node", "near"])

    return run


def _spread(values: np.ndarray, start: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``values[start[p]:start[p + 1]]`` of all places, and which place each value is of."""
    size = start[place + 1] - start[place]
    of = np.repeat(np.arange(len(place)), size)
    return values[np.arange(len(of)) - np.repeat(np.cumsum(size) - size - start[place], size)], of


def _in_range(vectors: np.ndarray, near: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places with at least ``threshold`` similarity, a few queries at a time.

    ``near`` has the neighbours of each place, filled up with the place itself.
    The descent follows them; the search for a range also goes back along them.
    """
    n = len(vectors)
    to = np.stack([np.repeat(np.arange(n), near.shape[1]), near.ravel()])
    to = np.unique(np.concatenate([to[0] * n + to[1], to[1] * n + to[0]]))
    start, to = np.searchsorted(to, np.arange(n + 1) * n), to % n
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    for low in range(0, n, QUERIES):
        asked = np.arange(low, min(low + QUERIES, n))
        row = np.arange(len(asked))
        at = np.full(len(asked), medoid)
        best = vectors[asked] @ vectors[medoid]
        while near.shape[1]:  # greedy descent
            alike = np.einsum("qd,qrd->qr", vectors[asked], vectors[near[at]])
            step = alike.argmax(axis=1)
            better = alike[row, step] > best
            if not better.any():
                break
            at, best = np.where(better, near[at, step], at), np.maximum(best, alike[row, step])
        seen = np.zeros((len(asked), n), dtype=bool)
        seen[row, at] = seen[row, asked] = True
        query, place = np.nonzero(seen)  # where the descent ended, and the query's own place
        alike = np.einsum("pd,pd->p", vectors[asked[query]], vectors[place])
        while len(query):
            good = (alike >= threshold) & (place != asked[query])
            yield asked[query[good]], place[good]
            reach = np.zeros_like(seen)
            found, of = _spread(to, start, place)
            reach[query[of], found] = True
            query, place = np.nonzero(reach & ~seen)
            seen |= reach
            alike = np.einsum("pd,pd->p", vectors[asked[query]], vectors[place])
            inside = alike >= threshold - SLACK
            query, place, alike = query[inside], place[inside], alike[inside]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that each place reaches over the pairs."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def _search(dim: int, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "part"):
            group = group.take(pa.array(np.argsort(group.column("node").to_numpy())))
            node, copies, shard, block, own = (group.column(x).to_numpy(zero_copy_only=False) for x in ("node", "copies", "shard", "block", "own"))
            shards = np.stack(group.column("shards").to_numpy(zero_copy_only=False))
            lists = group.column("near")
            size, to = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            from_ = np.repeat(np.arange(len(node)), size)
            to_place = np.minimum(np.searchsorted(node, to), len(node) - 1)
            near = np.tile(np.arange(len(node))[:, None], (1, int(size.max(initial=0))))
            here = node[to_place] == to
            near[from_[here], (np.arange(len(to)) - np.repeat(np.cumsum(size) - size, size))[here]] = to_place[here]
            links, first, second = np.zeros(len(node), dtype=np.int64), [], []
            for a, b in _in_range(_matrix(group.column("embedding"), dim), near, threshold):
                # a pair is counted in the first shard that both are in, and there in one part
                common = (shards[a][:, :, None] == shards[b][:, None, :]).any(axis=2)
                once = (shards[a, common.argmax(axis=1)] == shard[0]) & ((block[a] != block[b]) | own[a])
                np.add.at(links, a[once], copies[b[once]])
                first.append(a)
                second.append(b)
            root = _roots(len(node), np.concatenate([links[:0], *first]), np.concatenate([links[:0], *second]))
            yield pa.record_batch([pa.array(node), pa.array(links), pa.array(node[root])], names=["node", "links", "root"])

    return run


def _searched(classes: DataFrame, leaders: np.ndarray, overlap: int, threshold: float) -> DataFrame:
    """``(node, links, root)``: links found in each part of a shard, and a node reached by them."""
    dim = leaders.shape[1]
    members = classes.mapInArrow(_members(leaders, overlap), "node long, copies long, embedding array<double>, shards array<int>")
    members = members.select("*", F.explode("shards").alias("shard"))
    extent = members.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_BLOCK).alias("blocks"))
    members = members.join(extent, "shard").withColumn("block", F.pmod(F.xxhash64("node", F.lit(7)), "blocks"))
    # a large shard has a part for every two of its blocks; pairs within a block count in one of them
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: (x != F.col("block")) | (F.col("blocks") == 1))
    members = members.withColumn("other", F.explode(others))
    part = F.xxhash64("shard", F.least("block", "other"), F.greatest("block", "other"))
    own = F.col("other") == F.pmod(F.col("block") + 1, F.col("blocks"))
    members = stored(members.select("node", "copies", "embedding", "shards", "shard", "block", own.alias("own"), part.alias("part")), "members")
    near = in_groups(members.select("part", "node", "embedding"), "part").mapInArrow(_graph(dim), "node long, near array<long>")
    near = near.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    return stored(in_groups(members.join(near, "node"), "part").mapInArrow(_search(dim, threshold), "node long, links long, root long"), "links")


def _compared(asked: np.ndarray, node: np.ndarray, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(node), dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                alike = _matrix(some.column("embedding"), asked.shape[1]) @ asked.T >= threshold
                total += some.column("copies").to_numpy() @ (alike & (some.column("node").to_numpy()[:, None] != node))
        yield pa.record_batch([pa.array(node), pa.array(total)], names=["node", "links"])

    return run


def _true_links(classes: DataFrame, dim: int, threshold: float) -> DataFrame:
    """``(node, true_links)`` of the audited vectors that have links, from comparing them with all, block by block."""
    blocks = math.ceil(classes.where("audited").count() / ASKED)
    found = classes.where("false").select("node", F.lit(0).cast("long").alias("links"))
    for block in range(blocks):
        asked = classes.where("audited").where(F.pmod(F.xxhash64("node"), F.lit(blocks)) == block).select("node", "embedding").toArrow().combine_chunks()
        if asked.num_rows:
            run = _compared(_matrix(asked.column("embedding").combine_chunks(), dim), asked.column("node").to_numpy(), threshold)
            found = found.union(stored(classes.mapInArrow(run, "node long, links long"), "audit"))
    return stored(found.groupBy("node").agg(F.sum("links").alias("true_links")).where("true_links > 0"), "audit")


def _beside(vectors: np.ndarray, alike: float, seed: int) -> np.ndarray:
    """For each unit vector one with the cosine ``alike`` to it, in a random direction."""
    aside = np.random.default_rng(seed).normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    return alike * vectors + math.sqrt(max(1 - alike**2, 0)) * aside


def _with_near_copies(classes: DataFrame, count: int, dim: int, threshold: float) -> DataFrame:
    """``classes`` and, for some of them, a vector barely similar enough; those are the audited ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                node = batch.column("node").to_numpy()
                made = _beside(_matrix(batch.column("embedding"), dim), min(threshold + 1e-6, 1.0), int(node[0]))
                yield pa.record_batch([pa.array(-1 - node), pa.array(np.ones_like(node)), pa.array(list(made), pa.list_(pa.float64()))], names=["node", "copies", "embedding"])

    some = F.pmod(F.xxhash64("embedding"), F.lit(1_000_000)) < math.ceil(1_000_000 * max(1 / EVERY, COPIED / count))
    near = classes.where(some).select("node", "embedding").mapInArrow(run, "node long, copies long, embedding array<double>")
    return stored(classes.withColumn("audited", some).unionByName(near.withColumn("audited", F.lit(False))), "vectors")


def _least_overlap(leaders: np.ndarray, sample: np.ndarray, threshold: float, recall: float, seed: int) -> int:
    """How many shards each vector must join so that barely similar ones have one in common often enough."""
    ranks = [np.argsort(np.argsort(-x @ leaders.T, axis=1), axis=1) for x in (sample, _beside(sample, threshold, seed))]
    common = np.maximum(*ranks).min(axis=1) + 1  # the overlap from which on a pair meets
    return int(np.sort(common)[math.ceil(recall * len(common)) - 1])


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, overlap: int = 3, recall: float = 0.98, seed: int = 1) -> DataFrame:
    """Group the rows of ``vectors`` (``vec_id``, ``embedding``) whose cosine is at least ``threshold``.

    Returns for each row ``vec_id``, ``n_links`` (other vectors linked with
    it), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (whether that is its own).

    A vector that is NULL, empty or all zeros, or holds a NULL or non-finite
    component, is linked with nothing, and so is one without an id, which has
    no component and is kept.  Short vectors are filled with zeros.  Repeated
    rows count as one vector each; an id given to different vectors is judged
    with each of them.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = rows.where(F.col("vec_id").isNotNull() & ~unfit & F.exists("embedding", lambda x: x != 0))
    audited = F.max(F.col("vec_id") % EVERY == 0).alias("audited")
    classes = fit.groupBy("embedding").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"), audited)
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "vectors")
    count, dim = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    leaders = _leaders(classes, math.ceil(count / SHARD), dim, seed)
    sample = classes.orderBy(F.xxhash64(F.lit(seed + 1), "embedding")).limit(COPIED).select("embedding").toArrow()
    overlap = max(overlap, _least_overlap(leaders, _matrix(sample.column(0).combine_chunks(), dim), threshold, recall, seed))
    plain = trial = classes.select("node", "copies", "embedding", "audited")
    truth = _true_links(trial, dim, threshold)
    if truth.isEmpty():
        trial = _with_near_copies(plain, count, dim, threshold)
        truth = _true_links(trial, dim, threshold)
    while True:
        found = _searched(trial.drop("audited"), leaders, min(overlap, len(leaders)), threshold)
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        share = F.least(F.coalesce("links", F.lit(0)) / F.col("true_links"), F.lit(1.0))
        if overlap >= len(leaders) or truth.join(links, "node", "left").agg(F.avg(share)).first()[0] >= recall:
            break
        overlap *= 2
    if trial is not plain:
        found = _searched(plain.drop("audited"), leaders, min(overlap, len(leaders)), threshold)
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
    component = connected(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = links.join(component, "node", "left").select("node", "links", F.coalesce("component", "node").alias("component"))
    by_vector = stored(classes.join(links, "node").select("embedding", "least_id", "component", (F.col("links") + F.col("copies") - 1).alias("n_links")), "found")
    least = by_vector.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_vector = by_vector.join(least, "component").select("embedding", "component_id", "n_links", F.lit(True).alias("fit"))
    found = rows.withColumn("fit", F.col("vec_id").isNotNull()).join(by_vector, ["embedding", "fit"], "left")
    own = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), F.coalesce(F.col("vec_id") == own, F.lit(True)).alias("kept"))
