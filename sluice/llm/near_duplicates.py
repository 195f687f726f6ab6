"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles.  A document's sketch is the ``SKETCH``
smallest hashes of its shingle set.

1. Documents with equal sets form a class, and one stands for all.
2. Inverted lists bring together classes that share retained values: single
   values for small sets, two neighbouring values for larger ones, which
   documents that merely share a passage seldom have in common.
3. Within a list, the overlap of two sketches, then the estimate from the
   sketch of their union, picks the pairs worth a look.  They form clusters.
4. Within a cluster, every two full sets are compared exactly.

Pairs are never rows of a table: each list and cluster gives back only edges
that connect what is linked.  Long lists and large clusters are dealt into
blocks.  Each block is first compared within itself and with a few members that
all blocks share, which connects nearly all of a group of similar documents.
Then only what lies outside a list's largest connected part meets the rest, so
the work grows with the size of such a group and not with its square.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import connected, groups, in_groups, slices, stored
from sluice.llm.words import split_words, window_hashes, window_places

SKETCH = 64
#: A linked pair escapes the inverted lists with at most this probability.
MISS = 1e-6
#: Sketches whose union gives an estimate this far under the threshold (5 standard errors) are left.
MARGIN = 0.25
#: Members of a block, and shingles of a block of full sets.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 19
#: Members of a list or cluster that all its blocks are compared with.
SHARED = 32
#: Bits of the filter that keeps texts without a candidate from being shuffled (8 MB); bitmaps hold 2^15 each.
FILTER_BITS = 1 << 26
_NONE = np.uint32(0xFFFFFFFF)


def _pair_reach(threshold: float) -> int:
    """How many smallest values of a union hold two neighbours common to both sets, but for ``MISS``."""
    apart, after_common, n = 1.0, 0.0, 0
    while apart + after_common > MISS:
        apart, after_common, n = (apart + after_common) * (1 - threshold), apart * threshold, n + 1
    return n


def _shingles(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    words = split_words(column, fold_case=True)
    place, row = window_places(words.first, size)
    hashes = window_hashes(words.hash, size)[place]
    edge = np.searchsorted(row, np.arange(len(column) + 1))
    count = np.diff(words.first)
    short = {n: window_hashes(words.hash, n) for n in range(1, size) if (count == n).any()}
    for i, n in enumerate(count):
        if 0 < n < size:
            yield short[n][words.first[i] : words.first[i] + 1]
        else:
            found = np.sort(hashes[edge[i] : edge[i + 1]])
            yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def _set_code(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    other = (shingles ^ (shingles >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.array([shingles.sum(dtype=np.uint64), (other ^ (other >> np.uint64(32))).sum(dtype=np.uint64)]).tobytes()


def _list_keys(shingles: np.ndarray, threshold: float, reach: int) -> np.ndarray:
    """Keys of the inverted lists that a set is in."""
    n, small = len(shingles), 2 * reach
    keys = []
    if n <= math.ceil(small / threshold):
        keys.append(shingles[: n - math.ceil(threshold * n - 1e-9) + 1])
    if n >= small:
        low = shingles[: reach + 1]
        keys.append((low[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ low[1:])
    return np.concatenate(keys) if keys else shingles[:0]


def _sketch(size: int, threshold: float):
    reach = _pair_reach(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n, code, low, keys = [], [], [], []
            for found in _shingles(batch.column("text"), size):
                n.append(len(found))
                code.append(_set_code(found) if len(found) else None)
                low.append((found[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes())
                keys.append(_list_keys(found, threshold, reach).view(np.int64))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(code, pa.binary()), pa.array(low, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "code", "sketch", "keys"],
            )

    return run


def _union_estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of a sketch to others, from the smallest values of each union."""
    one = one[one != _NONE]
    rank = np.searchsorted(one, many, side="right")
    common = (rank > 0) & (one[np.maximum(rank - 1, 0)] == many) & (many != _NONE)
    in_union = np.arange(1, many.shape[1] + 1) + rank - np.cumsum(common, axis=1)
    width = np.minimum(SKETCH, (many != _NONE).sum(axis=1) + len(one) - common.sum(axis=1))
    return (common & (in_union <= width[:, None])).sum(axis=1) / np.maximum(width, 1)


def _shared_counts(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many values every two owners have in common."""
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    often = count > 1
    owner, column = owner[often[column]], (np.cumsum(often) - 1)[column[often[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, width = np.zeros((n, n), dtype=np.float32), 2048
    for low in range(0, int(often.sum()), width):
        a, b = np.searchsorted(column, (low, low + width))
        has = np.zeros((n, width), dtype=np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        total += has @ has.T
    return total


def _candidates(threshold: float):
    """Edges that connect what the sketches in each list take for similar."""
    floor = threshold - MARGIN

    def similar(sketch: np.ndarray, label: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        n, filled = len(sketch), sketch != _NONE
        size = filled.sum(axis=1)
        if n > 2:
            owner = np.repeat(np.arange(n), size)
            overlap = _shared_counts(sketch[filled], owner, n)
            open_ = overlap >= floor * np.maximum(size[:, None], size[None, :])
        else:
            open_ = np.ones((n, n), dtype=bool)
        open_ &= label[:, None] != label[None, :]
        while open_.any():
            pivot = int(open_.sum(axis=1).argmax())  # the one with most partners left, mostly the original
            others = np.flatnonzero(open_[pivot])
            found = others[_union_estimate(sketch[pivot], sketch[others]) >= floor]
            open_[pivot, :] = open_[:, pivot] = False
            if len(found):
                yield pivot, found
                label[np.isin(label, np.append(label[found], label[pivot]))] = label[pivot]
                same = np.flatnonzero(label == label[pivot])
                open_[np.ix_(same, same)] = False

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in groups(batches, "list"):
            ids, label = group.column("node").to_numpy(), group.column("label").to_numpy().copy()
            if (label == label[0]).all():
                continue
            sketch = np.full((len(ids), SKETCH), _NONE)
            for row, low in zip(sketch, group.column("sketch")):
                low = np.frombuffer(low.as_buffer(), dtype=np.uint32)
                row[: len(low)] = low
            for pivot, found in similar(sketch, label):
                a.append(np.full(len(found), ids[pivot]))
                b.append(ids[found])
            if len(a) > 10_000:
                yield _edges(a, b)
                a, b = [], []
        yield _edges(a, b)

    return run


def _edges(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    a, b = (np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in (a, b))
    pair = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], axis=1), axis=0)
    return pa.record_batch([pa.array(pair[:, 0]), pa.array(pair[:, 1])], names=["a", "b"])


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(_shingles(batch.column("text"), size))
            right = pa.array([bool(len(s)) and _set_code(s) == code.as_py() for s, code in zip(sets, batch.column("code"))])
            out = pa.record_batch([batch.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "shingles"])
            yield out.filter(right)

    return run


def _verified(percent: int):
    """Edges that connect what is linked by full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "list"):
            ids = group.column("node").to_numpy()
            sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in group.column("shingles")]
            size = np.array([len(x) for x in sets])
            common = _shared_counts(np.concatenate(sets), np.repeat(np.arange(len(ids)), size), len(ids)).astype(np.int64)
            linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
            todo, a, b = np.ones(len(ids), dtype=bool), [], []
            while todo.any():  # breadth-first from any document not yet reached
                reached = [int(todo.argmax())]
                todo[reached] = False
                while reached:
                    at = reached.pop()
                    new = np.flatnonzero(linked[at] & todo)
                    todo[new] = False
                    reached.extend(new)
                    a.append(np.full(len(new), ids[at]))
                    b.append(ids[new])
            yield _edges(a, b)

    return run


def _block(blocks: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.greatest(F.ceil(blocks), F.lit(1)).cast("long"))


def _numbers(blocks: str) -> Column:
    """0 to ``blocks`` - 1, one number at least."""
    return F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(blocks), F.lit(1)).cast("long") - 1)


def _mostly_in(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``wanted``, and a few others, without a shuffle of ``docs``.

    A filter of fixed size is sent to all tasks.  The more ids are wanted, the more others pass.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    bits = wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    at = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("bucket"))
    return found.where(F.call_function("shiftright", byte, at % 8).bitwiseAND(1) == 1).select(docs.columns)


def _parts(first: DataFrame, every: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected parts ``(node, component)`` of what ``compare`` links within each ``key``.

    ``first`` (``node``, ``key``, ``blocks``, ``shared``) says where each node is compared first, with
    its block and the ``shared`` nodes.  ``every`` (``node``, ``key``, ``share`` of a block it fills)
    lists all keys in which nodes have yet to meet.  ``compare`` gets nodes with their ``lists`` and
    the ``label`` of the part each is known to be in, and returns edges ``(a, b)``.
    """
    lists = F.when(F.col("shared"), F.transform(_numbers("blocks"), lambda x: F.xxhash64("key", x))).otherwise(F.array(F.xxhash64("key", _block("blocks", 7))))
    known = connected(compare(first.select("node", F.col("node").alias("label"), lists.alias("lists"))))

    labelled = every.join(known, "node", "left").select("node", "key", "share", F.coalesce("component", "node").alias("label"))
    parts = labelled.groupBy("key", "label").agg(F.sum("share").alias("size"))
    whole = parts.groupBy("key").agg(F.max(F.struct("size", "label")).alias("top"), F.sum("size").alias("size"), F.count("*").alias("parts")).where("parts > 1")
    open_ = labelled.join(whole.select("key", "top.label", F.col("top.size").alias("inside"), (F.col("size") - F.col("top.size")).alias("outside")).withColumnRenamed("label", "top"), "key")
    # each block outside the largest part meets every block of that part, and every other one outside
    inner, outer = _block("inside", 11), _block("outside", 13)
    across = F.when(F.col("label") == F.col("top"), F.transform(_numbers("outside"), lambda x: F.xxhash64("key", F.lit(1), x, inner)))
    across = across.otherwise(F.transform(_numbers("inside"), lambda x: F.xxhash64("key", F.lit(1), outer, x)))
    others = F.filter(_numbers("outside"), lambda x: (x != outer) & (F.col("label") != F.col("top")))
    lists = F.concat(across, F.transform(others, lambda x: F.xxhash64("key", F.lit(2), F.least(x, outer), F.greatest(x, outer))))
    edges = compare(open_.select("node", "label", lists.alias("lists")))
    return connected(edges.union(known.select("node", "component")))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id``, ``text``) that are nearly alike.

    Two documents are linked when their sets of ``shingle`` successive words
    (A to Z in lower case) share at least ``percent`` of their union.  Returns
    a row for each row of ``docs``: ``doc_id``, ``n_shingles`` (the set's
    size), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (whether that is its own).

    A text of fewer words is one shingle.  A NULL, empty or blank text has no
    shingle and is linked with nothing.  A row without an id has no component
    and is kept.  Repeated rows are returned as often as they come; where an id
    has several texts, each is compared for itself.  An empty table gives none.
    ``percent`` is 70 at least: below that the lists would miss links.
    """
    if not 70 <= percent <= 100 or shingle < 1:
        raise ValueError("percent must be from 70 to 100 and shingle 1 or more")
    threshold = percent / 100
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketched = stored(docs.mapInArrow(_sketch(shingle, threshold), "doc_id long, n_shingles long, code binary, sketch binary, keys array<long>"), "sketches")

    usable = sketched.where("doc_id is not null and code is not null")
    classes = usable.groupBy("code").agg(F.min("doc_id").alias("doc_id"))
    classes = usable.join(classes, ["doc_id", "code"]).dropDuplicates(["doc_id", "code"])
    classes = stored(classes.select(F.monotonically_increasing_id().alias("node"), "doc_id", "code", "n_shingles", "sketch", "keys"), "classes")

    member = classes.select("node", F.explode("keys").alias("key"))
    lists = member.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    listed = stored(member.join(lists, "key").select("node", "key", "members"), "lists")
    # a document that was changed little is in the most lists that are long
    home = stored(listed.groupBy("node").agg(F.max(F.struct("members", "key")).alias("home"), F.sum("members").alias("common")), "homes")

    def by_sketch(nodes: DataFrame) -> DataFrame:
        nodes = nodes.select("node", "label", F.explode("lists").alias("list")).join(classes.select("node", "sketch"), "node")
        return in_groups(nodes, "list").mapInArrow(_candidates(threshold), "a long, b long")

    shared = F.pmod(F.xxhash64("node", F.lit(5)), F.col("home.members")) < SHARED
    first = home.select("node", "home.key", (F.col("home.members") / BLOCK).alias("blocks"), shared.alias("shared"))
    cluster = _parts(first, listed.select("node", "key", F.lit(1 / BLOCK).alias("share")), by_sketch).withColumnRenamed("component", "key")

    share = F.greatest(F.lit(1 / BLOCK), F.col("n_shingles") / BLOCK_SHINGLES).alias("share")
    cluster = stored(cluster.join(classes.select("node", "doc_id", "code", share), "node").join(home.select("node", "common"), "node"), "clusters")
    texts = _mostly_in(docs, cluster).join(cluster.select("node", "doc_id", "code"), "doc_id").select("node", "code", "text").distinct()
    sets = stored(texts.mapInArrow(_full_sets(shingle), "node long, shingles binary"), "sets")

    def by_set(nodes: DataFrame) -> DataFrame:
        nodes = nodes.select("node", F.explode("lists").alias("list")).join(sets, "node")
        return in_groups(nodes, "list").mapInArrow(_verified(percent), "a long, b long")

    extent = cluster.groupBy("key").agg(F.sum("share").alias("blocks"))
    central = cluster.groupBy("key", F.pmod(F.xxhash64("node"), F.lit(SHARED))).agg(F.max(F.struct("common", "node")).alias("best"))
    central = central.select(F.col("best.node").alias("node"), F.lit(True).alias("central"))
    cluster = cluster.join(extent, "key").join(central, "node", "left")
    shared = (F.col("blocks") > 1) & F.col("central").isNotNull()
    linked = _parts(cluster.select("node", "key", "blocks", shared.alias("shared")), cluster.where("blocks > 1").select("node", "key", "share"), by_set)

    linked = linked.join(classes.select("node", "doc_id", "code"), "node")
    least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    component = classes.select("code", "doc_id").join(linked.join(least, "component").select("code", "component_id"), "code", "left")
    component = component.select("code", F.coalesce("component_id", "doc_id").alias("component_id"))
    found = sketched.select("doc_id", "n_shingles", "code").join(component, "code", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept"))
