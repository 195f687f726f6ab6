"""Text quality as perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over words.  The cost of
a word, -log p, is a sum in which each n-gram seen in trusted text has a fixed
share, whether it ends at the word or comes before it, and others have none.
So the model is one table of n-grams and their shares:

1. The n-grams of trusted texts are counted, and joined with the totals of
   their first words and with the n-grams one word shorter.
2. The table and the n-grams of all texts are dealt into the same shards.  Each
   slice of the texts sends its n-grams in order, as compressed differences, so
   that a repeated one takes next to nothing.  Each shard adds up the shares for every text, and the sums of all shards are added.

A text is rejected where its perplexity lies far above what is usual for
trusted texts of its language, as told by the quantiles of those that were
left out of the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import groups, in_groups, slices, stored
from sluice.llm.words import split_words, window_hashes

ORDER = 2
#: One trusted text in so many is left out of the model, to tell what is usual.
HELD_OUT = 5
#: N-grams of the model in a shard, and the fewest shards.
SHARD, LEAST_SHARDS = 500_000, 64
#: Trusted text that every text is judged with, so that short ones are not rejected by chance.
PRIOR_WORDS = 50
#: A text is rejected beyond the median by this many times the distance from the median to the upper quantile.
UPPER, REACH = 0.9, 2.0
#: That distance is at least this many nats a word; a few texts, or very uniform ones, do not show how far others lie apart.
LEAST_SPREAD = 0.5

#: Bits of an n-gram's hash that tell it from others in its shard; one in two million is mistaken for another.
GRAM_BITS = 40

WORDS = [f"w{i}" for i in range(ORDER)]
_BEGIN, _END = np.uint64(1), np.uint64(2)
_PACKED = "shard long, kind int, slice long, grams binary, other binary, doc_id array<long>, lang array<string>, n_bytes array<long>, n_words array<long>"
_COSTS = "slice long, cost binary, doc_id array<long>, lang array<string>, n_bytes array<long>, n_words array<long>"


def _symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts, each text between marks; the text that each symbol is of; and the number of words of each text."""
    words = split_words(column)
    count = np.diff(words.first)
    some = np.flatnonzero(count)
    text = np.repeat(some, count[some] + ORDER)
    end = np.cumsum(count[some] + ORDER)
    symbol, word = np.full(len(text), _BEGIN), np.ones(len(text), dtype=bool)
    symbol[end - 1], word[end - 1] = _END, False
    for i in range(ORDER - 1):
        word[end - count[some] - ORDER + i] = False
    symbol[word] = words.hash
    return symbol, text, count


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 16 << 20):
        symbol, text, _ = _symbols(batch.column("text"))
        at = np.flatnonzero(text[ORDER - 1 :] == text[: len(text) - ORDER + 1])
        _, first, n = np.unique(window_hashes(symbol, ORDER)[at], return_index=True, return_counts=True)
        yield pa.record_batch([*(pa.array(symbol[at[first] + i].view(np.int64)) for i in range(ORDER)), pa.array(n)], names=[*WORDS, "n"])


def _taken(level: DataFrame) -> Column:
    """What modified Kneser-Ney takes from a count ``n`` of the level: one amount each for 1, 2 and more."""
    n = level.agg(*(F.count_if(F.col("n") == k) for k in range(1, 5))).first()
    taken = [0.5, 0.5, 0.5]
    if all(n[:3]):
        y = n[0] / (n[0] + 2 * n[1])
        taken = [min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.1), k + 0.9) for k in range(3)]
    return F.when(F.col("n") == 1, taken[0]).when(F.col("n") == 2, taken[1]).otherwise(taken[2])


def kneser_ney(counts: DataFrame) -> tuple[list[DataFrame], float]:
    """Shares of the n-grams in the cost of a text, from how often (``n``) the longest ones (``WORDS``) occur.

    Returns tables of the last columns of ``WORDS``, or of those before the
    last, each with ``share``, and the cost of a word that is in none of them.
    Shorter n-grams count by the number of words that come before them.
    """
    levels = [counts]
    for k in range(1, ORDER):
        levels.insert(0, stored(levels[0].groupBy(WORDS[k:]).agg(F.count("*").alias("n")), "counts"))
    taken = _taken(levels[0])
    total, lost, known = levels[0].agg(F.sum("n"), F.sum(taken), F.count("*")).first()
    unknown = lost / total / (known + 1)
    below = levels[0].select(WORDS[-1], ((F.col("n") - taken) / total + unknown).alias("p"))
    shares = [below.select(WORDS[-1], F.log(unknown / F.col("p")).alias("share"))]
    for k in range(2, ORDER + 1):
        words, taken = WORDS[-k:], _taken(levels[k - 1])
        before = stored(levels[k - 1].groupBy(words[:-1]).agg(F.sum("n").alias("total"), (F.sum(taken) / F.sum("n")).alias("left")), "totals")
        shares.append(before.select(*words[:-1], (-F.log("left")).alias("share")))
        level = levels[k - 1].join(before, words[:-1]).join(below, words[1:])
        p = (F.col("n") - taken) / F.col("total") + F.col("left") * F.col("p")
        below = stored(level.select(*words, p.alias("q"), F.log(F.col("left") * F.col("p") / p).alias("share")), "shares")
        shares.append(below.select(*words, "share"))
        below = below.select(*words, F.col("q").alias("p"))
    return shares, -math.log(unknown)


def _packed(values: np.ndarray) -> bytes:
    """Differences of whole numbers, all lowest bytes first, compressed; the count comes before them."""
    steps = np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(len(values), -1)
    return len(values).to_bytes(8, "little") + pa.compress(np.ascontiguousarray(steps.T).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    steps = np.frombuffer(pa.decompress(data[8:], n * width, "zstd", asbytes=True), dtype=np.uint8).reshape(width, n)
    return np.cumsum(np.ascontiguousarray(steps.T).view(kind).ravel(), dtype=kind)


def _row(shard: int, kind: int, slice_: int, grams: np.ndarray | None = None, other: bytes | None = None, about: tuple = (None,) * 4) -> tuple:
    return shard, kind, slice_, None if grams is None else _packed(grams >> np.uint64(64 - GRAM_BITS)), other, *about


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    lists = [pa.list_(t) for t in (pa.int64(), pa.string(), pa.int64(), pa.int64())]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), *lists]
    names = ["shard", "kind", "slice", "grams", "other", "doc_id", "lang", "n_bytes", "n_words"]
    return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)


def _dealt(grams: np.ndarray, other: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The n-grams of each shard in order, with what belongs to them."""
    order = np.argsort(grams, kind="stable")
    grams, other = grams[order], other[order]
    shard = (grams % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    edge = np.searchsorted(shard[order], np.arange(shards + 1))
    for i in np.flatnonzero(np.diff(edge)):
        part = order[edge[i] : edge[i + 1]]
        yield int(i), grams[part], other[part]


def _model_rows(size: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = np.stack([batch.column(i).to_numpy() for i in range(size)], axis=1).view(np.uint64)
                grams = window_hashes(words.ravel(), size)[::size]
                yield _batch([_row(i, 0, 0, found, share.tobytes()) for i, found, share in _dealt(grams, batch.column("share").to_numpy(), shards)])

    return run


def _text_rows(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for whole in slices(batches, "text", 16 << 20):
            for at in range(0, whole.num_rows, 1 << 16):  # so that 16 bits tell the text
                batch, number = whole.slice(at, 1 << 16), number + 1
                symbol, text, count = _symbols(batch.column("text"))
                size = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
                about = batch.column("doc_id").to_pylist(), batch.column("lang").to_pylist(), size, count
                yield _batch([_row(number % shards, 2, number, about=about)])
                for k in range(1, ORDER + 1):
                    # those that end at a word, at the last mark, or just before the first word
                    last = np.arange(max(ORDER - 2, k - 1), len(text))
                    last = last[text[last] == text[last - max(ORDER - 2, k - 1)]]
                    grams = window_hashes(symbol, k)[last - k + 1]
                    if len(grams):
                        yield _batch([_row(i, 1, number, found, _packed(of)) for i, found, of in _dealt(grams, text[last].astype(np.uint16), shards)])

    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the shares of each text's n-grams; the model's rows come first in each shard."""
    shard, model, grams, share = None, [], np.zeros(0, dtype=np.uint64), np.zeros(0)
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            at, kind, number = (row.column(x)[0].as_py() for x in range(3))
            if at != shard:
                shard, model, grams, share = at, [], np.zeros(0, dtype=np.uint64), np.zeros(0)
            if kind == 2:
                yield pa.record_batch([row.column("slice"), pa.array([None], pa.binary()), *row.columns[5:]], names=["slice", "cost", *row.schema.names[5:]])
                continue
            asked, other = (row.column(x)[0].as_py() for x in ("grams", "other"))
            asked = _unpacked(asked, np.uint64)
            if kind == 0:
                model.append((asked, np.frombuffer(other)))
                continue
            if model:
                grams, place = np.unique(np.concatenate([x for x, _ in model]), return_inverse=True)
                share, model = np.bincount(place, np.concatenate([x for _, x in model])), []
            if len(grams):
                place = np.minimum(np.searchsorted(grams, asked), len(grams) - 1)
                cost = np.bincount(_unpacked(other, np.uint16), np.where(grams[place] == asked, share[place], 0.0))
                yield pa.record_batch([pa.array([number]), pa.array([cost.tobytes()], pa.binary()), *(pa.nulls(1, x.type) for x in row.columns[5:])], names=["slice", "cost", *row.schema.names[5:]])


def _scored(unknown: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "slice"):
            about = [group.column(x).drop_null().flatten() for x in ("doc_id", "lang", "n_bytes", "n_words")]
            words = about[3].to_numpy()
            total = np.where(words > 0, (words + 1) * unknown, 0.0)
            for cost in group.column("cost").drop_null().to_pylist():
                cost = np.frombuffer(cost)
                total[: len(cost)] += cost
            yield pa.record_batch([*about, pa.array(total)], names=["doc_id", "lang", "n_bytes", "n_words", "cost"])

    return run


def text_costs(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``lang``) as ``(doc_id, lang, n_bytes, n_words, cost)``, the cost in nats by a model of ``trusted`` (``text``)."""
    counts = trusted.select("text").mapInArrow(_counted, ", ".join(f"{w} long" for w in [*WORDS, "n"]))
    counts = stored(counts.groupBy(WORDS).agg(F.sum("n").alias("n")), "counts")
    size = counts.count()
    shares, unknown = kneser_ney(counts) if size else ([], 0.0)
    shards = max(LEAST_SHARDS, math.ceil(size / SHARD))
    rows = docs.select("doc_id", "text", "lang").mapInArrow(_text_rows(shards), _PACKED)
    for table in shares:
        rows = rows.union(table.mapInArrow(_model_rows(len(table.columns) - 1, shards), _PACKED))
    costs = rows.repartition("shard").sortWithinPartitions("shard", "kind").mapInArrow(_added, _COSTS)
    return in_groups(costs, "slice").mapInArrow(_scored(unknown), "doc_id long, lang string, n_bytes long, n_words long, cost double")


def text_quality(docs: DataFrame, labels: DataFrame, reach: float = REACH) -> DataFrame:
    """Judge each row of ``docs`` (``doc_id``, ``text``, ``lang``) by a model of its trusted texts.

    Trusted are texts that ``labels`` (``doc_id``, ``quality``, ``toxic``)
    calls good and not toxic.  Returns ``doc_id``, ``lang``, ``n_bytes``,
    ``perplexity`` (a word, the end counted as one), ``threshold`` (of the language) and ``kept``.

    NULL, empty and blank texts have nothing to judge and are kept, as are all
    texts where no trusted one was left out of the model.  A language without
    such texts, also NULL, takes the threshold of all of them together.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("long")).distinct()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    scored = stored(text_costs(docs, docs.join(good.where(~held_out), "doc_id", "left_semi")), "scores")

    trusted = scored.where("n_words > 0").join(good.where(held_out), "doc_id", "left_semi").withColumn("mean", F.col("cost") / (F.col("n_words") + 1))
    middle, upper = (F.percentile_approx("mean", q, 10_000) for q in (0.5, UPPER))
    usual = stored(trusted.rollup("lang").agg(F.grouping("lang").alias("every"), middle.alias("middle"), upper.alias("upper")), "quantiles")
    every = usual.where("every = 1").first()  # no row without trusted texts
    every = [F.lit(x).cast("double") for x in (every[2:] if every else (None, None))]
    found = scored.join(usual.where("every = 0 and lang is not null").drop("every"), "lang", "left")
    middle, upper = F.coalesce("middle", every[0]), F.coalesce("upper", every[1])
    limit = middle + reach * F.greatest(upper - middle, F.lit(LEAST_SPREAD))
    mean = (F.col("cost") + PRIOR_WORDS * middle) / (F.col("n_words") + 1 + PRIOR_WORDS)
    kept = F.coalesce((mean <= limit) | (F.col("n_words") == 0), F.lit(True))
    perplexity = F.when(F.col("n_words") > 0, F.exp(F.col("cost") / (F.col("n_words") + 1)))
    return found.select("doc_id", "lang", "n_bytes", perplexity.alias("perplexity"), F.exp(limit).alias("threshold"), kept.alias("kept"))
