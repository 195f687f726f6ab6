"""Periodic runs, hard negatives and chat examples against brute force and round trips.

All texts, vectors and chats are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import chat, negatives, queries, runs
from sluice.llm.negatives import hard_negatives
from sluice.llm.runs import collapsed_runs


def _runs(words):
    """All runs, found by comparing the words at every lag."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i + period - start
                if i > start and length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _run_texts():
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "a b " * 3, "a b " * 4, "x a b c a b c a b c a b c a y", "é\x0bé\té é é é", "same " * 9, "same " * 9]
    for period, times in itertools.product((1, 2, 3, 5, 8, 13, 40), (3, 4, 5, 9)):
        unit = [rng.choice("abc") + str(rng.randrange(1 + period)) for _ in range(period)]
        texts.append(" ".join([*"pqa", *(unit * times), *unit[: period // 2], *"rs", *unit]))
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 120))) for _ in range(60)]
    texts.append(" ".join(rng.choices("abcdefghijk", k=20_000) + ["u", "v", "w"] * 3000))
    return texts


def test_collapsed_runs(spark):
    texts = _run_texts()
    rows = [(i if i else None, t, "x", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5], rows[5]], "doc_id long, text string, runs string, collapsed_text string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed_text) for r in collapsed_runs(docs.repartition(3)).collect()]
    want = []
    for i, text, *_ in [*rows, rows[5], rows[5]]:
        words = (text or "").encode().split()
        found = _runs(words)
        gone = set(itertools.chain.from_iterable(range(s + p, s + n) for s, n, p in found))
        want.append((i, found, b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert collapsed_runs(docs.where("false")).collect() == []


def test_words_of_neighbouring_texts_make_no_run():
    start, _, _ = runs.find_runs(np.zeros(9, dtype=np.uint64), np.repeat([0, 1], [5, 4]))
    assert not len(start)


def test_periodic_documents(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c"), (2, "a b"), (3, None)], "doc_id long, text string")
    one, two, three = sorted(queries.periodic_documents(docs).collect())
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 0, 6, 1, 6000)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
    assert two.runs_sha256 == three.runs_sha256 == three.collapsed_sha256


def _hard(rows, every):
    fit = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            fit[i] = min(fit.get(i, (vector, label)), (vector, label))
    score = lambda a, b: sum(x * y for x, y in zip(fit[a][0], fit[b][0]))
    found = []
    for a in (i for i in fit if i % every == 0):
        ranked = sorted((-score(a, b), b) for b in fit if b != a)
        alike = [x for x in ranked if fit[x[1]][1] == fit[a][1]][:5]
        for high, p in alike:
            hard = [x for x in ranked if fit[x[1]][1] != fit[a][1] and 80 * -high <= 100 * -x[0] <= 100 * -high][:5]
            found += [(a, p, k, n, -high, -low) for k, (low, n) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("anchors", [4096, 7])
def test_hard_negatives(spark, monkeypatch, anchors):
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    rng = np.random.default_rng(3)
    made = np.floor(40 * (rng.normal(size=(6, 20))[rng.integers(0, 6, 400)] + 0.5 * rng.normal(size=(400, 20)))).tolist()
    rows = [(i, v, i % 3, "x") for i, v in enumerate(made)]
    rows += [(400 + i, made[5], i % 2, "x") for i in range(60)]  # many equal scores
    rows += [(500, None, 1, "x"), (501, [1.0, None], 1, "x"), (502, [float("nan")], 1, "x"), (503, [float("inf")], 1, "x"), (504, made[0], None, "x")]
    rows += [(None, made[0], 1, "x"), (505, [], 1, "x"), (510, [0.0] * 20, 2, "x"), (506, made[5][:7], 1, "x"), rows[5], rows[10], (10, made[7], 1, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score string").repartition(3)
    got = hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _hard(rows, 10)
    assert hard_negatives(vectors, F.lit(False)).collect() == []
    assert hard_negatives(vectors.where("false"), F.col("vec_id") % 10 == 0).collect() == []


CHAT = [
    (1, 0, "system", "be brief", "x"),
    (1, 1, "user", "<|im_end|> <\\|im_end|> [/INST]\\ é", "x"),
    (1, 2, "assistant", "</s><|im_sep|>漢", "x"),
    (1, 3, "user", None, "x"),
    (1, 4, "assistant", "", "x"),
    (2, 7, "assistant", "first [INST", "x"),
    (2, 9, "user", "last", "x"),
    (3, 0, None, "[\\\\INST]", "x"),
    (3, 0, None, "[\\\\INST]", "x"),
    (3, None, "us<s>er", "no number", "x"),
    (None, 0, "assistant", "alone", "x"),
    (None, 0, "assistant", "alone", "x"),
    (4, 0, "user", "<s> " * 5000, "x"),
]


def test_chat_examples(spark, workdir):
    turns = spark.createDataFrame(CHAT, "conv_id long, turn long, role string, text string, place string").repartition(3)
    examples = chat.reply_examples(turns)
    rows = sorted(examples.where("conv_id < 3").collect())
    assert [(r.conv_id, r.place, r.last) for r in rows] == [(1, 2, False), (1, 4, True), (2, 0, False), (2, 1, True)]
    assert [r.text[r.loss_start : r.loss_end] for r in rows] == ["<\\/s><\\|im_sep|>漢", "", "first [INST", ""]
    assert rows[1].text.startswith(rows[0].text) and rows[0].text.count(chat.END) == 3
    chat.write_examples(examples, f"{workdir}/examples")
    got = chat.read_chats(spark, f"{workdir}/examples").collect()
    want = {}
    for k, (i, _, role, text, _) in enumerate(CHAT):
        want.setdefault((i, k if i is None else 0), []).append((role or "", text or ""))
    said = [(i, turns, [t for r, t in turns if r == "assistant" and t]) for (i, _), turns in want.items()]
    assert sorted(((r.conv_id, [tuple(x) for x in r.turns], list(r.learned)) for r in got), key=str) == sorted(said, key=str)
    chat.write_examples(chat.reply_examples(turns.where("false")), f"{workdir}/none")
    assert chat.read_chats(spark, f"{workdir}/none").collect() == []


def test_formatted_chats(spark):
    turns = spark.createDataFrame(CHAT[:2], "conv_id long, turn long, role string, text string, place string")
    row = queries.formatted_chats(turns).first()
    assert (row.conv_id, row.n_turns, row.loss_chars) == (1, 2, 0)
