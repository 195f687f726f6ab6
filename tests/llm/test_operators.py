"""Each document operator against a brute-force version or a round trip, on small rows with odd ones.

All texts and pages are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluice.llm import captures, queries, records, token_files, vectors
from sluice.llm.exact_duplicates import exact_duplicates
from sluice.llm.mixing import mixed, mixture
from sluice.llm.near_duplicates import near_duplicates
from sluice.llm.packing import Bins, packed_sequences
from sluice.llm.quality import ORDER, text_costs, text_quality
from sluice.llm.repeats import without_repeats
from sluice.llm.tokens import tokenizer_text
from sluice.llm.vectors import near_duplicate_vectors

DOCS = "doc_id long, text string, lang string, source string, key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") + str(rng.randrange(60)) for _ in range(n)]


def _texts():
    base = _words(120, 1)
    texts = [" ".join(base), " ".join(base), " ".join(base[:117]), " ".join(["new", *base[1:]]).upper()]
    texts += [" ".join(_words(n, n)) for n in (1, 2, 3, 4, 5, 30, 80, 200)]
    texts += [" ".join(_words(40, 7) + base[20:70]), "x " * 90, "same", "same", None, "", " \n\t", "é ü\x0b漢字 ß", "a b <|endoftext|> #"]
    texts.append(" ".join(_words(30_000, 3)))
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    made = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 4 else None, "k") for i, t in enumerate(texts)]
    return made + [made[0], made[0], (None, "no id", "en", "s1", None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def _components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def _check_near_duplicates(spark_docs, rows, size):
    """Compare with every two texts' full sets; an id may have several texts."""
    sets = {}
    for i, text, *_ in rows:
        if i is not None:
            words = [w.lower() for w in WORD.findall(text or "")]
            sets[i, text] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))}
    linked = [(a, b) for a in sets for b in sets if a is not b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    order = {key: n for n, key in enumerate(sorted(sets, key=lambda key: key[0]))}
    root = _components(order.values(), [(order[a], order[b]) for a, b in linked])
    least = {n: key[0] for key, n in order.items()}
    want = Counter((i, len(sets[i, t]), least[root[order[i, t]]], least[root[order[i, t]]] == i) for i, t, *_ in rows if i is not None)
    got = [tuple(r) for r in near_duplicates(spark_docs, size).collect()]
    assert Counter(r for r in got if r[0] is not None) == want
    assert [r[2:] for r in got if r[0] is None] == [(None, True)] * sum(r[0] is None for r in rows)


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates(docs, rows, size):
    _check_near_duplicates(docs, rows, size)


def test_near_duplicates_in_blocks(spark, monkeypatch):
    """Groups far larger than a block, some of whose members are linked only through others."""
    monkeypatch.setattr("sluice.llm.near_duplicates.BLOCK", 8)
    monkeypatch.setattr("sluice.llm.near_duplicates.SHARED", 2)
    draw, rows = random.Random(5), []
    for group in range(2):
        base = _words(100, 50 + group)
        for _ in range(60):
            text = list(base)
            for at in draw.sample(range(100), draw.choice([0, 1, 2, 3, 4, 6])):
                text[at] = f"new{draw.random()}"
            rows.append((len(rows), " ".join(text)))
        # each differs from the next by a few words, so that the first and last have little in common
        for step in range(0, 60, 3):
            rows.append((len(rows), " ".join([*base[step:], *_words(step, 90 + group)])))
    # the same passage in unlike texts, and an id with two texts
    rows += [(len(rows) + i, " ".join([*_words(60, 200 + i), *_words(30, 50)])) for i in range(40)]
    rows += [(5, rows[80][1]), (5, " ".join(_words(50, 400))), (len(rows) + 2, " ".join(_words(50, 400)))]
    _check_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), rows, 4)


def test_exact_duplicates(docs, rows):
    groups = defaultdict(set)
    for i, text, *_ in rows:
        groups[text or ""].add(i)
    want = set()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want |= {(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    got = [tuple(r) for r in exact_duplicates(docs).collect()]
    assert set(got) == want and len(got) == len(want)


@pytest.mark.parametrize("window", [3, 6, 35])
def test_repeats(docs, rows, window):
    texts = [WORD.findall(t or "") for _, t, *_ in rows]
    seen = Counter(tuple(w[i : i + window]) for w in texts for i in range(len(w) - window + 1))
    want = Counter()
    for (doc, *_), words in zip(rows, texts):
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want[doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    got = without_repeats(docs, window).drop("kept_text").collect()
    assert Counter(tuple(r) for r in got) == want


def _ids(text):
    tokenizer = Tokenizer.from_str(tokenizer_text())
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_records_and_flat_files(spark, docs, rows, workdir):
    records.write_records(docs, f"{workdir}/records")
    index = records.record_index(spark, f"{workdir}/records")
    got = records.token_starts(index).join(records.read_checksums(spark, f"{workdir}/records", index), ["file", "offset"]).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter((i, len(_ids(t)) + 1, _crc([*_ids(t), 2])) for i, t, *_ in rows)
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    ordered = [r.doc_id for r in sorted(got, key=lambda r: r.start) if r.doc_id is not None]
    assert ordered == sorted(ordered)

    token_files.write_token_file(docs, f"{workdir}/flat")
    for block in (7, 1 << 20):  # documents that span blocks, and blocks that hold documents
        found = token_files.document_lengths(spark, f"{workdir}/flat", block_tokens=block).collect()
        assert sorted(r.n_tokens for r in found) == sorted(len(_ids(t)) for _, t, *_ in rows)
        by_file = defaultdict(list)
        for r in found:
            by_file[r.file].append((r.document, r.start, r.n_tokens))
        for documents in by_file.values():
            at = 0
            for number, (document, start, n) in enumerate(sorted(documents)):
                assert (document, start) == (number, at)
                at += n + 1


def test_token_files_are_read_in_splits(spark, workdir):
    """Ids made up so that bytes like the separator's also lie across two ids; the last document is cut short."""
    rng = np.random.default_rng(5)
    for separator, width in ((50256, 2), (0, 2), (0, 4), (2570, 2)):
        like = [separator, separator << 8 & 0xFFFF, separator >> 8, 0x0A0A, 0x0A, 0x50C4, 7]
        ids = np.append(rng.choice(like, 30_000), 7).astype(f"<u{width}")
        folder = f"{workdir}/{separator}-{width}"
        os.makedirs(folder)
        ids.tofile(f"{folder}/part-0.txt")
        ends = np.append(np.flatnonzero(ids == separator), len(ids))
        starts = np.append(0, ends[:-1] + 1)
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4999b")
        try:
            found = token_files.document_lengths(spark, folder, separator, width)
            lines = found.select("document", "start", "n_tokens").collect()
            splits = spark.read.option("lineSep", "\n").text(folder).rdd.getNumPartitions()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert splits > 5 and "binaryFile" not in found._jdf.queryExecution().toString()
        assert sorted(map(tuple, lines)) == list(zip(range(len(ends)), starts.tolist(), (ends - starts).tolist()))


def test_token_counts_by_document(spark, docs, rows, no_docs, workdir):
    docs.write.parquet(f"{workdir}/documents.parquet")
    got = queries.token_counts(spark, workdir).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in got) == Counter((i, len(_ids(t))) for i, t, *_ in rows)
    no_docs.write.parquet(f"{workdir}/none/documents.parquet")
    assert queries.token_counts(spark, f"{workdir}/none").collect() == queries.token_records(spark, f"{workdir}/none").collect() == []


def test_packing(docs, rows):
    got = packed_sequences(docs, length=64).collect()
    whole = Counter()
    for r in got:
        whole[r.doc_id] += r.length
    assert whole == sum((Counter({i: len(_ids(t)) + 1}) for i, t, *_ in rows), Counter())
    texts = {i: [*_ids(t), 1] for i, t, *_ in rows if i is not None}
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id is not None:
            assert r.ids_crc32 == _crc(texts[r.doc_id][r.start : r.start + r.length])
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64


def test_bins_take_the_first_with_room():
    bins, room = Bins(10, 200), []
    for size in sorted((random.Random(5).randrange(1, 11) for _ in range(200)), reverse=True):
        place = next((i for i, r in enumerate(room) if r >= size), len(room))
        room += [10] * (place == len(room))
        assert bins.place(size) == (place, 10 - room[place])
        room[place] -= size


def test_mixture(spark, docs, rows):
    got = mixture(docs).collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r.size for r in got)
    assert Counter(tuple(r) for r in got) == Counter(tuple(r) for r in mixture(docs).collect())
    assert mixed(docs).count() == sum(r.copies for r in got) and mixed(docs).columns == docs.columns
    many = spark.range(6000).selectExpr("id doc_id", "repeat('w ', 5) text", "case when id % 10 < 5 then 'a' when id % 10 < 9 then 'b' end source")
    by_target = defaultdict(int)
    for r in mixture(many).collect():
        by_target[round(r.target)] += r.taken
    # 30,000 words by 5, 2, 1; the last source has 3,000 words and stays below three times that
    assert sorted(by_target) == [3750, 7500, 18750]
    assert all(abs(taken - target) < 0.1 * target for target, taken in by_target.items())


def test_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    near = base[:40] + rng.normal(size=(40, 16)) * 0.1
    crowd = base[50] + rng.normal(size=(150, 16)) * 0.05
    made = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near, crowd, base[:3]]))]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf"), *[1.0] * 15]]
    table = spark.createDataFrame([*made, *((900 + i, v) for i, v in enumerate(odd)), (None, made[0][1])], "vec_id long, embedding array<double>")
    unit = np.array([v for _, v in made])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    root = _components(range(len(made)), zip(*map(np.ndarray.tolist, np.nonzero(linked))))
    want = {(i, int(linked[i].sum()), root[i], root[i] == i) for i in range(len(made))}
    want |= {(900 + i, 0, 900 + i, True) for i in range(len(odd))} | {(None, 0, None, True)}
    assert {tuple(r) for r in near_duplicate_vectors(table).collect()} == want


def test_rare_similar_vectors_beside_a_crowd(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 5)  # as many shards as a large table has
    rng = np.random.default_rng(6)
    base = rng.normal(size=(1500, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=(150, 64))
    aside -= (aside * base[:150]).sum(axis=1, keepdims=True) * base[:150]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    pairs = 0.901 * base[:150] + np.sqrt(1 - 0.901**2) * aside
    crowd = base[200] + rng.normal(size=(800, 64)) * 0.01
    made = np.concatenate([base, pairs, crowd]).tolist()
    # no id is divisible by 100, so that no audited vector has a link
    got = near_duplicate_vectors(spark.createDataFrame([(100 * i + 1, v) for i, v in enumerate(made)], "vec_id long, embedding array<double>")).collect()
    assert sum(r.n_links > 0 for r in got if 150_000 < r.vec_id < 165_000) >= 0.96 * 150


def test_an_id_with_two_vectors(spark):
    made = [(1, [1.0, 0.0, 0.0]), (1, [0.0, 1.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [0.1, 1.0, 0.0]), (4, [0.0, 0.0, 1.0])]
    got = near_duplicate_vectors(spark.createDataFrame(made, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 1, False), (4, 0, 4, True)]


def test_archives(spark, workdir):
    long = "<p>é</p>\r\n\r\n" * 200
    pages = [(1, "http://a/1", long), (2, "http://a/ 2\n", long), (5, None, long), (3, "http://b", "short"), (4, "http://b", "short"), (6, "http://c", None), (7, "http://c", "WARC/1.1\r\n\r\n")]
    captures.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{workdir}/warc")
    found = captures.transactions(captures.read_records(spark, f"{workdir}/warc")).collect()
    assert len(found) == len(pages)
    html = {i: (h or "").encode() for i, _, h in pages}
    for r in found:
        page = int(r.metadata.fields["page"])
        assert r.request.type == "request" and r.metadata.type == "metadata"
        assert (r.response.payload_bytes, r.response.payload_digest) == (len(html[page]), hashlib.sha1(html[page]).hexdigest())
        again = page in (1, 2)
        assert r.response.type == ("revisit" if again else "response")
        assert r.metadata.fields.get("duplicate-of") == ("5" if again else None)
        assert again or bytes(r.response.payload) == html[page]


def test_archives_are_compressed_and_dated(spark, workdir):
    page = "<p>twice</p>" * 100
    pages = spark.createDataFrame([(1, "http://a/1", page, "x"), (2, "http://a/2", page, "x")], "page_id long, url string, html string, digest string").coalesce(1)
    captures.write_archives(pages, f"{workdir}/warc")
    (name,) = [x for x in os.listdir(f"{workdir}/warc") if x.endswith(".gz")]
    text = gzip.open(f"{workdir}/warc/{name}").read().decode()
    assert text.count("WARC/1.1") == text.count("WARC-Date: ") == 7 - text.count("WARC-Refers-To-Date")
    assert "WARC-Refers-To-Target-URI: http://a/2\r\n" in text
    captures.write_archives(pages.where("false"), f"{workdir}/none")
    assert captures.read_records(spark, f"{workdir}/none").collect() == []


def _kneser_ney(texts):
    """The probability of an n-gram's last word, and the n-grams of a text."""
    marked = lambda t: ["<s>"] * (ORDER - 1) + WORD.findall(t) + ["</s>"]
    grams = lambda t: [tuple(marked(t)[i : i + ORDER]) for i in range(len(marked(t)) - ORDER + 1)]
    levels = {ORDER: Counter(g for t in texts for g in grams(t))}
    for k in range(ORDER - 1, 0, -1):
        levels[k] = Counter(g[1:] for g in levels[k + 1])

    def taken(level, n):
        c = Counter(level.values())
        if not (c[1] and c[2] and c[3]):
            return 0.5
        k, y = min(n, 3), c[1] / (c[1] + 2 * c[2])
        return min(max(k - (k + 1) * y * c[k + 1] / c[k], 0.1), k - 0.1)

    def p(gram):
        if not gram:
            return 1 / (len(levels[1]) + 1)
        level = levels[len(gram)]
        beside = [n for g, n in level.items() if g[:-1] == gram[:-1]]
        if not beside:
            return p(gram[1:])
        n = level.get(gram, 0)
        return ((n - taken(level, n) if n else 0) + sum(taken(level, n) for n in beside) * p(gram[1:])) / sum(beside)

    return p, grams


def test_text_costs(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice("abcdefghij") * rng.choice([1, 1, 2]) for _ in range(rng.randrange(1, 60))) for _ in range(40)]
    p, grams = _kneser_ney(texts[:25])
    level = {g[-1] for t in texts for g in grams(t)} | {"never seen"}
    assert sum(p(("a",) * (ORDER - 1) + (w,)) for w in level) == pytest.approx(1)
    docs = spark.createDataFrame([*((i, t, "en") for i, t in enumerate(texts)), (90, "a zz zz", None), (91, " ", "en"), (92, None, "en")], DOCS.split(", source")[0]).repartition(3)
    got = {r.doc_id: r.cost for r in text_costs(docs, docs.where("doc_id < 25")).collect()}
    want = {i: -sum(np.log(p(g)) for g in grams(t)) for i, t in [*enumerate(texts), (90, "a zz zz")]}
    assert got == pytest.approx(want | {91: 0, 92: 0})


def test_quality(spark):
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choice(["river", "stone", "the", "walks", "under", "green", "of", "walking", "kingdom"]) for _ in range(80)) + "."
    texts = [plain() for _ in range(300)] + [plain().upper().replace(" ", "!! ") for _ in range(40)]
    texts += ["walkingdom " * 80] * 3  # one word over and over, made of parts of trusted words
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else "xx") for i, t in enumerate(texts)] + [(900, None, "en"), (901, "", None), (None, "the stone", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 200, 2)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in text_quality(docs, labels).collect()}
    assert all(kept[i] == (i < 300) for i in range(len(texts)))  # most texts took no part in the model
    assert kept[900] and kept[901] and kept[None]
    assert all(r.kept for r in text_quality(docs, labels.limit(0)).collect())


def test_empty_tables(spark, no_docs, workdir):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for job in (near_duplicates, exact_duplicates, without_repeats, packed_sequences, mixture, mixed):
        assert job(no_docs).count() == 0
    assert text_quality(no_docs, labels).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
