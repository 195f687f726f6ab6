"""Jobs over whole tables, checked message by message against the Python oracle."""

from __future__ import annotations

import datetime as dt
import os
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from sluice.plans import batch, streams
from tests import oracle

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def base(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, request.param)
    if not os.path.exists(os.path.join(path, "inbound_messages.parquet")):
        pytest.skip(f"no message table in {path}")
    return path


@pytest.fixture(scope="module")
def msgs(spark, base):
    return [r.asDict() for r in batch.messages(spark, base).collect()]


def _bag(rows):
    return Counter(tuple(r) for r in rows)


def test_validate_strict(spark, base, msgs):
    got = _bag(batch.validate_strict(spark, base).collect())
    want = _bag((m["msg_id"], oracle.verdict(m["value"])[0]) for m in msgs)
    assert got == want


def test_validate_coercing(spark, base, msgs):
    got = _bag(batch.validate_coercing(spark, base).collect())
    want = _bag((m["msg_id"], oracle.verdict(m["value"], "coercing")[0]) for m in msgs)
    assert got == want


def test_validate_strict_field(spark, base, msgs):
    got = _bag(batch.validate_strict_field(spark, base).collect())
    want = _bag((m["msg_id"], *oracle.judge(m["value"])[:2]) for m in msgs)
    assert got == want


def test_check_field_count(spark, base, msgs):
    got = _bag(batch.check_field_count(spark, base).collect())
    want = _bag((m["msg_id"], oracle.verdict(m["value"], count_keys=True)[0]) for m in msgs)
    assert got == want


def test_parse_rows_and_extract_coerced(spark, base, msgs):
    for job, policy in ((batch.parse_rows, "strict"), (batch.extract_coerced, "coercing")):
        got = _bag(job(spark, base).collect())
        want = Counter()
        for m in msgs:
            reason, values = oracle.verdict(m["value"], policy)
            if reason is None:
                want[(m["msg_id"], *values)] += 1
        assert got == want, policy


def test_well_formed_and_required(spark, base, msgs):
    ok = _bag(batch.check_well_formed(spark, base).collect())
    assert ok == _bag((m["msg_id"], oracle.parse_object(m["value"]) is not None) for m in msgs)
    req = _bag(batch.check_required_fields(spark, base).collect())
    want = Counter()
    for m in msgs:
        obj = oracle.parse_object(m["value"])
        if obj is not None:
            want[(m["msg_id"], all(k in obj for k in ("id", "name", "surname")))] += 1
    assert req == want


def test_parse_lenient(spark, base, msgs):
    got = Counter()
    for r in batch.parse_lenient(spark, base).collect():
        got[(r["msg_id"], r["id"])] += 1
    want = Counter()
    texts = {}
    for m in msgs:
        bound = oracle.lenient(m["value"])
        if bound is not None:
            want[(m["msg_id"], bound[0])] += 1
            texts[m["msg_id"]] = bound[1:]
    assert got == want
    for r in batch.parse_lenient(spark, base).collect():
        for have, expect in zip((r["name"], r["surname"]), texts[r["msg_id"]]):
            assert have == expect


def test_classify_laws(spark, base):
    for r in batch.classify_both_policies(spark, base).collect():
        if r["strict_reason"] is None:
            assert r["coercing_reason"] is None
        if r["strict_reason"] != r["coercing_reason"]:
            # once the id can be read, a later field may be what is wrong
            assert r["strict_reason"] == "type_mismatch"
            assert r["coercing_reason"] in (None, "missing_field", "type_mismatch")


def test_routes_partition_the_input(spark, base, msgs):
    acc = _bag(batch.route_accepted(spark, base).collect())
    rej = _bag(batch.route_rejected(spark, base).collect())
    assert acc + rej == _bag((m["msg_id"], m["value"]) for m in msgs)
    assert not set(acc) & set(rej)


def test_reason_counts(spark, base, msgs):
    got = {(r["policy"], r["reason"]): r["messages"] for r in batch.reason_counts(spark, base).collect()}
    want = Counter()
    for m in msgs:
        for p in ("strict", "coercing"):
            want[(p, oracle.verdict(m["value"], p)[0] or "accepted")] += 1
    assert got == dict(want)


def _accepted(msgs):
    out = []
    for m in msgs:
        reason, values = oracle.verdict(m["value"])
        if reason is None:
            out.append((m["msg_id"], m["publish_time"], *values))
    return out


def test_latest_account_state(spark, base, msgs):
    best = {}
    for msg_id, ts, ident, name, surname in _accepted(msgs):
        key = (ts, msg_id)
        if ident not in best or key > best[ident][0]:
            best[ident] = (key, name, surname, ts)
    want = {i: (v[1], v[2], v[3]) for i, v in best.items()}
    got = {
        r["id"]: (r["name"], r["surname"], r["publish_time"])
        for r in batch.latest_account_state(spark, base).collect()
    }
    assert got == want


def test_accounts_against_destination(spark, base, msgs):
    dest = [tuple(r) for r in batch.destination(spark, base).select("id", "name", "surname").collect()]
    acc = _accepted(msgs)
    dest_ids = {d[0] for d in dest}
    first, count = {}, Counter()
    for msg_id, ts, ident, *_ in acc:
        first[ident] = min(ts, first.get(ident, ts))
        count[ident] += 1
    want_new = {(i, first[i], count[i]) for i in first if i not in dest_ids}
    assert {tuple(r) for r in batch.new_accounts(spark, base).collect()} == want_new

    latest = {r["id"]: (r["name"], r["surname"]) for r in batch.latest_account_state(spark, base).collect()}
    pairs = defaultdict(set)
    for i, n, s in dest:
        pairs[i].add((n, s))
    want_changes = {(i, *p) for i, p in latest.items() if i in pairs and p not in pairs[i]}
    assert {tuple(r) for r in batch.account_changes(spark, base).collect()} == want_changes

    merged = Counter(d for d in dest if d[0] not in latest)
    merged.update((i, *p) for i, p in latest.items())
    assert _bag(streams.upsert_latest_accounts(spark, base).collect()) == merged


def test_accepted_per_account_and_history(spark, base, msgs):
    acc = _accepted(msgs)
    msgs_per, surnames = Counter(), defaultdict(set)
    for _, _, ident, _, surname in acc:
        msgs_per[ident] += 1
        surnames[ident].add(surname)
    want = {(i, msgs_per[i], len(surnames[i])) for i in msgs_per}
    assert {tuple(r) for r in batch.accepted_per_account(spark, base).collect()} == want
    hist = _bag(batch.account_history(spark, base).collect())
    assert hist == _bag((m, t, n, s) for m, t, i, n, s in acc if i == 4242)


def test_extra_keys_and_examples(spark, base, msgs):
    keys = defaultdict(lambda: [0, 0])
    for m in msgs:
        obj = oracle.parse_object(m["value"])
        if obj is None:
            continue
        ok = oracle.verdict(m["value"])[0] is None
        for k in obj:
            if k not in ("id", "name", "surname"):
                keys[k][0] += 1
                keys[k][1] += ok
    got = {r["key"]: [r["messages"], r["accepted"]] for r in batch.extra_key_counts(spark, base).collect()}
    assert got == dict(keys)

    per_reason = defaultdict(dict)
    for m in msgs:
        reason = oracle.verdict(m["value"])[0]
        if reason is not None:
            per_reason[reason][m["msg_id"]] = m["value"]
    want = set()
    for reason, ids in per_reason.items():
        for rank, i in enumerate(sorted(ids)[:5], start=1):
            want.add((reason, rank, i, ids[i]))
    assert {tuple(r) for r in batch.dead_letter_examples(spark, base).collect()} == want


def test_hourly_counts(spark, base, msgs):
    got = {(r["window_start"], r["reason"]): r["messages"] for r in batch.hourly_reason_counts(spark, base).collect()}
    want = Counter()
    for m in msgs:
        hour = m["publish_time"].replace(minute=0, second=0, microsecond=0)
        want[(hour, oracle.verdict(m["value"])[0] or "accepted")] += 1
    assert got == dict(want)


def test_sketches_within_bounds(spark, base, msgs):
    acc = _accepted(msgs)
    per_hour = defaultdict(set)
    for _, ts, ident, *_ in acc:
        per_hour[ts.replace(minute=0, second=0, microsecond=0)].add(ident)
    got = {r["window_start"]: r["accounts"] for r in batch.approx_distinct_accounts_hourly(spark, base).collect()}
    assert set(got) == set(per_hour)
    for hour, ids in per_hour.items():
        assert abs(got[hour] - len(ids)) <= 0.05 * len(ids)

    counts = Counter(ident for _, _, ident, *_ in acc)
    top = batch.approx_top_accounts(spark, base).collect()
    ranked = sorted(counts.values(), reverse=True)
    kth = ranked[min(10, len(ranked)) - 1]
    listed = {r["id"] for r in top}
    for r in top:
        assert abs(r["messages"] - counts[r["id"]]) <= 0.01 * counts[r["id"]]
        assert counts[r["id"]] >= 0.99 * kth
    for ident, c in counts.items():
        if c > 1.01 * kth:
            assert ident in listed

    lengths = defaultdict(list)
    for m in msgs:
        if m["value"] is not None:
            lengths[oracle.verdict(m["value"])[0] or "accepted"].append(len(m["value"]))
    for r in batch.payload_length_quantiles(spark, base).collect():
        values = sorted(lengths[r["reason"]])
        n = len(values)
        lo = sum(v < r["length"] for v in values)
        hi = sum(v <= r["length"] for v in values)
        assert lo <= r["q"] * n + 0.01 * n and hi >= r["q"] * n - 0.01 * n


def test_wire(spark, base):
    wire = batch.read_table(spark, base, "wire_messages").collect()
    texts = {r["msg_id"]: bytes(r["data"]).decode("utf-8", errors="replace") for r in wire}
    valid = {}
    for r in wire:
        try:
            bytes(r["data"]).decode("utf-8")
            valid[r["msg_id"]] = True
        except UnicodeDecodeError:
            valid[r["msg_id"]] = False
    assert {r["msg_id"]: r["valid"] for r in batch.check_valid_utf8(spark, base).collect()} == valid
    got = {r["msg_id"]: r["reason"] for r in batch.validate_wire(spark, base).collect()}
    assert got == {i: oracle.verdict(t)[0] for i, t in texts.items()}
    got = {r["msg_id"]: r["reason"] for r in batch.validate_wire_coercing(spark, base).collect()}
    assert got == {i: oracle.verdict(t, "coercing")[0] for i, t in texts.items()}


def test_event_props(spark, base):
    events = batch.read_table(spark, base, "events").select("event_id", "props").collect()
    want = _bag((r["event_id"], oracle.verdict(r["props"], fields=(("k", "int"),))[0]) for r in events)
    assert _bag(batch.validate_event_props(spark, base).collect()) == want


def test_ordering_key_mismatch(spark, base, msgs):
    want = Counter()
    for m in msgs:
        reason, values = oracle.verdict(m["value"])
        key = m["ordering_key"]
        if reason is None and key is not None and key != f"acct-{values[0]}":
            want[(m["msg_id"], m["publish_time"], values[0], key)] += 1
    assert _bag(batch.ordering_key_mismatch(spark, base).collect()) == want


def test_redeliveries_and_wire_counts(spark, base, msgs):
    copies = Counter(m["msg_id"] for m in msgs)
    want = {(i, c) for i, c in copies.items() if c > 1}
    assert {tuple(r) for r in batch.redelivery_counts(spark, base).collect()} == want
    wire = batch.read_table(spark, base, "wire_messages").collect()
    counts = Counter()
    for r in wire:
        data = bytes(r["data"])
        try:
            data.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        reason = oracle.verdict(data.decode("utf-8", errors="replace"))[0] or "accepted"
        counts[(valid, reason)] += 1
    got = {(r["valid_utf8"], r["reason"]): r["messages"] for r in batch.wire_reason_counts(spark, base).collect()}
    assert got == dict(counts)


def test_latest_state_ties(spark, base, msgs):
    pairs = defaultdict(set)
    newest = {}
    for _, ts, ident, name, surname in _accepted(msgs):
        pairs[(ident, ts)].add((name, surname))
        newest[ident] = max(ts, newest.get(ident, ts))
    want = {(i, t, len(pairs[(i, t)])) for i, t in newest.items() if len(pairs[(i, t)]) > 1}
    assert {tuple(r) for r in batch.latest_state_ties(spark, base).collect()} == want


def test_account_versions(spark, base, msgs):
    by_account = defaultdict(set)
    for i, time, ident, *state in _accepted(msgs):
        by_account[ident].add((time, i, *state))
    want = set()
    for ident, rows in by_account.items():
        runs = [list(run) for _, run in groupby(sorted(rows), key=lambda r: r[2:])]
        ends = [run[0][0] for run in runs[1:]] + [None]
        want |= {(ident, n, *run[0][2:], run[0][0], end, len(run)) for n, (run, end) in enumerate(zip(runs, ends), 1)}
    got = [tuple(r) for r in batch.account_versions(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want


def test_topic_conflicts(spark, base, msgs):
    known = defaultdict(list)
    for i, time, ident, *state in _accepted(msgs):
        known[ident].append((time, i, *state))
    for rows in known.values():
        rows.sort()
    want = set()
    for r in batch.read_table(spark, base, "wire_messages").collect():
        reason, values = oracle.verdict(bytes(r["data"]).decode("utf-8", errors="replace"))
        if reason is None:
            rows = known[values[0]]
            at = bisect_right(rows, r["publish_time"], key=lambda x: x[0])
            if at and rows[at - 1][2:] != tuple(values[1:]):
                want.add((r["msg_id"], *values, *rows[at - 1][2:], rows[at - 1][0]))
    got = [tuple(r) for r in batch.topic_conflicts(spark, base).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_watermark_lag(spark, base):
    records = batch.read_table(spark, base, "topic_records").select("topic", "arrival_time", "publish_time").collect()
    want = Counter()
    for topic in {r["topic"] for r in records}:
        newest = None
        of_topic = sorted((r for r in records if r["topic"] == topic), key=lambda r: r["arrival_time"])
        for _, together in groupby(of_topic, key=lambda r: r["arrival_time"]):
            together = [r["publish_time"] for r in together]
            for time in together:
                want[(topic, max((newest or time) - time, dt.timedelta()) // dt.timedelta(hours=1))] += 1
            newest = max([*together, newest or together[0]])
    assert {(r["topic"], r["lag_hours"]): r["records"] for r in batch.watermark_lag(spark, base).collect()} == want


def test_reconcile_destination(spark, base, msgs):
    sent = Counter(tuple(r[2:]) for r in _accepted(msgs))
    stored = _bag(batch.destination(spark, base).collect())
    want = {(*k, sent[k], stored[k]) for k in sent | stored if sent[k] != stored[k]}
    assert {tuple(r) for r in batch.reconcile_destination(spark, base).collect()} == want


def test_backfill_day(spark, base, msgs):
    want = Counter()
    for m in msgs:
        day = m["publish_time"].date()
        reason, values = oracle.verdict(m["value"], "coercing" if day == dt.date(2026, 5, 6) else "strict")
        if reason is None:
            want[(day, *values)] += 1
    assert _bag(streams.backfill_day(spark, base).collect()) == want


def test_compact_destination(spark, base):
    rows = [tuple(r) for r in streams.compact_destination(spark, base).collect()]
    assert Counter(r[:3] for r in rows) == _bag(batch.destination(spark, base).collect())
    held = Counter(r[3] for r in rows)
    assert set(held) <= set(range(16)) and max(held.values()) <= 1.5 * -(-len(rows) // 16)
    ids = defaultdict(list)
    for r in rows:
        ids[r[3]].append(-(2**40) if r[0] is None else r[0])
    order = sorted(ids)
    assert all(max(ids[a]) <= min(ids[b]) for a, b in zip(order, order[1:]))


def test_stale_accounts(spark, base, msgs):
    last, rejected = {}, defaultdict(set)
    for m in msgs:
        time = (m["publish_time"], m["msg_id"])
        reason, values = oracle.verdict(m["value"])
        if reason is None:
            last[values[0]] = max(time, last.get(values[0], time))
            continue
        key = re.fullmatch(r"acct-([0-9]+)", m["ordering_key"] or "", re.ASCII)
        about = int(key[1]) if key and int(key[1]) < 2**31 else None
        if about is None:
            about = oracle.coerced_int((oracle.parse_object(m["value"]) or {}).get("id"))
        if about is not None:
            rejected[about].add(time)
    want = set()
    for about, times in rejected.items():
        newer = {t for t in times if about not in last or t > last[about]}
        if newer:
            want.add((about, last.get(about, (None,))[0], len({t[1] for t in newer}), min(newer)[0]))
    got = [tuple(r) for r in batch.stale_accounts(spark, base).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_erase_account(spark, base, msgs):
    want = Counter()
    for m in msgs:
        reason, values = oracle.verdict(m["value"], "coercing")
        named = re.search(r"(?<![0-9])4242(?![0-9])", m["value"] or "")
        if m["ordering_key"] != "acct-4242" and not named and not (reason is None and values[0] == 4242):
            want[(m["msg_id"], m["publish_time"], m["ordering_key"], m["value"])] += 1
    assert 0 < sum(want.values()) < len(msgs)
    assert _bag(streams.erase_account(spark, base).collect()) == want


def test_watermarked_hourly_counts(spark, base, msgs):
    parts, newest, want, late = 4, None, Counter(), 0
    for k in range(parts):
        times = []
        for i, m in enumerate(msgs):
            if i * parts // len(msgs) == k and oracle.verdict(m["value"])[0] is None:
                times.append(m["publish_time"])
        for time in times:
            hour = time.replace(minute=0, second=0, microsecond=0)
            if newest is None or hour + dt.timedelta(hours=1) > newest - dt.timedelta(hours=2):
                want[hour] += 1
            else:
                late += 1
        newest = max([*times, newest or times[0]])
    assert late
    got = streams.watermarked_hourly_counts(spark, base, parts=parts).collect()
    assert {r["window_start"]: r["messages"] for r in got} == want


def test_verdicts_side_by_side(spark, base, msgs):
    pairs, gain, specs = Counter(), Counter(), Counter()
    for m in msgs:
        strict, (coercing, values) = oracle.verdict(m["value"])[0], oracle.verdict(m["value"], "coercing")
        pairs[(strict or "accepted", coercing or "accepted")] += 1
        specs[(m["msg_id"], strict)] += 1
        if strict and not coercing:
            gain[(m["msg_id"], m["value"], values[0])] += 1
    assert {tuple(r)[:2]: r["messages"] for r in batch.policy_transition_matrix(spark, base).collect()} == pairs
    assert _bag(batch.coercion_gain(spark, base).collect()) == gain
    assert _bag(batch.validate_declared_schema(spark, base).collect()) == specs


def test_route_dispositions(spark, base, msgs):
    rules = {r["reason"]: r["disposition"] for r in batch.read_table(spark, base, "disposition_rules").where("rule_set = 'reference_strict'").collect()}
    reasons = [(m["msg_id"], oracle.verdict(m["value"])[0]) for m in msgs]
    want = _bag((i, reason, rules.get(reason, "accept")) for i, reason in reasons)
    assert _bag(batch.route_dispositions(spark, base).collect()) == want
