"""Account views on small rows built here, with ties, copies and near-equal names."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from sluice.operators import accounts
from sluice.sinks.compact import compact
from sluice.sinks.merged import MergedTable

T0 = dt.datetime(2026, 5, 4, 12, 0, 0)
ROWS = "msg_id long, publish_time timestamp, id int, name string, surname string"
DEST = "id int, name string, surname string"


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_newest_state_and_ties(spark):
    rows = spark.createDataFrame(
        [
            (1, T0, 7, "Ann", "Lee"),
            (3, T0, 7, "Anne", "Lee"),  # same time, greater message id wins
            (2, T0 - dt.timedelta(hours=1), 7, "Old", "Lee"),
            (4, T0, 8, "Bo", "Kim"),
            (4, T0, 8, "Bo", "Kim"),  # a redelivered copy is not a tie
            (5, T0 + dt.timedelta(days=1), 9, "", ""),
        ],
        ROWS,
    )
    latest = {r["id"]: (r["name"], r["msg_id"]) for r in accounts.latest_state(rows).collect()}
    assert latest == {7: ("Anne", 3), 8: ("Bo", 4), 9: ("", 5)}
    ties = [tuple(r) for r in accounts.newest_ties(rows).collect()]
    assert ties == [(7, T0, 2)]


def test_changes_new_and_merge(spark, workdir):
    rows = spark.createDataFrame(
        [
            (1, T0, 1, "Ann", "Lee"),
            (2, T0, 2, "bo", "Kim"),
            (3, T0, 3, "Cy", "Park "),
            (4, T0, 4, "Di", "Ng"),
        ],
        ROWS,
    )
    dest = spark.createDataFrame(
        [(1, "Ann", "Lee"), (1, "Ann", "Lee"), (2, "Bo", "Kim"), (3, "Cy", "Park"), (5, "Ed", "Fox"), (5, "Ed", "Fox")],
        DEST,
    )
    latest = accounts.latest_state(rows)
    changes = {tuple(r) for r in accounts.account_changes(latest, dest).collect()}
    assert changes == {(2, "bo", "Kim"), (3, "Cy", "Park ")}
    new = {(r["id"], r["messages"]) for r in accounts.new_accounts(rows, dest).collect()}
    assert new == {(4, 1)}
    table = MergedTable(f"{workdir}/table", buckets=3)
    table.fill(dest)
    table.merge(latest, "first")
    merged = _bag(table.read(spark).select("id", "name", "surname"))
    assert merged == Counter(
        {(1, "Ann", "Lee"): 1, (2, "bo", "Kim"): 1, (3, "Cy", "Park "): 1, (4, "Di", "Ng"): 1, (5, "Ed", "Fox"): 2}
    )
    dups = {tuple(r) for r in accounts.duplicates(dest).collect()}
    assert dups == {(1, "Ann", "Lee", 2), (5, "Ed", "Fox", 2)}


def test_hot_account_is_combined_before_the_shuffle(spark):
    hot = [(i, T0 + dt.timedelta(seconds=i), 4242, f"n{i % 3}", "S") for i in range(3000)]
    rows = spark.createDataFrame(hot + [(9999, T0, 1, "A", "B")], ROWS).repartition(8)
    plan = accounts.latest_state(rows)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    got = {r["id"]: r["name"] for r in accounts.latest_state(rows).collect()}
    assert got == {4242: "n2", 1: "A"}
    per = {r["id"]: (r["messages"], r["surnames"]) for r in accounts.accepted_per_account(rows).collect()}
    assert per == {4242: (3000, 1), 1: (1, 1)}


def test_compact_spreads_a_popular_account(spark, workdir):
    ids = [7] * 3000 + list(range(1000)) + [None] * 5
    rows = spark.createDataFrame([(i, "n", "s") for i in ids], DEST).repartition(20)
    got = compact(rows, f"{workdir}/table", 4).collect()
    held = Counter(r["file"] for r in got)
    assert Counter(r["id"] for r in got) == Counter(ids)
    assert len(held) == 4 and max(held.values()) <= 1.5 * len(ids) / 4
    assert {r["file"] for r in got if r["id"] is None} == {0}
    assert compact(rows.limit(0), f"{workdir}/none", 4).count() == 0
