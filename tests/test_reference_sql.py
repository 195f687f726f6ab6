"""Jobs whose result plain SQL states exactly, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import duckdb
import pytest

from sluice.plans import batch, reference_sql, streams

PAIRS = [
    (batch.destination_duplicates, reference_sql.DESTINATION_DUPLICATES),
    (batch.dedupe_redeliveries, reference_sql.DEDUPE_REDELIVERIES),
    (batch.publisher_retry_report, reference_sql.PUBLISHER_RETRY_REPORT),
    (batch.check_valid_utf8, reference_sql.CHECK_VALID_UTF8),
    (batch.redelivery_counts, reference_sql.REDELIVERY_COUNTS),
    (streams.source_messages, reference_sql.SOURCE_MESSAGES),
    (streams.sink_schema_check, reference_sql.SINK_SCHEMA_CHECK),
]


def _plain(row):
    out = []
    for v in row:
        if isinstance(v, datetime.datetime) and v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_equals_sql(spark, folder, job, sql):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    base = os.path.join(root, folder)
    con = duckdb.connect()
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    got = Counter(_plain(r) for r in job(spark, base).collect())
    want = Counter(_plain(r) for r in con.execute(sql).fetchall())
    assert got == want
