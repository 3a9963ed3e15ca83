"""Queries that SQL can state exactly, compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from sluice.plans import backfill, catalog, reads
from tests.frames import rows_of, rows_of_pandas

NOW = {"as_of": "2026-07-01 00:00:00"}
CASES = [
    (reads.active_tenants, reads.ACTIVE_TENANTS_SQL, {}),
    (reads.latest_tenant, reads.LATEST_TENANT_SQL, {}),
    (reads.event_stats, reads.EVENT_STATS_SQL, {}),
    (reads.pending_events, reads.PENDING_EVENTS_SQL, {}),
    (reads.failed_events, reads.FAILED_EVENTS_SQL, {}),
    (reads.recent_events, reads.RECENT_EVENTS_SQL, {}),
    (reads.purge_event_log, reads.PURGE_EVENT_LOG_SQL, {"as_of": "2026-05-01 00:00:00"}),
    (catalog.list_templates, catalog.LIST_TEMPLATES_SQL, {}),
    (catalog.update_templates, catalog.UPDATE_TEMPLATES_SQL, NOW),
    (backfill.cursor_history, backfill.CURSOR_HISTORY_SQL, {}),
    (backfill.running_cursors, backfill.RUNNING_CURSORS_SQL, NOW),
    (backfill.expire_stale_cursors, backfill.EXPIRE_STALE_CURSORS_SQL, NOW),
    (backfill.backfill_scope, backfill.BACKFILL_SCOPE_SQL, {"start": "2026-01-01 00:00:00", "end": "2026-07-01 00:00:00"}),
]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,arguments", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder_name, query, sql, arguments):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} table set")
    got = query(spark, folder, **arguments)
    expected = _duck(folder).execute(sql).df()
    assert sorted(expected.columns) == sorted(got.columns)
    cols = sorted(got.columns)
    assert rows_of(got, cols) == rows_of_pandas(expected, cols)
