"""Template reconciliation, webhook screening and busy units on small hand-written rows."""

from __future__ import annotations

import base64
import hashlib
import hmac
from datetime import datetime

from pyspark.sql import functions as F

from sluice.operators import backfill, templates
from tests.frames import rows_of

CATALOG = ("corp_id string, process_code string, name string, enabled boolean, is_deleted boolean, remark string, "
           "last_sync_at timestamp, created_at timestamp, updated_at timestamp")
OLD, NOW = "2026-01-01 00:00:00", "2026-02-01 00:00:00"


def test_reconcile_templates(spark):
    old = datetime.fromisoformat(OLD)
    stored = spark.createDataFrame([("c", code, name, False, False, "r", None, old, old) for code, name in
                                    (("same", "S"), ("renamed", "R"), ("blank", "B"), ("gone", "G"))]
                                   + [("unlisted", "x", "X", True, False, None, None, old, old)], CATALOG)
    remote = spark.createDataFrame([("c", "same", "S"), ("c", "renamed", "R2"), ("c", "blank", ""), ("c", "new", "N")],
                                   "corp_id string, process_code string, remote_name string")
    listed = spark.createDataFrame([("c",)], "corp_id string")
    got = templates.reconcile_templates(stored, remote, listed, F.lit(NOW).cast("timestamp"))
    old, now = f"{OLD}.000000", f"{NOW}.000000"
    assert rows_of(got, ["process_code", "name", "enabled", "is_deleted", "action", "created_at", "updated_at"]) == [
        ("blank", "B", False, False, "unchanged", old, old), ("gone", "G", False, True, "deleted", old, now),
        ("new", "N", True, False, "inserted", now, now), ("renamed", "R2", False, False, "renamed", old, now),
        ("same", "S", False, False, "unchanged", old, old), ("x", "X", True, False, "untouched", old, old)]


def test_exclude_busy_units(spark):
    """A cursor that has run for less than 24 hours keeps its template out; an older one does not."""
    start, end = datetime(2026, 1, 1), datetime(2026, 1, 8)
    units = spark.createDataFrame([("c", code, start, end) for code in "abc"],
                                  "corp_id string, process_code string, window_start timestamp, window_end timestamp")
    ledger = spark.createDataFrame([("c", "a", start, end, "running", datetime(2026, 1, 31, 12)), ("c", "b", start, end, "running", datetime(2026, 1, 30)),
                                    ("c", "c", start, end, "failed", datetime(2026, 1, 31, 12))],
                                   units.schema.simpleString()[7:-1].replace(":", " ") + ", status string, created_at timestamp")
    running = backfill.running_cursors(ledger, F.lit(NOW).cast("timestamp"))
    assert rows_of(running, ["process_code"]) == [("a",)]
    assert rows_of(backfill.exclude_busy_units(units, running), ["process_code"]) == [("b",), ("c",)]
