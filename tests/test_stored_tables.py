"""Stored tables after several batches equal those of one batch; a batch leaves other buckets alone."""

from __future__ import annotations

import pytest
from sluice.plans import archive_tables
from sluice.session import materialize
from sluice.sources.listings import read_user_profiles


def test_archive_tables_share_parsed_documents(spark, small):
    tables = archive_tables.archive_tables(spark, small, "2026-07-01 00:00:00")
    read = [set(tables[name].inputFiles()) for name in ("approval_instance", "approval_task", "form_field")]
    assert read[0] and read[0] == read[1] == read[2]
    assert not any("detail_responses" in file for file in read[0])
