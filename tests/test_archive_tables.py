"""Jobs that build several archive tables from one reading of the topic."""

from __future__ import annotations

from dataclasses import replace

from sluice.plans import common
from sluice.plans.archive_tables import write_archive_tables
from sluice.sources.tables import ARCHIVE_SCHEMAS, scan_table
from tests.frames import rows_of


def test_writing_reads_the_topic_once_and_replaces_tables(spark, small, tmp_path, monkeypatch):
    read, scan = [], common.read_landed
    monkeypatch.setattr(common, "read_landed", lambda spark, folder, name: read.append(name) or scan(spark, folder, name))
    target = str(tmp_path / "archive")
    counts = [rows_of(write_archive_tables(spark, small, "2026-07-01 00:00:00", target)) for _ in range(2)]
    assert read.count("stream_records") == 2  # once for each run
    assert counts[0] == counts[1] == sorted((name, scan_table(spark, target, name).count()) for name in ARCHIVE_SCHEMAS)
