"""Backfill jobs: scope, window assignment, ledger maintenance and the repair run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators import backfill as B
from sluice.operators import documents as D
from sluice.operators.merge import merge_instances
from sluice.plans.common import archived_instances, as_of_literal, landed, parsed_details
from sluice.sources.listings import read_instance_id_pages as _read_pages


def read_instance_id_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Instance ids listed per backfill window, up to and including the terminal page."""
    rows, _ = _read_pages(landed(spark, folder, "id_page_responses"))
    return rows


def units(spark: SparkSession, folder: str, start: str, end: str, chunk_days: int = 7, corp_id: str | None = None,
          process_code: str | None = None) -> DataFrame:
    return B.backfill_scope(landed(spark, folder, "corp_config"), landed(spark, folder, "process_template"),
                            as_of_literal(start), as_of_literal(end), chunk_days, corp_id, process_code)


def backfill_scope(spark: SparkSession, folder: str, start: str, end: str, chunk_days: int = 7) -> DataFrame:
    """Backfill units from ``start`` to ``end``: active tenants x enabled templates x windows."""
    return units(spark, folder, start, end, chunk_days).select(*B.WINDOW)


def instances_in_windows(spark: SparkSession, folder: str, start: str, end: str, chunk_days: int = 7) -> DataFrame:
    """Archived instances assigned to the backfill window holding their creation time."""
    return B.instances_in_windows(archived_instances(spark, folder), units(spark, folder, start, end, chunk_days),
                                  as_of_literal(start), chunk_days)


def running_cursors(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """The newest live running cursor per template."""
    return B.running_cursors(landed(spark, folder, "backfill_cursor"), as_of_literal(as_of))


def exclude_busy_units(spark: SparkSession, folder: str, start: str, end: str, as_of: str) -> DataFrame:
    """Backfill units of templates without a live running cursor."""
    running = B.running_cursors(landed(spark, folder, "backfill_cursor"), as_of_literal(as_of))
    return B.exclude_busy_units(units(spark, folder, start, end), running).select(*B.WINDOW)


def expire_stale_cursors(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """The ledger with stale running cursors failed."""
    return B.expire_stale_cursors(landed(spark, folder, "backfill_cursor"), as_of_literal(as_of)).select(
        *B.WINDOW, "status", "expired")


def retry_failed_windows(ledger: DataFrame, as_of) -> DataFrame:
    """Updates that reopen every failed window at ``as_of`` and then complete it."""
    failed = ledger.filter(F.col("status") == "failed")
    opens = failed.select(*B.WINDOW, F.lit(1).alias("seq"), F.lit("open").alias("kind"), as_of.alias("at"),
                          F.lit(None).cast("string").alias("status"), F.lit(None).cast("int").alias("cursor_offset"),
                          F.lit(None).cast("int").alias("processed_count"),
                          F.lit(None).cast("timestamp").alias("finished_at"),
                          F.lit(None).cast("string").alias("error_message"))
    done = failed.select(*B.WINDOW, F.lit(2).alias("seq"), F.lit("progress").alias("kind"), as_of.alias("at"),
                         F.lit("completed").alias("status"), "cursor_offset",
                         F.lit(None).cast("int").alias("processed_count"),
                         F.lit(None).cast("timestamp").alias("finished_at"),
                         F.lit(None).cast("string").alias("error_message"))
    return opens.unionByName(done)


def merge_backfill_ledger(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """The ledger after reopening and completing every failed window."""
    ledger = landed(spark, folder, "backfill_cursor")
    return B.merge_backfill_ledger(ledger, retry_failed_windows(ledger, as_of_literal(as_of))).select(
        *B.WINDOW, "status", F.col("cursor_offset").cast("int"), F.col("processed_count").cast("int"), "started_at",
        "finished_at", "error_message", "created_at")


def listed_documents(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Listed ids with their latest detail fetch, and the normalized documents."""
    rows, bounds = _read_pages(landed(spark, folder, "id_page_responses"))
    details = parsed_details(spark, folder)
    latest = details.groupBy("corp_id", "process_instance_id").agg(F.max("seq").alias("seq"))
    normalized = D.normalize_documents(D.valid_documents(details))
    listed = rows.join(latest, ["corp_id", "process_instance_id"], "left")
    return listed, bounds, normalized


def backfill_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Archived and failed instance counts per window, per template and overall."""
    listed, bounds, normalized = listed_documents(spark, folder)
    accepted = normalized.filter(~F.col("document_rejected")).select("seq", F.lit(True).alias("_ok"))
    outcomes = (listed.join(accepted, "seq", "left")
                .withColumn("archived", F.coalesce("_ok", F.lit(False))))
    return B.backfill_totals(bounds, outcomes)


def run_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The instances a full backfill archives: each listed id's latest document, merged."""
    listed, _, normalized = listed_documents(spark, folder)
    seqs = listed.select("seq").filter(F.col("seq").isNotNull()).distinct()
    docs = normalized.join(seqs, "seq", "left_semi")
    return merge_instances(None, D.instance_changes(docs)).select(
        "corp_id", "process_instance_id", "process_code", "status", "title", "create_time", "finish_time")


def cursor_history(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    """Each template's latest backfill windows, newest first."""
    w = Window.partitionBy(*B.TEMPLATE).orderBy(F.col("window_start").desc(), F.col("window_end").desc())
    return (landed(spark, folder, "backfill_cursor").withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= limit)
            .select(*B.WINDOW, "status", "rank"))


# DuckDB statements over the landed tables that state what the jobs return as of 2026-07-01.
CURSOR_HISTORY_SQL = """
SELECT * FROM (
  SELECT corp_id, process_code, window_start, window_end, status,
         CAST(row_number() OVER (PARTITION BY corp_id, process_code
                                 ORDER BY window_start DESC, window_end DESC) AS INTEGER) AS rank
  FROM (SELECT DISTINCT * FROM backfill_cursor)) WHERE rank <= 50
"""

RUNNING_CURSORS_SQL = """
SELECT corp_id, process_code, window_start, window_end, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY corp_id, process_code
                               ORDER BY created_at DESC, window_start DESC) AS r
  FROM (SELECT DISTINCT * FROM backfill_cursor)
  WHERE status = 'running' AND created_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL '24 hours')
WHERE r = 1
"""

EXPIRE_STALE_CURSORS_SQL = """
WITH l AS (SELECT DISTINCT * FROM backfill_cursor),
fresh AS (SELECT DISTINCT corp_id, process_code FROM l
          WHERE status = 'running' AND created_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL '24 hours'),
marked AS (
  SELECT l.*, (l.status = 'running'
               AND l.created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL '24 hours'
               AND f.corp_id IS NULL) AS expired
  FROM l LEFT JOIN fresh f ON f.corp_id = l.corp_id AND f.process_code = l.process_code)
SELECT corp_id, process_code, window_start, window_end,
       CASE WHEN expired THEN 'failed' ELSE status END AS status, expired
FROM marked
"""

# The units of one half-year: active tenants' enabled, undeleted templates
# times seven-day windows from 2026-01-01 to 2026-07-01, the last one clipped.
BACKFILL_SCOPE_SQL = """
SELECT DISTINCT t.corp_id, t.process_code, w.window_start,
       least(w.window_start + INTERVAL 7 DAY, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS window_end
FROM process_template t
JOIN corp_config c ON c.corp_id = t.corp_id AND c.is_active
CROSS JOIN (SELECT unnest(generate_series(TIMESTAMPTZ '2026-01-01 00:00:00+00',
                                          TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 1 MICROSECOND,
                                          INTERVAL 7 DAY)) AS window_start) w
WHERE t.enabled AND NOT t.is_deleted
"""
