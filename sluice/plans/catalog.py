"""Jobs over the template catalog and its remote listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators import templates as T
from sluice.plans.common import as_of_literal, landed
from sluice.sources.listings import read_template_listing as _read_template_listing
from sluice.sources.listings import remote_templates


def read_template_listing(spark: SparkSession, folder: str) -> DataFrame:
    """One row per template named in a successful listing."""
    return _read_template_listing(landed(spark, folder, "template_responses")).select(
        "seq", "pos", "corp_id", "fetched_at", "process_code", "name")


def merge_templates(spark: SparkSession, folder: str) -> DataFrame:
    """The stored catalog after upserting every listed template."""
    items = _read_template_listing(landed(spark, folder, "template_responses"))
    return T.merge_templates(landed(spark, folder, "process_template"), items).select(
        "corp_id", "process_code", "name", "enabled", "is_deleted", "remark", "last_sync_at", "created_at",
        "updated_at")


def reconciled_catalog(spark: SparkSession, folder: str, as_of: str, revive: bool = False) -> DataFrame:
    """The catalog table after reconciliation, with the action taken on each template."""
    remote, listed = remote_templates(landed(spark, folder, "template_responses"))
    return T.reconcile_templates(landed(spark, folder, "process_template"), remote, listed, as_of_literal(as_of), revive=revive)


def reconcile_templates(spark: SparkSession, folder: str, as_of: str, revive: bool = False) -> DataFrame:
    """Reconcile the catalog with each tenant's latest successful listing."""
    return reconciled_catalog(spark, folder, as_of, revive).select(
        "corp_id", "process_code", "name", "enabled", "is_deleted", "action", "updated_at")


def merge_template_names(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Insert and rename templates from the latest listings, never deleting."""
    remote, listed = remote_templates(landed(spark, folder, "template_responses"))
    return T.reconcile_templates(landed(spark, folder, "process_template"), remote, listed,
                                 as_of_literal(as_of), delete_missing=False).select(
        "corp_id", "process_code", "name", "enabled", "is_deleted", "action")


def fill_template_names(spark: SparkSession, folder: str) -> DataFrame:
    """Stored templates with missing names filled from the latest listing."""
    remote, _ = remote_templates(landed(spark, folder, "template_responses"))
    return T.fill_template_names(landed(spark, folder, "process_template"), remote).select(
        "corp_id", "process_code", "name", "filled")


def soft_delete(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Soft-delete stored templates missing from their tenant's latest successful listing."""
    templates = landed(spark, folder, "process_template")
    remote, listed = remote_templates(landed(spark, folder, "template_responses"))
    keys = (templates.join(listed.select("corp_id"), "corp_id", "left_semi")
            .join(remote, T.TEMPLATE_KEY, "left_anti"))
    return T.soft_delete_templates(templates, keys, as_of_literal(as_of)).select(
        "corp_id", "process_code", "is_deleted", "updated_at")


def update_templates(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Stamp the backfill sync time on templates that have ledger rows."""
    return T.stamp_last_sync(landed(spark, folder, "process_template"), landed(spark, folder, "backfill_cursor"),
                             as_of_literal(as_of)).select("corp_id", "process_code", "last_sync_at", "updated_at")


def list_templates(spark: SparkSession, folder: str, enabled_only: bool = True) -> DataFrame:
    """A tenant's templates ranked by code, all or only enabled and undeleted ones."""
    t = landed(spark, folder, "process_template")
    if enabled_only:
        t = t.filter(F.col("enabled") & ~F.col("is_deleted"))
    w = Window.partitionBy("corp_id").orderBy("process_code")
    return t.select("corp_id", "process_code", "name", F.row_number().over(w).cast("int").alias("rank"))


# DuckDB statements over the landed tables that state what the jobs return as of 2026-07-01.
LIST_TEMPLATES_SQL = """
SELECT corp_id, process_code, name,
       CAST(row_number() OVER (PARTITION BY corp_id ORDER BY process_code) AS INTEGER) AS rank
FROM (SELECT DISTINCT * FROM process_template) WHERE enabled AND NOT is_deleted
"""

UPDATE_TEMPLATES_SQL = """
SELECT t.corp_id, t.process_code,
       CASE WHEN s.corp_id IS NOT NULL THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' ELSE t.last_sync_at END AS last_sync_at,
       CASE WHEN s.corp_id IS NOT NULL THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' ELSE t.updated_at END AS updated_at
FROM (SELECT DISTINCT * FROM process_template) t
LEFT JOIN (SELECT DISTINCT corp_id, process_code FROM backfill_cursor) s
  ON s.corp_id = t.corp_id AND s.process_code = t.process_code
"""
