"""Reads over the archive: counts, pages, timelines, searches and log reports.

Ordered reports carry a ``rank`` column.  Global top-k lists are cut with
``orderBy().limit()`` (each task keeps its own top k before one small merge)
and ranked afterwards, so no window ever spans a whole table.  Per-key ranks
use a window with a rank filter, which Spark turns into a per-partition limit
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.operators import documents as D
from sluice.plans.common import archived_fields, archived_instances, archived_tasks, as_of_literal, landed

LOG_STATUSES = ("pending", "processing", "success", "failed")


def _top(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def event_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Logged events per tenant by status, zero-filled; skipped ones are left out."""
    log = landed(spark, folder, "event_log")
    counts = [F.count_if(F.col("status") == s).alias(s) for s in LOG_STATUSES]
    out = log.groupBy("corp_id").agg(*counts)
    return out.withColumn("total", sum((F.col(s) for s in LOG_STATUSES), F.lit(0)).cast("long"))


def pending_events(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """The oldest pending events across tenants."""
    log = landed(spark, folder, "event_log").filter(F.col("status") == "pending")
    return _top(log, [F.col("received_at").asc(), F.col("seq").asc()], limit).select(
        "seq", "corp_id", "event_id", "received_at", "rank")


def failed_events(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """The newest failed events across tenants, with their errors."""
    log = landed(spark, folder, "event_log").filter(F.col("status") == "failed")
    return _top(log, [F.col("received_at").desc(), F.col("seq").desc()], limit).select(
        "seq", "corp_id", "event_id", "received_at", "error_message", "rank")


def recent_events(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """The last events entered into the log."""
    return _top(landed(spark, folder, "event_log"), [F.col("seq").desc()], limit).select(
        "seq", "corp_id", "status", "rank")


def purge_event_log(spark: SparkSession, folder: str, as_of: str, days: int = 90) -> DataFrame:
    """The log without successful events that are more than ``days`` older than ``as_of``."""
    return purged_log(landed(spark, folder, "event_log"), as_of_literal(as_of), days).select(
        "seq", "corp_id", "status", "received_at")


def purged_log(log: DataFrame, as_of: Column, days: int = 90) -> DataFrame:
    cutoff = as_of - F.make_dt_interval(F.lit(days))
    remove = (F.col("status") == "success") & (F.col("received_at") < cutoff)
    return log.filter(~F.coalesce(remove, F.lit(False)))


def purge_report(log: DataFrame, as_of: Column, days: int = 90) -> DataFrame:
    """One row: how many log rows a purge removes."""
    cutoff = as_of - F.make_dt_interval(F.lit(days))
    return log.agg(F.count_if((F.col("status") == "success") & (F.col("received_at") < cutoff))
                   .alias("removed_count"))


def active_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Active tenants, oldest first."""
    w = Window.orderBy(F.col("created_at").asc(), F.col("corp_id").asc())
    # The tenant registry holds one row per tenant, a small table.
    return (landed(spark, folder, "corp_config").filter(F.col("is_active"))
            .select("corp_id", "corp_name", F.row_number().over(w).cast("int").alias("rank")))


def latest_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently created active tenant (a NULL creation time counts as latest)."""
    return (landed(spark, folder, "corp_config").filter(F.col("is_active"))
            .orderBy(F.col("created_at").desc_nulls_first(), F.col("corp_id").desc()).limit(1)
            .select("corp_id", "corp_name", "created_at"))


def count_instances(spark: SparkSession, folder: str) -> DataFrame:
    """Live instances per tenant and template."""
    return (archived_instances(spark, folder).filter(F.col("deleted_at").isNull())
            .groupBy("corp_id", "process_code").agg(F.count("*").alias("instances")))


def archive_size(spark: SparkSession, folder: str) -> DataFrame:
    """All archived instances and the tenants that hold them."""
    return archived_instances(spark, folder).agg(F.count("*").alias("instances"),
                                                 F.count_distinct("corp_id").alias("tenants"))


def page_instances(spark: SparkSession, folder: str, limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of each template's instances, newest first with unknown creation times first."""
    w = Window.partitionBy("corp_id", "process_code").orderBy(F.col("create_time").desc_nulls_first(),
                                                              F.col("process_instance_id").asc())
    ranked = archived_instances(spark, folder).withColumn("rank", F.row_number().over(w).cast("int"))
    return (ranked.filter((F.col("rank") > offset) & (F.col("rank") <= offset + limit))
            .select("corp_id", "process_code", "process_instance_id", "create_time", "rank"))


def task_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each instance's tasks in order, tasks without an order last."""
    w = Window.partitionBy("corp_id", "process_instance_id").orderBy(
        F.col("task_order").asc_nulls_last(), F.col("created_at").asc(), F.col("task_id").asc())
    return archived_tasks(spark, folder).select(
        "corp_id", "process_instance_id", "task_id", F.col("task_order").cast("int"),
        F.row_number().over(w).cast("int").alias("rank"))


def list_form_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each template's live form fields ranked by field id."""
    w = Window.partitionBy("corp_id", "process_code").orderBy("field_id")
    return (archived_fields(spark, folder).filter(~F.col("is_deleted"))
            .select("corp_id", "process_code", "field_id", "field_name", "field_type",
                    F.row_number().over(w).cast("int").alias("rank")))


def search_form_values(spark: SparkSession, folder: str, field_name: str = "结束时间",
                       value: str = "2026-01-20") -> DataFrame:
    """Instances whose form holds a component with this exact name and value."""
    hit = F.exists("form_component_values",
                   lambda f: F.coalesce((f["name"] == F.lit(field_name)) & (f["value"] == F.lit(value)),
                                        F.lit(False)))
    return (archived_instances(spark, folder).filter(hit)
            .select("corp_id", "process_instance_id", "process_code"))


def reprocess_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Instance, task and field rows rebuilt from each instance's stored raw document."""
    inst = archived_instances(spark, folder).filter(F.col("raw_payload").isNotNull())
    docs = inst.select(F.lit(None).cast("long").alias("seq"), "corp_id",
                       F.col("last_event_time").alias("fetched_at"), "process_instance_id", "process_code",
                       J.parse(F.col("raw_payload")).alias("doc"))
    rebuilt = D.normalize_documents(docs)
    return rebuilt.select(
        "corp_id", F.col("request_instance_id").alias("process_instance_id"), "status", "title",
        F.size("tasks").cast("long").alias("task_count"),
        F.size(F.filter("form_values", lambda f: F.coalesce(f["id"] != "", F.lit(False)))).cast("long")
        .alias("field_count"))


# DuckDB statements over the landed tables that state what the reports return.
ACTIVE_TENANTS_SQL = """
SELECT corp_id, corp_name,
       CAST(row_number() OVER (ORDER BY created_at ASC NULLS FIRST, corp_id) AS INTEGER) AS rank
FROM corp_config WHERE is_active
"""

LATEST_TENANT_SQL = """
SELECT corp_id, corp_name, created_at FROM corp_config WHERE is_active
ORDER BY created_at DESC NULLS FIRST, corp_id DESC LIMIT 1
"""

EVENT_STATS_SQL = """
SELECT corp_id,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'processing') AS processing,
       count(*) FILTER (WHERE status = 'success') AS success,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status IN ('pending', 'processing', 'success', 'failed')) AS total
FROM event_log GROUP BY corp_id
"""

PENDING_EVENTS_SQL = """
SELECT * FROM (
  SELECT seq, corp_id, event_id, received_at,
         CAST(row_number() OVER (ORDER BY received_at, seq) AS INTEGER) AS rank
  FROM event_log WHERE status = 'pending') WHERE rank <= 100
"""

FAILED_EVENTS_SQL = """
SELECT * FROM (
  SELECT seq, corp_id, event_id, received_at, error_message,
         CAST(row_number() OVER (ORDER BY received_at DESC, seq DESC) AS INTEGER) AS rank
  FROM event_log WHERE status = 'failed') WHERE rank <= 100
"""

RECENT_EVENTS_SQL = """
SELECT * FROM (
  SELECT seq, corp_id, status, CAST(row_number() OVER (ORDER BY seq DESC) AS INTEGER) AS rank
  FROM event_log) WHERE rank <= 10
"""

# As of 2026-05-01, with 90 days of retention.
PURGE_EVENT_LOG_SQL = """
SELECT seq, corp_id, status, received_at FROM event_log
WHERE NOT (status = 'success' AND received_at < TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL '2160 hours')
"""


def weekly_activity(instances: DataFrame) -> DataFrame:
    """Approvals started and finished per tenant, template and week (weeks start on Monday, UTC).

    Each live instance contributes a start in its creation week and, once
    finished, a finish in its finishing week; both are summed in one
    aggregation, partial before the shuffle, so a busy template costs one
    partial row per task.
    """
    live = instances.filter(F.col("deleted_at").isNull())
    events = live.select("corp_id", "process_code", F.explode(F.array(
        F.struct(F.date_trunc("week", "create_time").alias("week_start"), F.lit(1).alias("started"),
                 F.lit(0).alias("finished")),
        F.struct(F.date_trunc("week", "finish_time").alias("week_start"), F.lit(0).alias("started"),
                 F.lit(1).alias("finished")))).alias("e"))
    return (events.filter(F.col("e.week_start").isNotNull())
            .groupBy("corp_id", "process_code", F.col("e.week_start").alias("week_start"))
            .agg(F.sum("e.started").cast("long").alias("started"), F.sum("e.finished").cast("long").alias("finished")))


def template_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly approvals started and finished per tenant and template in the archive."""
    return weekly_activity(archived_instances(spark, folder))
