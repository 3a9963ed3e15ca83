"""Jobs over landed approval documents: classify, validate, flatten, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import documents as D
from sluice.plans.common import landed, normalized_documents, parsed_details
from sluice.plans.stored_tables import merged_table
from sluice.sources.details import read_instance_details as _read_instance_details
from sluice.sources.store import replaced


def read_instance_details(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each landed fetch as a document, API error, transport error or unreadable."""
    return _read_instance_details(landed(spark, folder, "detail_responses"))


def validate_details(spark: SparkSession, folder: str) -> DataFrame:
    """Check every readable document against the document schema."""
    return D.validate_details(parsed_details(spark, folder)).select(
        "seq", "corp_id", "process_instance_id", "reject_reason")


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Creation and finish times of every valid document, raw and parsed to UTC."""
    return normalized_documents(spark, folder).select(
        "seq", "create_time_text", "create_time", "finish_time_text", "finish_time")


def normalize_instances(spark: SparkSession, folder: str) -> DataFrame:
    """One instance change row per valid document."""
    return normalized_documents(spark, folder).select(
        "seq", "corp_id", "process_instance_id", "process_code", "title", "status", "result",
        "originator_user_id", "originator_user_name", "originator_dept_id", "originator_dept_name",
        "create_time", "finish_time", "last_event_time")


def normalize_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """One task change row per task element of each valid document."""
    return D.task_changes(normalized_documents(spark, folder), accepted_only=False).select(
        "seq", F.col("pos").cast("int"), "corp_id", "process_instance_id", "task_id",
        F.col("task_order").cast("int"), "activity_id", "node_name", "status", "result", "approver_user_id",
        "approver_user_name", "approver_dept_id", "approver_dept_name", "start_time", "end_time", "remark")


def extract_form_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Form-field definitions of every valid document, keyed by template."""
    return D.field_changes(normalized_documents(spark, folder), accepted_only=False).select(
        "seq", F.col("pos").cast("int"), "corp_id", "process_code", "field_id", "field_name", "field_type")


def quarantine_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the changes that break column widths: whole documents and single fields.

    They replace table ``quarantine`` of the store at ``target``; without one, a new store is made.
    """
    return replaced("quarantine", D.quarantine_rows(normalized_documents(spark, folder)), ["seq"], target)


def retain_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The original JSON of every valid document, task and form value."""
    return D.retain_payloads(D.valid_documents(parsed_details(spark, folder)))


def merge_instances(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The stored instance table after folding all accepted document changes into it.

    The store at ``target`` goes on from what it holds; without one, a new store is made.
    """
    return merged_table(spark, folder, "instances", target).select(
        "corp_id", "process_instance_id", "process_code", "title", "status", "result", "originator_user_id",
        "originator_user_name", "originator_dept_id", "originator_dept_name", "create_time", "finish_time",
        "last_event_time", "deleted_at", "created_at", "updated_at")


def merge_tasks(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The stored task table after folding all accepted task changes into it."""
    return merged_table(spark, folder, "tasks", target).select(
        "corp_id", "process_instance_id", "task_id", F.col("task_order").cast("int"), "activity_id", "node_name",
        "status", "result", "approver_user_id", "approver_user_name", "approver_dept_id", "approver_dept_name",
        "start_time", "end_time", "remark", "created_at", "updated_at")


def merge_form_fields(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Each template's stored form-field catalog."""
    return merged_table(spark, folder, "fields", target).select(
        "corp_id", "process_code", "field_id", "field_name", "field_type",
        F.coalesce("is_deleted", F.lit(False)).alias("is_deleted"), "created_at", "updated_at")
