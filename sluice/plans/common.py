"""Shared building blocks of the jobs: landed scans and the archive derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import documents as D
from sluice.operators.merge import merge_form_fields, merge_instances, merge_tasks
from sluice.session import configure
from sluice.sources.details import parse_detail_responses
from sluice.sources.landed import read_landed

# Landed tables whose rows may repeat as exact copies of one key.
COPY_KEYS = {
    "process_template": ("corp_id", "process_code"),
    "backfill_cursor": ("corp_id", "process_code", "window_start", "window_end"),
    "stream_records": ("topic", "partition", "offset"),
}


def landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan a landed table; tables that may hold copies of a key keep one per key."""
    configure(spark)
    df = read_landed(spark, folder, name)
    if name in COPY_KEYS:
        df = df.dropDuplicates(list(COPY_KEYS[name]))
    return df


def as_of_literal(as_of: str):
    return F.to_timestamp(F.lit(as_of))


def parsed_details(spark: SparkSession, folder: str) -> DataFrame:
    return parse_detail_responses(landed(spark, folder, "detail_responses"))


def normalized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid landed document, flattened, with its width verdict."""
    return D.normalize_documents(D.valid_documents(parsed_details(spark, folder)))


def archived_instances(spark: SparkSession, folder: str, documents: DataFrame | None = None) -> DataFrame:
    """The instance table: all accepted document changes folded in seq order.

    A job that builds several tables gives them the same computed ``documents``, so that each body is parsed once.
    """
    return merge_instances(None, D.instance_changes(documents if documents is not None else normalized_documents(spark, folder)))


def archived_tasks(spark: SparkSession, folder: str, documents: DataFrame | None = None) -> DataFrame:
    return merge_tasks(None, D.task_changes(documents if documents is not None else normalized_documents(spark, folder)))


def archived_fields(spark: SparkSession, folder: str, documents: DataFrame | None = None) -> DataFrame:
    return merge_form_fields(None, D.field_changes(documents if documents is not None else normalized_documents(spark, folder)))
