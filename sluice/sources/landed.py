"""Readers for landed tables: raw API responses, topic records and stored state.

Every table is read with an explicit schema, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _TS, _L, _I, _B = T.StringType(), T.TimestampType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LANDED_SCHEMAS: dict[str, T.StructType] = {
    "corp_config": _schema(("corp_id", _S), ("corp_name", _S), ("is_active", _B),
                           ("created_at", _TS), ("updated_at", _TS)),
    "process_template": _schema(("corp_id", _S), ("process_code", _S), ("name", _S), ("enabled", _B),
                                ("is_deleted", _B), ("remark", _S), ("last_sync_at", _TS),
                                ("created_at", _TS), ("updated_at", _TS)),
    "detail_responses": _schema(("seq", _L), ("corp_id", _S), ("fetched_at", _TS),
                                ("process_instance_id", _S), ("process_code", _S), ("body", _S),
                                ("error", _S)),
    "stream_records": _schema(("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", _S),
                              ("partition", _I), ("offset", _L), ("timestamp", _TS)),
    "inbound_requests": _schema(("seq", _L), ("received_at", _TS), ("channel", _S),
                                ("header_event_type", _S), ("header_corp_id", _S), ("message_id", _S),
                                ("timestamp_header", _S), ("signature", _S), ("body", _S)),
    "event_log": _schema(("seq", _L), ("corp_id", _S), ("event_id", _S), ("event_type", _S),
                         ("source", _S), ("process_instance_id", _S), ("process_code", _S),
                         ("received_at", _TS), ("processed_at", _TS), ("duration_ms", _I),
                         ("status", _S), ("retry_count", _I), ("error_message", _S),
                         ("raw_event", _S)),
    "user_responses": _schema(("seq", _L), ("corp_id", _S), ("fetched_at", _TS), ("user_id", _S),
                              ("body", _S), ("error", _S)),
    "department_responses": _schema(("seq", _L), ("corp_id", _S), ("crawl_started_at", _TS),
                                    ("fetched_at", _TS), ("parent_dept_id", _S), ("body", _S),
                                    ("error", _S)),
    "member_responses": _schema(("seq", _L), ("corp_id", _S), ("crawl_started_at", _TS),
                                ("fetched_at", _TS), ("dept_id", _S), ("page_no", _I), ("body", _S),
                                ("error", _S)),
    "template_responses": _schema(("seq", _L), ("corp_id", _S), ("fetched_at", _TS), ("body", _S),
                                  ("error", _S)),
    "backfill_cursor": _schema(("corp_id", _S), ("process_code", _S), ("window_start", _TS),
                               ("window_end", _TS), ("status", _S), ("cursor_offset", _I),
                               ("processed_count", _I), ("started_at", _TS), ("finished_at", _TS),
                               ("error_message", _S), ("created_at", _TS)),
    "id_page_responses": _schema(("seq", _L), ("corp_id", _S), ("fetched_at", _TS), ("process_code", _S),
                                 ("window_start", _TS), ("window_end", _TS), ("page_no", _I),
                                 ("body", _S), ("error", _S)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one landed table ``<folder>/<name>.parquet`` with its declared schema."""
    schema = LANDED_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))
