"""The nine archive tables: declared schemas, defaults, writing and scanning.

Tables are written as Parquet folders.  Writing replaces a table whole, so a
rerun is idempotent.  ``export_jdbc`` and ``import_jdbc`` move the same tables
to and from a relational database through Spark's JDBC source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _TS, _I, _B = T.StringType(), T.TimestampType(), T.IntegerType(), T.BooleanType()
_ARR = T.ArrayType(T.StringType())
_FORM = T.ArrayType(T.StructType([T.StructField(n, _S) for n in ("id", "name", "value", "componentType", "extValue")]))


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ARCHIVE_SCHEMAS: dict[str, T.StructType] = {
    "corp_config": _schema(("corp_id", _S), ("corp_name", _S), ("is_active", _B), ("created_at", _TS),
                           ("updated_at", _TS)),
    "process_template": _schema(("corp_id", _S), ("process_code", _S), ("name", _S), ("enabled", _B),
                                ("is_deleted", _B), ("remark", _S), ("last_sync_at", _TS), ("created_at", _TS),
                                ("updated_at", _TS)),
    "approval_instance": _schema(("corp_id", _S), ("process_instance_id", _S), ("process_code", _S), ("title", _S),
                                 ("status", _S), ("result", _S), ("originator_user_id", _S),
                                 ("originator_user_name", _S), ("originator_dept_id", _S),
                                 ("originator_dept_name", _S), ("create_time", _TS), ("finish_time", _TS),
                                 ("form_component_values", _FORM), ("raw_payload", _S), ("last_event_time", _TS),
                                 ("deleted_at", _TS), ("created_at", _TS), ("updated_at", _TS)),
    "approval_task": _schema(("corp_id", _S), ("process_instance_id", _S), ("task_id", _S), ("task_order", _I),
                             ("activity_id", _S), ("node_name", _S), ("status", _S), ("result", _S),
                             ("approver_user_id", _S), ("approver_user_name", _S), ("approver_dept_id", _S),
                             ("approver_dept_name", _S), ("start_time", _TS), ("end_time", _TS), ("remark", _S),
                             ("raw_payload", _S), ("created_at", _TS), ("updated_at", _TS)),
    "form_field": _schema(("corp_id", _S), ("process_code", _S), ("field_id", _S), ("field_name", _S),
                          ("field_type", _S), ("is_deleted", _B), ("raw_payload", _S), ("created_at", _TS),
                          ("updated_at", _TS)),
    "user_snapshot": _schema(("corp_id", _S), ("user_id", _S), ("snapshot_hash", _S), ("valid_from", _TS),
                             ("name", _S), ("dept_id_list", _ARR), ("title", _S), ("avatar", _S),
                             ("valid_to", _TS), ("is_current", _B), ("fetch_status", _S), ("fetch_error", _S),
                             ("raw_payload", _S), ("updated_at", _TS)),
    "department_tree": _schema(("corp_id", _S), ("dept_id", _S), ("parent_dept_id", _S), ("name", _S),
                               ("path_ids", _ARR), ("path_names", _ARR), ("is_current", _B),
                               ("last_sync_at", _TS), ("created_at", _TS), ("updated_at", _TS)),
    "event_log": _schema(("seq", T.LongType()), ("corp_id", _S), ("event_id", _S), ("event_type", _S),
                         ("source", _S), ("process_instance_id", _S), ("process_code", _S), ("received_at", _TS),
                         ("processed_at", _TS), ("duration_ms", _I), ("status", _S), ("retry_count", _I),
                         ("error_message", _S), ("raw_event", _S)),
    "backfill_cursor": _schema(("corp_id", _S), ("process_code", _S), ("window_start", _TS), ("window_end", _TS),
                               ("status", _S), ("cursor_offset", _I), ("processed_count", _I), ("started_at", _TS),
                               ("finished_at", _TS), ("error_message", _S), ("created_at", _TS)),
}

# Column defaults applied where a value is missing.
DEFAULTS: dict[str, dict[str, object]] = {
    "corp_config": {"is_active": True},
    "process_template": {"enabled": True, "is_deleted": False},
    "form_field": {"is_deleted": False},
    "user_snapshot": {"is_current": True, "fetch_status": "success"},
    "department_tree": {"is_current": True},
    "event_log": {"status": "pending", "retry_count": 0},
    "backfill_cursor": {"status": "running", "cursor_offset": 0, "processed_count": 0},
}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns with their types, filling defaults."""
    schema = ARCHIVE_SCHEMAS[name]
    defaults = DEFAULTS.get(name, {})
    cols = []
    for field in schema.fields:
        c = F.col(field.name) if field.name in df.columns else F.lit(None)
        if field.name in defaults:
            c = F.coalesce(c, F.lit(defaults[field.name]))
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def write_table(df: DataFrame, folder: str, name: str) -> None:
    conform(df, name).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}")


def export_jdbc(df: DataFrame, name: str, url: str, properties: dict[str, str], mode: str = "overwrite") -> None:
    """Write one archive table to a database table of the same name."""
    conform(df, name).drop(*[f.name for f in ARCHIVE_SCHEMAS[name].fields
                             if isinstance(f.dataType, T.ArrayType)]).write.jdbc(url, name, mode=mode,
                                                                                properties=properties)


def import_jdbc(spark: SparkSession, name: str, url: str, properties: dict[str, str],
                partition_column: str | None = None, lower: int = 0, upper: int = 0,
                partitions: int = 1) -> DataFrame:
    """Read one archive table back, optionally split over a numeric column."""
    if partition_column:
        return spark.read.jdbc(url, name, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, name, properties=properties)
