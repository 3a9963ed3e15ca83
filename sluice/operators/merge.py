"""Merges of normalized changes into the archive tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.fold import keyed_fold
from sluice.operators.states import Fold

INSTANCE_KEY = ("corp_id", "process_instance_id")
INSTANCE_LAST_NON_NULL = ("title", "status", "result", "originator_user_id", "originator_user_name",
                          "originator_dept_id", "originator_dept_name", "create_time", "finish_time",
                          "form_component_values", "raw_payload")
TASK_KEY = ("corp_id", "process_instance_id", "task_id")
TASK_LAST_NON_NULL = ("task_order", "activity_id", "node_name", "status", "result", "approver_user_id",
                      "approver_user_name", "approver_dept_id", "approver_dept_name", "start_time", "end_time",
                      "remark", "raw_payload")
FIELD_KEY = ("corp_id", "process_code", "field_id")


def merge_instances(state: DataFrame | None, changes: DataFrame, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Fold instance changes: a later NULL never erases a known value.

    ``process_code`` keeps its first value, ``last_event_time`` only advances
    and ``deleted_at`` is never set here.
    """
    return keyed_fold(state, changes, INSTANCE_KEY, order, last_non_null=INSTANCE_LAST_NON_NULL,
                      first=("process_code",), maximum=("last_event_time",),
                      kept={"deleted_at": F.lit(None).cast("timestamp")})


def merge_tasks(state: DataFrame | None, changes: DataFrame, order: tuple[str, ...] = ("seq", "pos")) -> DataFrame:
    """Fold task changes; tasks missing from later documents stay as they were."""
    return keyed_fold(state, changes, TASK_KEY, order, last_non_null=TASK_LAST_NON_NULL)


def merge_form_fields(state: DataFrame | None, changes: DataFrame,
                      order: tuple[str, ...] = ("seq", "pos")) -> DataFrame:
    """Each template's field catalog: the latest non-NULL name and type ('' overwrites)."""
    return keyed_fold(state, changes, FIELD_KEY, order, last_non_null=("field_name", "field_type", "raw_payload"),
                      kept={"is_deleted": F.lit(False)})

# The same rules for states that are stored and merged batch by batch.
INSTANCE_FOLD = Fold(INSTANCE_KEY, ("seq",), INSTANCE_LAST_NON_NULL, first=("process_code",), highest=("last_event_time",), kept=("deleted_at", "timestamp"))
TASK_FOLD = Fold(TASK_KEY, ("seq", "pos"), TASK_LAST_NON_NULL)
FIELD_FOLD = Fold(FIELD_KEY, ("seq", "pos"), ("field_name", "field_type", "raw_payload"), kept=("is_deleted", "boolean"))
