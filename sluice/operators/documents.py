"""Approval documents: validation, flattening and width checks.

A parsed document (``doc``, a VARIANT) is validated against the document
schema, then flattened in one narrow pass into an instance change, an array of
task changes and an array of form-field changes.  Width checks run on those
arrays before anything is exploded, so rejecting a whole document for one bad
task needs no join or shuffle.

Arrays are exploded with the ``_outer`` generators and empty results dropped
afterwards: a plain ``explode`` makes the optimizer add a non-empty-array
filter, and pushing that filter to the scan would repeat the whole document
flattening there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.timestamps import DEFAULT_ZONE, parse_api_time

# Fields of the document that must be absent, JSON null or a string.
DOC_OPTIONAL_STRINGS = ("title", "processInstanceId", "processCode", "originatorId", "originatorDeptId",
                        "result", "createTime", "finishTime", "businessId")
DOC_OPTIONAL_ARRAYS = ("tasks", "formComponentValues", "operationRecords")
ORIGINATOR_FIELDS = ("userId", "name", "deptId", "deptName")
TASK_OPTIONAL_STRINGS = ("activityId", "nodeName", "result", "userId", "userName", "deptId", "deptName",
                         "startTime", "endTime", "remark")
FORM_VALUE_FIELDS = ("id", "name", "value", "componentType", "extValue")

# Column widths of the archive tables, in characters.
INSTANCE_WIDTHS = {
    "corp_id": 64, "process_instance_id": 128, "process_code": 128, "title": 500, "status": 32,
    "result": 32, "originator_user_id": 128, "originator_user_name": 256, "originator_dept_id": 128,
    "originator_dept_name": 256,
}
TASK_WIDTHS = {
    "process_instance_id": 128, "task_id": 128, "activity_id": 128, "node_name": 256, "status": 32,
    "result": 32, "approver_user_id": 128, "approver_user_name": 256, "approver_dept_id": 128,
    "approver_dept_name": 256,
}
# The key of a task element that gives each column whose width it must fit (its instance id is the request's).
_TASK_TEXTS = {"task_id": "taskId", "activity_id": "activityId", "node_name": "nodeName", "status": "status", "result": "result",
               "approver_user_id": "userId", "approver_user_name": "userName", "approver_dept_id": "deptId",
               "approver_dept_name": "deptName"}
FIELD_WIDTHS = {"corp_id": 64, "process_code": 128, "field_id": 128, "field_name": 256, "field_type": 64}


_STRINGY = ("STRING", "VOID")
_NUMBERS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _optional_array(v: Column, path: str) -> Column:
    """Absent, or an array (JSON null is not accepted)."""
    return J.at(v, path).isNull() | J.elements(v, path).isNotNull()


def _task_ok(t: Column) -> Column:
    """One task element: an object with a string status and well-typed known fields."""
    task_id = J.top_kind(t, "$.taskId")
    ok = J.is_object(t) & J.has_kind(t, "$.status", ("STRING",), optional=False)
    ok = ok & F.coalesce(task_id.isin(*_STRINGY, *_NUMBERS) | task_id.startswith("DECIMAL"), F.lit(True))
    for name in TASK_OPTIONAL_STRINGS:
        ok = ok & J.has_kind(t, f"$.{name}", _STRINGY)
    return ok


def _form_value_ok(f: Column) -> Column:
    ok = J.is_object(f)
    for name in FORM_VALUE_FIELDS:
        ok = ok & J.has_kind(f, f"$.{name}", _STRINGY)
    return ok


def document_valid(d: Column) -> Column:
    """True when a ``result`` object matches the document schema (unknown keys allowed).

    Every check reads one path of the VARIANT, so the predicate is a flat
    conjunction of small expressions that code generation handles well.
    """
    ok = J.has_kind(d, "$.status", ("STRING",), optional=False)
    for name in DOC_OPTIONAL_STRINGS:
        ok = ok & J.has_kind(d, f"$.{name}", _STRINGY)
    for name in DOC_OPTIONAL_ARRAYS:
        ok = ok & _optional_array(d, f"$.{name}")
    originator_ok = J.is_object(d, "$.originator")
    for name in ORIGINATOR_FIELDS:
        originator_ok = originator_ok & J.has_kind(d, f"$.originator.{name}", _STRINGY)
    ok = ok & (J.at(d, "$.originator").isNull() | originator_ok)
    ok = ok & F.coalesce(F.forall(J.elements(d, "$.tasks"), _task_ok), F.lit(True))
    ok = ok & F.coalesce(F.forall(J.elements(d, "$.formComponentValues"), _form_value_ok), F.lit(True))
    return F.coalesce(ok, F.lit(False))


def validate_details(parsed: DataFrame) -> DataFrame:
    """Rows whose fetch is 'ok', with ``reject_reason`` NULL or 'invalid_schema'.

    ``parsed`` is the output of ``parse_detail_responses``, which already
    carries the verdict computed with :func:`document_valid`.
    """
    return parsed.filter(F.col("fetch_status") == "ok")


def valid_documents(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("usable")).drop("reject_reason")


def _first_non_empty(*cols: Column) -> Column:
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols[:-1]], cols[-1])


TASK_FIELDS = ("taskId", "activityId", "nodeName", "status", "result", "userId", "userName", "deptId",
               "deptName", "startTime", "endTime", "remark")
_TASK_TYPE = "array<struct<" + ",".join(f"{n}:string" for n in TASK_FIELDS) + ">>"
_FORM_TYPE = "array<struct<" + ",".join(f"{n}:string" for n in FORM_VALUE_FIELDS) + ">>"


def _task_id(t: Column, raw: Column, i: Column, instance_id: Column) -> Column:
    # A number such as 1e3 is read as a double; its text has no decimals then.
    decimals = t["taskId"].endswith(".0") & (J.top_kind(F.get(raw, i), "$.taskId") == "DOUBLE")
    given = F.when(decimals, F.regexp_replace(t["taskId"], r"\.0$", "")).otherwise(t["taskId"])
    return F.coalesce(given, F.concat(F.lit("task_"), instance_id, F.lit("_"), i.cast("string")))


def _task_struct(t: Column, raw: Column, i: Column, instance_id: Column, zone: str) -> Column:
    return F.struct(
        i.alias("pos"),
        _task_id(t, raw, i, instance_id).alias("task_id"),
        (i + 1).alias("task_order"),
        t["activityId"].alias("activity_id"),
        t["nodeName"].alias("node_name"),
        t["status"].alias("status"),
        t["result"].alias("result"),
        t["userId"].alias("approver_user_id"),
        t["userName"].alias("approver_user_name"),
        t["deptId"].alias("approver_dept_id"),
        t["deptName"].alias("approver_dept_name"),
        t["startTime"].alias("start_time_text"),
        t["endTime"].alias("end_time_text"),
        parse_api_time(t["startTime"], zone).alias("start_time"),
        parse_api_time(t["endTime"], zone).alias("end_time"),
        t["remark"].alias("remark"),
        J.to_text(F.element_at(raw, i + 1)).alias("raw_payload"),
    )


def _form_value_struct(f: Column, raw: Column, i: Column) -> Column:
    return F.struct(i.alias("pos"), *[f[n].alias(n) for n in FORM_VALUE_FIELDS],
                    J.to_text(F.element_at(raw, i + 1)).alias("raw_payload"))


def _too_long(row: Column | dict[str, Column] | None, widths: dict[str, int], prefix: str = "") -> Column:
    checks = [F.coalesce(F.length(row[name] if row is not None else F.col(prefix + name)) > width, F.lit(False))
              for name, width in widths.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def _extract(d: Column, request_instance: Column, request_code: Column) -> Column:
    """Every value the flattening reads from the document, looked up once."""
    return F.struct(
        _first_non_empty(J.text(d, "$.processInstanceId"), request_instance, F.lit("")).alias("process_instance_id"),
        _first_non_empty(J.text(d, "$.processCode"), request_code, F.lit("")).alias("process_code"),
        J.text(d, "$.title").alias("title"),
        J.text(d, "$.status").alias("status"),
        J.text(d, "$.result").alias("result"),
        F.coalesce(J.text(d, "$.originator.userId"), J.text(d, "$.originatorId")).alias("originator_user_id"),
        J.text(d, "$.originator.name").alias("originator_user_name"),
        F.coalesce(J.text(d, "$.originator.deptId"), J.text(d, "$.originatorDeptId")).alias("originator_dept_id"),
        J.text(d, "$.originator.deptName").alias("originator_dept_name"),
        J.text(d, "$.originatorId").alias("originator_id"),
        J.text(d, "$.createTime").alias("create_time_text"),
        J.text(d, "$.finishTime").alias("finish_time_text"),
        J.to_text(d).alias("raw_payload"),
        F.try_variant_get(d, "$.tasks", _TASK_TYPE).alias("tasks"),
        J.elements(d, "$.tasks").alias("raw_tasks"),
        F.try_variant_get(d, "$.formComponentValues", _FORM_TYPE).alias("forms"),
        J.elements(d, "$.formComponentValues").alias("raw_forms"))


_INSTANCE_TEXT = ("process_instance_id", "process_code", "title", "status", "result", "originator_user_id",
                  "originator_user_name", "originator_dept_id", "originator_dept_name", "originator_id",
                  "create_time_text", "finish_time_text", "raw_payload")


def _rejected(x: Column, corp_id: Column, request_instance: Column) -> Column:
    """The width verdict on the extracted values ``x``."""
    instance_widths = {k: v for k, v in INSTANCE_WIDTHS.items() if k != "corp_id"}
    instance_too_long = (_too_long(x, instance_widths)
                         | F.coalesce(F.length(corp_id) > INSTANCE_WIDTHS["corp_id"], F.lit(False)))

    def task_too_long(t: Column, i: Column) -> Column:
        texts = {name: t[key] for name, key in _TASK_TEXTS.items()} | {"task_id": _task_id(t, x["raw_tasks"], i, request_instance)}
        return _too_long(texts, {name: TASK_WIDTHS[name] for name in texts})

    tasks_too_long = F.exists(F.transform(x["tasks"], task_too_long), lambda too_long: too_long)
    request_too_long = (F.length(request_instance) > TASK_WIDTHS["process_instance_id"]) & (F.size(x["tasks"]) > 0)
    return instance_too_long | F.coalesce(tasks_too_long, F.lit(False)) | F.coalesce(request_too_long, F.lit(False))


def normalize_documents(docs: DataFrame, zone: str = DEFAULT_ZONE, carry: tuple[str, ...] = ()) -> DataFrame:
    """Flatten valid documents: one row per document with instance columns,
    ``tasks`` and ``form_values`` arrays, and the width verdict
    ``document_rejected``; ``carry`` columns pass through.

    Expects columns seq, corp_id, fetched_at, process_instance_id and
    process_code (the request keys) and ``doc``.  Every value is looked up in
    the document once, in a projection, and the flattening reads those values.
    """
    request_instance, request_code = F.col("process_instance_id"), F.col("process_code")
    extracted = docs.select("seq", "corp_id", "fetched_at", *carry, request_instance.alias("request_instance_id"),
                            F.col("fetched_at").alias("last_event_time"),
                            _extract(F.col("doc"), request_instance, request_code).alias("_x"))
    # As in parse_detail_responses, the verdict is unpacked by a generator so that filters on it stay where it is found.
    # The rest is an ordinary projection: a job flattens only the columns that it reads.
    x = F.col("_x")
    judged = extracted.select("*", F.inline_outer(F.array(F.struct(
        _rejected(x, F.col("corp_id"), F.col("request_instance_id")).alias("document_rejected")))))
    return judged.select(
        "seq", "corp_id", "fetched_at", *carry, "request_instance_id", *[f"_x.{n}" for n in _INSTANCE_TEXT],
        parse_api_time(x["create_time_text"], zone).alias("create_time"), parse_api_time(x["finish_time_text"], zone).alias("finish_time"),
        "last_event_time",
        F.coalesce(F.transform(x["tasks"], lambda t, i: _task_struct(t, x["raw_tasks"], i, F.col("request_instance_id"), zone)),
                   F.array()).alias("tasks"),
        F.coalesce(F.transform(x["forms"], lambda f, i: _form_value_struct(f, x["raw_forms"], i)), F.array()).alias("form_values"),
        "document_rejected")


def instance_changes(normalized: DataFrame) -> DataFrame:
    """Accepted instance changes, one per document."""
    return (normalized.filter(~F.col("document_rejected"))
            .withColumn("form_component_values",
                        F.transform("form_values", lambda f: F.struct(*[f[n].alias(n) for n in FORM_VALUE_FIELDS])))
            .drop("tasks", "form_values", "document_rejected"))


def _accepted(array: str, accepted_only: bool):
    """The array to explode: rejected documents give none when ``accepted_only``."""
    return F.when(~F.col("document_rejected"), F.col(array)) if accepted_only else F.col(array)


def task_changes(normalized: DataFrame, accepted_only: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Task changes, one per task element, in array position ``pos``; ``carry`` columns pass through."""
    return (normalized.select("seq", "corp_id", "fetched_at", F.col("request_instance_id").alias("process_instance_id"),
                              *carry, F.explode_outer(_accepted("tasks", accepted_only)).alias("t"))
            .filter(F.col("t").isNotNull())
            .select("seq", "corp_id", "process_instance_id", "fetched_at", *carry, "t.*")
            .drop("start_time_text", "end_time_text"))


def _field_rows(normalized: DataFrame, carry: tuple[str, ...] = (), accepted_only: bool = False) -> DataFrame:
    return (normalized.select("seq", "corp_id", "process_code", "fetched_at", "document_rejected", *carry,
                              F.explode_outer(_accepted("form_values", accepted_only)).alias("f"))
            .filter(F.col("f.id").isNotNull() & (F.col("f.id") != ""))
            .select("seq", F.col("f.pos").alias("pos"), "corp_id", "process_code", "fetched_at",
                    F.col("f.id").alias("field_id"),
                    F.coalesce(F.col("f.name"), F.lit("")).alias("field_name"),
                    F.col("f.componentType").alias("field_type"),
                    F.col("f.raw_payload").alias("raw_payload"),
                    "document_rejected", *carry)
            .withColumn("field_too_long", _too_long(None, FIELD_WIDTHS)))


def field_changes(normalized: DataFrame, accepted_only: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Form-field definitions keyed by template, one per component with a non-empty id."""
    rows = _field_rows(normalized, carry, accepted_only)
    if accepted_only:
        rows = rows.filter(~F.col("field_too_long"))
    return rows.drop("document_rejected", "field_too_long")


def quarantine_rows(normalized: DataFrame) -> DataFrame:
    """One row per rejection: whole documents (pos NULL), their fields, and over-long fields of other documents."""
    docs = (normalized.filter(F.col("document_rejected"))
            .select("seq", F.lit("document").alias("entity"), F.lit(None).cast("int").alias("pos"), "corp_id"))
    fields = (_field_rows(normalized).filter(F.col("field_too_long") | F.col("document_rejected"))
              .select("seq", F.lit("field").alias("entity"), F.col("pos").cast("int"), "corp_id"))
    return docs.unionByName(fields).withColumn("reject_reason", F.lit("too_long"))


def retain_payloads(docs: DataFrame) -> DataFrame:
    """Original JSON of each document, task element and form value element."""
    d = F.col("doc")
    document = docs.select("seq", F.lit("document").alias("entity"), F.lit(None).cast("int").alias("pos"),
                           J.to_text(d).alias("raw_payload"), J.key_count(d).alias("key_count"))

    def elements(path: str, entity: str) -> DataFrame:
        return (docs.select("seq", F.posexplode_outer(J.elements(d, path)).alias("pos", "e"))
                .filter(F.col("pos").isNotNull())
                .select("seq", F.lit(entity).alias("entity"), F.col("pos").cast("int"),
                        J.to_text(F.col("e")).alias("raw_payload"), J.key_count(F.col("e")).alias("key_count")))

    return document.unionByName(elements("$.tasks", "task")).unionByName(elements("$.formComponentValues", "field"))
