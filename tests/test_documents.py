"""Document validation, flattening and width checks on hand-built fetches."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from sluice.operators import documents as D
from sluice.sources.details import parse_detail_responses

SCHEMA = ("seq long, corp_id string, fetched_at timestamp, process_instance_id string, process_code string, "
          "body string, error string")
T0 = datetime(2026, 3, 1, 12, 0)
ABSENT = object()


def _doc(**result):
    # A made-up approval document; names, ids and amounts are invented for the test.
    base = {"status": "RUNNING", "title": "报销", "processInstanceId": "pi-1", "processCode": "PROC-A",
            "originator": {"userId": "u1", "name": "张三", "deptId": "10", "deptName": "财务"},
            "createTime": "2026-03-01 18:00:00",
            "tasks": [{"taskId": "t1", "status": "RUNNING", "userId": "u2", "startTime": "1772359200000"}],
            "formComponentValues": [{"id": "f1", "name": "金额", "value": "100", "componentType": "MoneyField"}]}
    base.update(result)
    base = {k: v for k, v in base.items() if v is not ABSENT}
    return json.dumps({"errcode": 0, "success": True, "result": base}, ensure_ascii=False)


def _fetches(spark, bodies):
    rows = [(i, "corp-a", T0, f"pi-{i}", "PROC-A", b, None) for i, b in enumerate(bodies)]
    return parse_detail_responses(spark.createDataFrame(rows, SCHEMA))


def test_classification_of_fetches(spark):
    rows = [(1, "c", T0, "p", "x", _doc(), None),
            (2, "c", T0, "p", "x", None, "timeout"),
            (3, "c", T0, "p", "x", '{"errcode": 88, "errmsg": "busy"}', None),
            (4, "c", T0, "p", "x", '{"errcode": 0, "res', None),
            (5, "c", T0, "p", "x", '{"errcode": 0}', None)]
    out = {r["seq"]: (r["fetch_status"], r["error_text"])
           for r in parse_detail_responses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {1: ("ok", None), 2: ("transport_error", "timeout"), 3: ("api_error", "busy"),
                   4: ("malformed", None), 5: ("api_error", None)}


def test_schema_rejects_whole_document_for_any_bad_part(spark):
    bodies = [
        _doc(),                                                   # valid
        _doc(title=5),                                            # number title
        _doc(tasks=None),                                         # null tasks array
        _doc(tasks=[{"taskId": 7, "status": "NEW"}]),             # numeric task id is fine
        _doc(tasks=[{"taskId": "t", "status": None}]),            # task status must be a string
        _doc(formComponentValues=[{"id": "f", "value": 3}]),      # value must be a string
        _doc(originator=None),                                    # null originator
        _doc(unknownKey={"deep": [1]}, extra=1),                  # unknown keys pass
        _doc(status=None),                                        # status must be a string
        _doc(tasks=["not an object"]),                            # task must be an object
    ]
    out = {r["seq"]: r["reject_reason"] for r in D.validate_details(_fetches(spark, bodies)).collect()}
    assert out == {0: None, 1: "invalid_schema", 2: "invalid_schema", 3: None, 4: "invalid_schema",
                   5: "invalid_schema", 6: "invalid_schema", 7: None, 8: "invalid_schema", 9: "invalid_schema"}


def test_flattening_fallbacks_and_widths(spark):
    bodies = [_doc(processInstanceId="", originator=ABSENT, originatorId="u9"),
              _doc(title="x" * 501),
              _doc(tasks=[{"status": "NEW"}, {"status": "NEW", "nodeName": "n" * 257}])]
    norm = D.normalize_documents(D.valid_documents(_fetches(spark, bodies)))
    rows = {r["seq"]: r for r in norm.collect()}
    first = rows[0]
    assert first["process_instance_id"] == "pi-0"           # request id when the document's is empty
    assert first["originator_user_id"] == "u9"
    assert first["create_time"] == datetime(2026, 3, 1, 10, 0)
    assert first["tasks"][0]["start_time"] == datetime(2026, 3, 1, 10, 0)
    assert not first["document_rejected"]
    assert rows[1]["document_rejected"]
    assert rows[2]["document_rejected"]
    assert [t["task_id"] for t in rows[2]["tasks"]] == ["task_pi-2_0", "task_pi-2_1"]
    assert [t["task_order"] for t in rows[2]["tasks"]] == [1, 2]


def test_quarantine_rejects_only_the_long_field(spark):
    bodies = [_doc(formComponentValues=[{"id": "ok", "name": "a"}, {"id": "f" * 129, "name": "b"}, {"id": ""}])]
    norm = D.normalize_documents(D.valid_documents(_fetches(spark, bodies)))
    q = D.quarantine_rows(norm).collect()
    assert [(r["entity"], r["pos"]) for r in q] == [("field", 1)]
    fields = D.field_changes(norm).select("field_id").collect()
    assert [r["field_id"] for r in fields] == ["ok"]
    assert D.instance_changes(norm).count() == 1


def test_quarantine_rejects_all_fields_of_a_rejected_document(spark):
    bodies = [_doc(title="x" * 501, formComponentValues=[{"id": "a", "name": "a"}, {"id": "b", "name": "b"}])]
    q = D.quarantine_rows(D.normalize_documents(D.valid_documents(_fetches(spark, bodies)))).collect()
    assert sorted((r["entity"], r["pos"]) for r in q if r["entity"] == "field") == [("field", 0), ("field", 1)]
    assert sorted(r["entity"] for r in q) == ["document", "field", "field"]


def test_numeric_task_ids_have_no_decimals(spark):
    docs = D.valid_documents(_fetches(spark, [_doc(tasks=[{"status": "NEW", "taskId": 1e3}, {"status": "NEW", "taskId": 12}])]))
    docs = docs.unionByName(D.valid_documents(_fetches(spark, [_doc(tasks=[{"status": "NEW", "taskId": "5.0"}])])))
    ids = [t["task_id"] for r in D.normalize_documents(docs).collect() for t in r["tasks"]]
    assert sorted(ids) == ["1000", "12", "5.0"]


def test_retained_payload_keeps_unknown_keys(spark):
    parsed = _fetches(spark, [_doc(extra={"k": 1})])
    kept = D.retain_payloads(D.valid_documents(parsed)).filter(F.col("entity") == "document").first()
    assert json.loads(kept["raw_payload"])["extra"] == {"k": 1}


def test_width_verdict_needs_no_flattened_tasks(spark, capsys):
    docs = D.valid_documents(_fetches(spark, [_doc()]))
    D.normalize_documents(docs).select("seq", "document_rejected").explain()
    plan = capsys.readouterr().out
    assert "document_rejected" in plan
    assert "start_time" not in plan
