"""Landed approval-document fetches (the instance detail API)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.operators.documents import document_valid
from sluice.sources.responses import body_variant, errcode_failed


def parse_detail_responses(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (the ``result`` object as a VARIANT), ``fetch_status``,
    ``error_text``, the schema verdict ``reject_reason`` and ``usable``.

    fetch_status is 'transport_error' when the request itself failed,
    'malformed' when the body is not a JSON object, 'api_error' for a non-zero
    ``errcode`` or a missing ``result`` object, else 'ok'.  reject_reason is
    'invalid_schema' for an 'ok' fetch whose document breaks the document
    schema.  usable is true for 'ok' fetches with a valid document.

    The body is parsed once, and the status and the schema verdict are found once.
    """
    def classify(v: Column, result: Column) -> Column:
        status = (F.when(F.col("error").isNotNull(), F.lit("transport_error"))
                  .when(~J.is_object(v), F.lit("malformed"))
                  .when(errcode_failed(v) | ~J.is_object(result), F.lit("api_error"))
                  .otherwise(F.lit("ok")))
        return F.struct(status.alias("fetch_status"), document_valid(result).alias("_valid"))

    # The body is parsed in a projection and the two verdicts leave as the
    # output of a generator, which the optimizer does not look through: filters
    # on them run after the rows are spread over the cluster instead of repeating
    # the parse inside the scan, and all that follows from them reads their values.
    parsed = responses.select(*responses.columns, J.parse(F.col("body")).alias("_body"))
    parsed = parsed.select(*responses.columns, "_body", J.at(F.col("_body"), "$.result").alias("_result"))
    judged = parsed.select(*responses.columns, "_body", "_result", F.inline_outer(F.array(classify(F.col("_body"), F.col("_result")))))
    ok = F.col("fetch_status") == "ok"
    return judged.select(
        *responses.columns, "fetch_status",
        F.when(F.col("error").isNotNull(), F.col("error")).when(F.col("fetch_status") == "api_error", J.text(F.col("_body"), "$.errmsg")).alias("error_text"),
        F.when(ok, F.col("_result")).alias("doc"), F.when(ok & ~F.col("_valid"), F.lit("invalid_schema")).alias("reject_reason"),
        (ok & F.col("_valid")).alias("usable"))


def read_instance_details(responses: DataFrame) -> DataFrame:
    """One row per landed fetch with its classification and headline fields."""
    parsed = parse_detail_responses(responses)
    d = F.col("doc")
    ok = F.col("fetch_status") == "ok"

    def field(path: str):
        return F.when(ok, J.text(d, path))

    def count_or_null(path: str):
        arr = J.elements(d, path)
        return F.when(ok & arr.isNotNull(), F.size(arr)).cast("int")

    return parsed.select(
        "seq", "corp_id", "process_instance_id", "fetched_at", "fetch_status", "error_text",
        field("$.status").alias("status"),
        field("$.title").alias("title"),
        field("$.processInstanceId").alias("process_instance_id_doc"),
        field("$.processCode").alias("process_code_doc"),
        field("$.originatorId").alias("originator_id"),
        count_or_null("$.tasks").alias("task_count"),
        count_or_null("$.formComponentValues").alias("form_value_count"),
    )
