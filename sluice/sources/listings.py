"""Landed listings: templates, user profiles, departments, members and id pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.sources.responses import body_variant, errcode_failed, request_ok


def template_listings(responses: DataFrame) -> DataFrame:
    """One row per landed template listing with ``ok`` (a successful listing)."""
    v = F.col("_v")
    return (responses.withColumn("_v", body_variant())
            .withColumn("ok", request_ok(v) & J.is_array(v, "$.result"))
            .withColumn("_items", F.when(F.col("ok"), J.elements(v, "$.result")))
            .drop("_v"))


def read_template_listing(responses: DataFrame) -> DataFrame:
    """One row per listed template with a non-empty code; name falls back to flowTitle, then ''."""
    listings = template_listings(responses)
    return (listings.select("seq", "corp_id", "fetched_at", F.posexplode("_items").alias("pos", "t"))
            .filter(J.is_string(F.col("t"), "$.processCode") & (J.text(F.col("t"), "$.processCode") != ""))
            .select("seq", F.col("pos").cast("int"), "corp_id", "fetched_at",
                    J.text(F.col("t"), "$.processCode").alias("process_code"),
                    F.coalesce(F.nullif(J.string_only(F.col("t"), "$.name"), F.lit("")),
                               F.nullif(J.string_only(F.col("t"), "$.flowTitle"), F.lit("")),
                               F.lit("")).alias("name")))


def latest_successful_listing(responses: DataFrame) -> DataFrame:
    """(corp_id, seq) of each tenant's latest successful template listing."""
    return (template_listings(responses).filter("ok").groupBy("corp_id")
            .agg(F.max("seq").alias("seq")))


def remote_templates(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items of each tenant's latest successful listing, and the tenants that have one.

    A listing may name a code twice; the later position wins.
    """
    latest = latest_successful_listing(responses)
    items = read_template_listing(responses).join(latest, ["corp_id", "seq"], "left_semi")
    items = (items.groupBy("corp_id", "process_code")
             .agg(F.max_by("name", "pos").alias("remote_name"), F.max("fetched_at").alias("fetched_at")))
    return items, latest


def read_user_profiles(responses: DataFrame, with_payload: bool = False) -> DataFrame:
    """One observation per profile fetch: a success with profile fields or a failure with its text.

    ``with_payload`` adds the profile's own JSON as ``raw_payload``.
    """
    v = F.col("_v")
    r = "$.result"
    transport = F.col("error").isNotNull()
    not_object = ~J.is_object(v)
    api = errcode_failed(v)
    no_user = ~J.is_string(v, f"{r}.userid")
    ok = ~(transport | not_object | api | no_user)
    error_text = (F.when(transport, F.col("error"))
                  .when(not_object, F.lit("malformed body"))
                  .when(api, J.text(v, "$.errmsg"))
                  .when(no_user, F.lit("missing userid")))
    ids = F.transform(J.elements(v, f"{r}.dept_id_list"), lambda x: F.try_variant_get(x, "$", "string"))
    return (responses.withColumn("_v", body_variant()).withColumn("ok", ok)
            .select("seq", "corp_id", "user_id", "fetched_at", "ok",
                    F.when(ok, J.text(v, f"{r}.name")).alias("name"),
                    F.when(ok, J.text(v, f"{r}.title")).alias("title"),
                    F.when(ok, J.text(v, f"{r}.avatar")).alias("avatar"),
                    F.when(ok, ids).alias("dept_id_list"),
                    F.when(~ok, error_text).alias("error_text"),
                    *([F.when(ok, J.to_text(J.at(v, r))).alias("raw_payload")] if with_payload else [])))


def department_requests(responses: DataFrame) -> DataFrame:
    """Department child listings with ``ok`` and the parsed ``result`` list."""
    v = F.col("_v")
    return (responses.withColumn("_v", body_variant())
            .withColumn("ok", request_ok(v))
            .withColumn("_items", F.when(F.col("ok"), J.elements(v, "$.result")))
            .drop("_v"))


def department_edges(responses: DataFrame) -> DataFrame:
    """Edges of every crawl: (corp_id, crawl_started_at, parent_dept_id, dept_id, name) plus the
    crawl's ``complete`` flag (no failed request)."""
    req = department_requests(responses)
    complete = req.groupBy("corp_id", "crawl_started_at").agg(F.bool_and("ok").alias("complete"))
    edges = (req.filter("ok").select("corp_id", "crawl_started_at", "parent_dept_id", "seq",
                                     F.posexplode("_items").alias("pos", "d"))
             .select("corp_id", "crawl_started_at", "parent_dept_id", "seq", "pos",
                     J.text(F.col("d"), "$.dept_id").alias("dept_id"),
                     F.coalesce(J.text(F.col("d"), "$.name"), F.lit("")).alias("name")))
    return edges, complete


def latest_crawls(responses: DataFrame, time_col: str = "crawl_started_at") -> DataFrame:
    return responses.groupBy("corp_id").agg(F.max(time_col).alias(time_col))


def member_pages(responses: DataFrame) -> DataFrame:
    """Member pages of each tenant's latest crawl that the page walk uses.

    Per department, pages are walked from page 0: a failed page ends the walk
    before it, and a page whose ``has_more`` is not true ends it after itself.
    """
    latest = latest_crawls(responses)
    v = F.col("_v")
    pages = (responses.join(latest, ["corp_id", "crawl_started_at"], "left_semi")
             .withColumn("_v", body_variant())
             .withColumn("ok", request_ok(v))
             .withColumn("more", F.coalesce(F.try_variant_get(v, "$.result.has_more", "boolean")
                                            & (J.kind(v, "$.result.has_more") == "BOOLEAN"), F.lit(False)))
             .withColumn("_items", J.elements(v, "$.result.list")))
    dept = ["corp_id", "crawl_started_at", "dept_id"]
    stop = pages.groupBy(*dept).agg(
        F.min(F.when(~F.col("ok"), F.col("page_no"))).alias("first_failed"),
        F.min(F.when(F.col("ok") & ~F.col("more"), F.col("page_no"))).alias("first_last"))
    return (pages.join(stop, dept)
            .filter((F.col("first_failed").isNull() | (F.col("page_no") < F.col("first_failed")))
                    & (F.col("first_last").isNull() | (F.col("page_no") <= F.col("first_last")))
                    & F.col("ok")))


def read_department_members(responses: DataFrame) -> DataFrame:
    pages = member_pages(responses)
    return (pages.select("corp_id", "dept_id", "page_no", "seq", F.posexplode("_items").alias("pos", "m"))
            .select("corp_id", "dept_id", F.col("page_no").cast("int"), F.col("pos").cast("int"), "seq",
                    J.text(F.col("m"), "$.userid").alias("user_id")))


def read_instance_id_pages(responses: DataFrame) -> DataFrame:
    """Instance ids of each backfill window, up to and including its terminal page."""
    v = F.col("_v")
    token_kind = J.kind(v, "$.result.nextToken")
    token = J.text(v, "$.result.nextToken")
    falsy_token = (token_kind.isNull() | (token_kind == "VOID")
                   | ((token_kind == "STRING") & (token == ""))
                   | (J.is_number_kind(token_kind) & (token.try_cast("double") == 0)))
    ids = J.elements(v, "$.result.list")
    window = ["corp_id", "process_code", "window_start", "window_end"]
    pages = (responses.withColumn("_v", body_variant())
             .withColumn("ok", F.col("error").isNull() & J.is_object(v))
             .withColumn("_ids", ids)
             .withColumn("terminal", F.col("ok") & ((F.coalesce(F.size("_ids"), F.lit(0)) == 0) | falsy_token)))
    bounds = pages.groupBy(*window).agg(
        F.min(F.when(~F.col("ok"), F.col("page_no"))).alias("first_failed"),
        F.min(F.when(F.col("ok") & F.col("terminal"), F.col("page_no"))).alias("first_terminal"))
    bounds = bounds.withColumn(
        "complete", F.col("first_failed").isNull()
        | (F.col("first_terminal").isNotNull() & (F.col("first_terminal") < F.col("first_failed"))))
    used = (pages.join(bounds, window)
            .filter(F.col("ok")
                    & (F.col("first_failed").isNull() | (F.col("page_no") < F.col("first_failed")))
                    & (F.col("first_terminal").isNull() | (F.col("page_no") <= F.col("first_terminal")))))
    rows = (used.select(*window, "page_no", "complete", F.posexplode("_ids").alias("pos", "i"))
            .select(*window, F.col("page_no").cast("int"), F.col("pos").cast("int"),
                    F.try_variant_get(F.col("i"), "$", "string").alias("process_instance_id"), "complete"))
    return rows, bounds
