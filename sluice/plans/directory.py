"""Jobs over the tenant directory: user profiles, history, departments and members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import departments as DEP
from sluice.operators import users as U
from sluice.operators.fold import keyed_fold
from sluice.plans.common import archived_instances, archived_tasks, landed, normalized_documents
from sluice.plans.stored_tables import stored_history
from sluice.session import materialize
from sluice.sources import listings as L
from sluice.sources.store import replaced

CRAWL = ["corp_id", "crawl_started_at"]


def _observations(spark: SparkSession, folder: str) -> DataFrame:
    return L.read_user_profiles(landed(spark, folder, "user_responses"))


def read_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile fetches as user observations: successes with fields, failures with text."""
    return _observations(spark, folder)


def fingerprint_users(spark: SparkSession, folder: str) -> DataFrame:
    """The change-detection hash of every successful profile fetch."""
    return U.fingerprint_users(_observations(spark, folder)).select("seq", "corp_id", "user_id", "snapshot_hash")


def history(spark: SparkSession, folder: str, with_failures: bool) -> DataFrame:
    return U.user_history(_observations(spark, folder), with_failures=with_failures)


def user_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The stored type-2 profile history from successful fetches."""
    return stored_history(spark, folder, False, target).select(
        "corp_id", "user_id", "snapshot_hash", "valid_from", "valid_to", "is_current", "name", "title", "avatar",
        "dept_id_list", "fetch_status")


def user_history_failures(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The stored type-2 profile history in which failed fetches open 'unknown' versions."""
    return stored_history(spark, folder, True, target).select(
        "corp_id", "user_id", "snapshot_hash", "valid_from", "valid_to", "is_current", "name", "dept_id_list",
        "fetch_status", "fetch_error")


def current_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's open profile version, which may be a failure version."""
    return U.current_versions(history(spark, folder, True)).select(
        "corp_id", "user_id", "snapshot_hash", "name", "valid_from", "fetch_status")


def fill_originator_names(spark: SparkSession, folder: str) -> DataFrame:
    """Instances with missing originator names filled from current profiles."""
    return U.fill_names(archived_instances(spark, folder), "originator_user_id", "originator_user_name",
                        history(spark, folder, False)).select(
        "corp_id", "process_instance_id", "originator_user_name", "filled")


def fill_approver_names(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks with missing approver names filled from current profiles."""
    return U.fill_names(archived_tasks(spark, folder), "approver_user_id", "approver_user_name",
                        history(spark, folder, False)).select(
        "corp_id", "process_instance_id", "task_id", "approver_user_name", "filled")


def users_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each task with the approver profile valid when the task started."""
    tasks = archived_tasks(spark, folder)
    return U.profile_as_of(tasks, "approver_user_id", "start_time", history(spark, folder, True)).select(
        "corp_id", "process_instance_id", "task_id", "approver_user_id", "profile_name",
        F.col("profile_hash").alias("snapshot_hash"))


def representative_user(spark: SparkSession, folder: str) -> DataFrame:
    """One known user per tenant: an originator, else an approver, else a fetched profile."""
    documents = materialize(normalized_documents(spark, folder))
    inst = archived_instances(spark, folder, documents).select("corp_id", F.col("originator_user_id").alias("user_id"),
                                                               F.lit(1).alias("priority"))
    task = archived_tasks(spark, folder, documents).select("corp_id", F.col("approver_user_id").alias("user_id"),
                                                           F.lit(2).alias("priority"))
    prof = (history(spark, folder, False).filter(F.col("fetch_status") == "success")
            .select("corp_id", "user_id", F.lit(3).alias("priority")))
    cands = inst.unionByName(task).unionByName(prof).filter(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    best = cands.groupBy("corp_id").agg(F.min(F.struct("priority", "user_id")).alias("b"))
    return best.select("corp_id", "b.user_id", F.col("b.priority").cast("int").alias("priority"))


def _crawl_edges(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return L.department_edges(landed(spark, folder, "department_responses"))


def _latest_crawl(spark: SparkSession, folder: str) -> DataFrame:
    return L.latest_crawls(landed(spark, folder, "department_responses"))


def read_department_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of each tenant's latest crawl, flagged complete when no request failed."""
    edges, complete = _crawl_edges(spark, folder)
    latest = _latest_crawl(spark, folder)
    return (edges.join(latest, CRAWL, "left_semi").join(complete, CRAWL)
            .select("corp_id", "crawl_started_at", "parent_dept_id", "dept_id", "name", "complete"))


def _latest_paths(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    edges = read_department_listing(spark, folder)
    return DEP.build_paths(edges, ["corp_id"]), edges


def build_department_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's hierarchy from its latest crawl, with root-to-node paths."""
    paths, _ = _latest_paths(spark, folder)
    return paths.select("corp_id", "dept_id", "parent_dept_id", "name", "path_ids", "path_names")


def orphan_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of the latest crawls that cannot be reached from the root."""
    paths, edges = _latest_paths(spark, folder)
    return DEP.orphan_edges(edges, paths, ["corp_id"]).select("corp_id", "dept_id", "missing_parent", "name")


def department_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The stored tree after applying every crawl in order."""
    edges, complete = _crawl_edges(spark, folder)
    paths = DEP.build_paths(edges, CRAWL, trees=complete)
    return DEP.sync_tree(paths, complete)


def sync_departments(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the department tree after every crawl: complete ones overwrite and retire.

    The tree replaces table ``departments`` of the store at ``target``; without one, a new store is made.
    """
    return replaced("departments", department_tree(spark, folder), ["corp_id"], target)


def read_department_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members listed on the used pages of each tenant's latest crawl."""
    return L.read_department_members(landed(spark, folder, "member_responses"))


def _distinct_members(members: DataFrame) -> DataFrame:
    named = members.filter(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    return named.groupBy("corp_id", "user_id").agg(
        F.min_by("dept_id", F.struct("seq", "pos")).alias("first_dept_id"),
        F.count_distinct("dept_id").alias("dept_count"))


def distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's directory users once; the first sighting names the department."""
    return _distinct_members(read_department_members(spark, folder))


def department_subtree(spark: SparkSession, folder: str, dept_id: str = "1", corp_id: str | None = None) -> DataFrame:
    """A department's current descendants (itself included) with their depth below it."""
    tree = department_tree(spark, folder).filter("is_current")
    if corp_id is not None:
        tree = tree.filter(F.col("corp_id") == corp_id)
    return (tree.filter(F.array_contains("path_ids", dept_id))
            .select("corp_id", "dept_id", "name",
                    (F.size("path_ids") - F.array_position("path_ids", dept_id)).cast("int").alias("depth")))


def approvals_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Live approvals per current department, directly and including sub-departments."""
    tree = department_tree(spark, folder).filter("is_current")
    counts = (archived_instances(spark, folder).filter(F.col("deleted_at").isNull())
              .groupBy("corp_id", F.col("originator_dept_id").alias("dept_id")).agg(F.count("*").alias("n")))
    placed = counts.join(tree.select("corp_id", "dept_id", "path_ids"), ["corp_id", "dept_id"])
    total = (placed.select("corp_id", F.explode("path_ids").alias("dept_id"), "n")
             .groupBy("corp_id", "dept_id").agg(F.sum("n").alias("total")))
    return (tree.select("corp_id", "dept_id")
            .join(placed.select("corp_id", "dept_id", F.col("n").alias("direct")), ["corp_id", "dept_id"], "left")
            .join(total, ["corp_id", "dept_id"], "left")
            .select("corp_id", "dept_id", F.coalesce("direct", F.lit(0)).cast("long").alias("direct"),
                    F.coalesce("total", F.lit(0)).cast("long").alias("total")))


def directory_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: tree rows written by its latest crawl, members, and user outcomes."""
    edges, complete = _crawl_edges(spark, folder)
    latest = _latest_crawl(spark, folder).join(complete, CRAWL)
    latest_edges = edges.join(latest.select(*CRAWL), CRAWL, "left_semi")
    paths = DEP.build_paths(latest_edges, CRAWL, trees=latest)
    tree_rows = (paths.join(latest.filter("complete").select(*CRAWL), CRAWL, "left_semi")
                 .groupBy("corp_id").agg(F.count("*").alias("tree_rows")))
    members = _distinct_members(read_department_members(spark, folder))
    obs = _observations(spark, folder).join(members.select("corp_id", "user_id"), ["corp_id", "user_id"], "left_semi")
    hist = U.user_history(obs, with_failures=False, bulk=True)
    last_obs = obs.groupBy("corp_id", "user_id").agg(F.max_by("ok", "seq").alias("last_ok"),
                                                     F.max("seq").alias("last_seq"))
    last_success = obs.filter("ok").groupBy("corp_id", "user_id").agg(F.max("seq").alias("last_ok_seq"))
    opened = hist.select("corp_id", "user_id", F.col("opened_by_seq").alias("last_ok_seq"),
                         F.lit(True).alias("opened"))
    per_user = (members.select("corp_id", "user_id").join(last_obs, ["corp_id", "user_id"], "left")
                .join(last_success, ["corp_id", "user_id"], "left")
                .join(opened, ["corp_id", "user_id", "last_ok_seq"], "left")
                .withColumn("outcome", F.when(~F.coalesce("last_ok", F.lit(False)), F.lit("failed"))
                            .when(F.coalesce("opened", F.lit(False)), F.lit("changed"))
                            .otherwise(F.lit("skipped"))))
    users = per_user.groupBy("corp_id").agg(
        F.count("*").alias("members"),
        F.count_if(F.col("outcome") == "changed").alias("users_changed"),
        F.count_if(F.col("outcome") == "skipped").alias("users_skipped"),
        F.count_if(F.col("outcome") == "failed").alias("users_failed"))
    tenants = latest.select("corp_id").unionByName(members.select("corp_id")).distinct()
    return (tenants.join(tree_rows, "corp_id", "left").join(users, "corp_id", "left")
            .select("corp_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                 ("tree_rows", "members", "users_changed", "users_skipped", "users_failed")]))


def sync_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The directory sync per tenant, reporting what it wrote and how users fared."""
    return directory_outcomes(spark, folder)


def sync_outcomes(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Counts of metadata-sync outcomes per tenant, entity and action."""
    from sluice.plans.catalog import merge_template_names

    templates = (merge_template_names(spark, folder, as_of).filter(F.col("action").isin("inserted", "renamed"))
                 .select("corp_id", F.lit("template").alias("entity"), "action"))
    departments = department_tree(spark, folder).select("corp_id", F.lit("department").alias("entity"),
                                                        F.lit("written").alias("action"))
    counts = templates.unionByName(departments).groupBy("corp_id", "entity", "action").agg(F.count("*").alias("count"))
    users = directory_outcomes(spark, folder).select(
        "corp_id", F.lit("user").alias("entity"),
        F.explode(F.array(F.struct(F.lit("changed").alias("action"), F.col("users_changed").alias("count")),
                          F.struct(F.lit("skipped").alias("action"), F.col("users_skipped").alias("count")),
                          F.struct(F.lit("failed").alias("action"), F.col("users_failed").alias("count")))).alias("u")
    ).select("corp_id", "entity", "u.action", "u.count")
    return counts.unionByName(users).filter(F.col("count") > 0)
