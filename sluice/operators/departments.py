"""Department hierarchy: paths from the root, orphans and crawl-by-crawl sync."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import materialize, release

ROOT_ID = "1"
ROOT_NAME = "ROOT"


class OrphanDepartmentError(ValueError):
    """Raised in strict mode when an edge cannot be reached from the root."""


def conflicting_trees(edges: DataFrame, tree_key: Sequence[str]) -> DataFrame:
    """Trees with a department listed under two different edges, or an edge into the root."""
    k = list(tree_key)
    distinct = edges.select(*k, "parent_dept_id", "dept_id", "name").distinct()
    twice = distinct.groupBy(*k, "dept_id").count().filter(F.col("count") > 1).select(*k)
    into_root = distinct.filter(F.col("dept_id") == ROOT_ID).select(*k)
    return twice.unionByName(into_root).distinct()


class TreeTooDeepError(ValueError):
    """Raised when a walk with a depth limit still has departments to reach."""


def build_paths(edges: DataFrame, tree_key: Sequence[str], max_depth: int | None = None,
                trees: DataFrame | None = None) -> DataFrame:
    """Root-to-node id and name paths for every department reachable from the root.

    One join per level: the frontier (the last level's rows) joins the edges on
    (tree, parent).  Trees with conflicting edges give no rows.  ``trees`` names
    all trees; one without edges then has its root alone.  Each edge is
    used once, so a detached cycle is never reached and the walk ends after
    the deepest level: every department has one parent edge, so it sits on
    exactly one level, and the walk takes at most one join per department
    depth.  There is no default depth limit, so no deep department is ever
    dropped; with ``max_depth`` set, a tree deeper than it raises
    ``TreeTooDeepError`` instead of returning a truncated walk.  Each level is
    materialized (written to the shared checkpoint folder when there is one),
    so a level's plan is a scan of the previous level rather than the whole
    walk so far, and a lost executor costs one level, not the walk.  The edges
    are materialized too: every level joins them.
    """
    k = list(tree_key)
    edges = materialize(edges.select(*k, "parent_dept_id", "dept_id", "name").distinct())
    conflicting = conflicting_trees(edges, k)
    clean = materialize(edges.join(conflicting, k, "left_anti"))
    trees = (clean if trees is None else trees.join(conflicting, k, "left_anti")).select(*k).distinct()
    root = materialize(trees.select(*k, F.lit(ROOT_ID).alias("dept_id"), F.lit(None).cast("string").alias("parent_dept_id"),
                                    F.lit(ROOT_NAME).alias("name"), F.array(F.lit(ROOT_ID)).alias("path_ids"),
                                    F.array(F.lit(ROOT_NAME)).alias("path_names")))
    levels = [root]
    frontier = root
    child = clean.select(*k, "parent_dept_id", F.col("dept_id").alias("_child"), F.col("name").alias("_name"))
    depth = 0
    while True:
        depth += 1
        nxt = (frontier.select(*k, F.col("dept_id").alias("parent_dept_id"), "path_ids", "path_names")
               .join(child, k + ["parent_dept_id"])
               .select(*k, F.col("_child").alias("dept_id"), "parent_dept_id", F.col("_name").alias("name"),
                       F.concat("path_ids", F.array("_child")).alias("path_ids"),
                       F.concat("path_names", F.array("_name")).alias("path_names")))
        nxt = materialize(nxt)
        if nxt.isEmpty():
            break
        if max_depth is not None and depth > max_depth:
            raise TreeTooDeepError(f"departments remain below depth {max_depth}")
        levels.append(nxt)
        frontier = nxt
    release(edges, clean)
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def orphan_edges(edges: DataFrame, paths: DataFrame, tree_key: Sequence[str]) -> DataFrame:
    """Edges whose department has no path: all edges minus the reachable ones."""
    k = list(tree_key)
    return (edges.select(*k, "dept_id", F.col("parent_dept_id").alias("missing_parent"), "name").distinct()
            .join(paths.select(*k, "dept_id"), k + ["dept_id"], "left_anti"))


def check_no_orphans(orphans: DataFrame) -> None:
    """Strict mode: fail naming a missing parent if any orphan exists."""
    first = orphans.select("missing_parent").limit(1).collect()
    if first:
        raise OrphanDepartmentError(f"department parent {first[0]['missing_parent']} is not reachable from the root")


def sync_tree(paths: DataFrame, crawls: DataFrame) -> DataFrame:
    """Apply complete crawls in order to an empty tree.

    ``paths`` holds the rows each crawl writes (keyed by corp_id and
    crawl_started_at), its root at least; ``crawls`` lists every crawl with its
    ``complete`` flag.  A crawl without rows had conflicting edges: like an
    incomplete one, it leaves the tenant's tree as it is.
    A department's values come from the last complete crawl that wrote it; it
    is current when the tenant's latest complete crawl wrote it, otherwise it
    was retired by the first complete crawl after its last write.
    """
    # Each use below would read every level of the tree again.
    complete = materialize(crawls.filter("complete").select("corp_id", "crawl_started_at")
                           .join(paths.select("corp_id", "crawl_started_at").distinct(), ["corp_id", "crawl_started_at"], "left_semi"))
    written = paths.join(complete, ["corp_id", "crawl_started_at"], "left_semi")
    t = F.col("crawl_started_at")
    per_dept = written.groupBy("corp_id", "dept_id").agg(
        F.max_by(F.struct("parent_dept_id", "name", "path_ids", "path_names"), t).alias("v"),
        F.min(t).alias("created_at"), F.max(t).alias("last_sync_at"))
    latest = complete.groupBy("corp_id").agg(F.max("crawl_started_at").alias("_latest"))
    # The crawl that retires a department is the complete crawl right after its last write.
    following = complete.withColumn(
        "_retired_at", F.lead("crawl_started_at").over(Window.partitionBy("corp_id").orderBy("crawl_started_at")))
    retire = following.select("corp_id", F.col("crawl_started_at").alias("last_sync_at"), "_retired_at")
    return (per_dept.join(latest, "corp_id").join(retire, ["corp_id", "last_sync_at"], "left")
            .select("corp_id", "dept_id", "v.parent_dept_id", "v.name", "v.path_ids", "v.path_names",
                    (F.col("last_sync_at") == F.col("_latest")).alias("is_current"), "last_sync_at",
                    "created_at", F.coalesce("_retired_at", "last_sync_at").alias("updated_at")))
