"""Department paths and type-2 user history on hand-built inputs."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sluice.operators.departments import TreeTooDeepError, build_paths, orphan_edges, sync_tree
from sluice.plans.catalog import merge_template_names
from sluice.plans.directory import directory_outcomes, representative_user, sync_directory, sync_outcomes
from sluice.sources.landed import LANDED_SCHEMAS

T0 = datetime(2026, 4, 1)


def _brute_paths(edges):
    children = {}
    for parent, child, name in edges:
        children.setdefault(parent, []).append((child, name))
    out, stack = {"1": (["1"], ["ROOT"])}, ["1"]
    while stack:
        node = stack.pop()
        for child, name in children.get(node, []):
            if child not in out:
                ids, names = out[node]
                out[child] = (ids + [child], names + [name])
                stack.append(child)
    return out


def test_paths_match_a_walk_from_the_root(spark):
    # A made-up department tree.
    edges = [("1", "2", "销售"), ("1", "3", "研发"), ("2", "4", "华东"), ("4", "5", "上海"),
             ("3", "6", "研发"),                       # names repeat across departments
             ("8", "9", "孤儿"),                       # parent never listed
             ("10", "11", "环"), ("11", "10", "环")]    # detached cycle
    df = spark.createDataFrame([("c",) + e for e in edges], "corp_id string, parent_dept_id string, "
                                                             "dept_id string, name string")
    paths = build_paths(df, ["corp_id"], max_depth=16)
    got = {r["dept_id"]: (list(r["path_ids"]), list(r["path_names"])) for r in paths.collect()}
    assert got == _brute_paths(edges)
    orphans = {r["dept_id"] for r in orphan_edges(df, paths, ["corp_id"]).collect()}
    assert orphans == {"9", "10", "11"}


def test_deep_chain_is_walked_whole_and_a_depth_limit_raises(spark):
    # A made-up chain of departments, each under the previous one.
    edges = [(str(i), str(i + 1), f"d{i + 1}") for i in range(1, 13)]
    df = spark.createDataFrame([("c",) + e for e in edges], "corp_id string, parent_dept_id string, "
                                                             "dept_id string, name string")
    got = {r["dept_id"]: (list(r["path_ids"]), list(r["path_names"])) for r in build_paths(df, ["corp_id"]).collect()}
    assert got == _brute_paths(edges)
    assert len(got["13"][0]) == 13
    with pytest.raises(TreeTooDeepError):
        build_paths(df, ["corp_id"], max_depth=5)


def _observations(spark, rows):
    return spark.createDataFrame(rows, "corp_id string, user_id string, seq long, fetched_at timestamp, ok boolean, "
                                       "name string, title string, avatar string, dept_id_list array<string>, "
                                       "error_text string")


def test_edges_are_computed_once_however_deep_the_tree(spark):
    # Made-up edges: two rows that come twice, one without a parent, and a tenant whose root is a child.
    rows = [("c", str(i), str(i + 1), f"d{i + 1}") for i in range(1, 6)] * 2 + [("c", None, "20", None), ("d", "1", "2", "x"), ("d", "2", "1", "y")]
    computed = spark.sparkContext.accumulator(0)

    def counted(name):
        computed.add(1)
        return name

    edges = spark.createDataFrame(rows, "corp_id string, parent_dept_id string, dept_id string, name string")
    paths = build_paths(edges.withColumn("name", F.udf(counted)("name")), ["corp_id"])
    assert {(r["corp_id"], r["dept_id"]): r["path_ids"] for r in paths.collect()} == {
        ("c", str(i)): [str(n) for n in range(1, i + 1)] for i in range(1, 7)}
    assert computed.value == len(rows)


def test_sync_keeps_the_tree_unless_a_crawl_is_complete_and_consistent(spark):
    """Three tenants are crawled twice; the second crawl lists nothing, conflicts, or is incomplete."""
    first, second = datetime(2026, 1, 1), datetime(2026, 2, 1)
    edges = [(corp, first, "1", "10", "sales") for corp in "abc"]
    edges += [("b", second, "1", "20", "x"), ("b", second, "10", "20", "x"), ("c", second, "1", "30", "y")]
    edges = spark.createDataFrame(edges, "corp_id string, crawl_started_at timestamp, parent_dept_id string, dept_id string, name string")
    crawls = spark.createDataFrame([(corp, at, at == first or corp != "c") for corp in "abc" for at in (first, second)],
                                   "corp_id string, crawl_started_at timestamp, complete boolean")
    paths = build_paths(edges, ["corp_id", "crawl_started_at"], trees=crawls)
    tree = {(r.corp_id, r.dept_id): r for r in sync_tree(paths, crawls).collect()}
    assert {k: r.is_current for k, r in tree.items()} == {
        ("a", "1"): True, ("a", "10"): False, ("b", "1"): True, ("b", "10"): True, ("c", "1"): True, ("c", "10"): True}
    assert tree["a", "1"].last_sync_at == tree["a", "10"].updated_at == second
    assert tree["b", "10"].last_sync_at == first


def test_sync_reads_the_paths_twice(spark):
    """Made-up paths of one crawl are read to find the crawls that count, and for the tree itself."""
    rows, at = spark.sparkContext.accumulator(0), datetime(2026, 1, 1)

    def counted(corp):
        rows.add(1)
        return corp

    edges = spark.createDataFrame([("a", at, "1", "10", "sales"), ("a", at, "10", "11", "north")],
                                  "corp_id string, crawl_started_at timestamp, parent_dept_id string, dept_id string, name string")
    crawls = spark.createDataFrame([("a", at, True)], "corp_id string, crawl_started_at timestamp, complete boolean")
    paths = build_paths(edges, ["corp_id", "crawl_started_at"]).withColumn("corp_id", F.udf(counted).asNondeterministic()("corp_id"))
    assert {r.dept_id for r in sync_tree(paths, crawls).collect()} == {"1", "10", "11"}
    assert rows.value == 2 * 3


def test_sync_outcomes_count_templates_and_users(spark, small):
    as_of = "2026-07-01 00:00:00"
    got = {(r["corp_id"], r["entity"], r["action"]): r["count"] for r in sync_outcomes(spark, small, as_of).collect()}
    templates = Counter((r["corp_id"], "template", r["action"]) for r in merge_template_names(spark, small, as_of).collect()
                        if r["action"] in ("inserted", "renamed"))
    users = {(r["corp_id"], "user", action): r[f"users_{action}"] for r in directory_outcomes(spark, small).collect()
             for action in ("changed", "skipped", "failed") if r[f"users_{action}"]}
    assert templates and users
    assert {k: n for k, n in got.items() if k[1] != "department"} == templates | users


def test_empty_crawl_writes_its_root(spark, tmp_path):
    """Made-up responses: one tenant's complete crawl lists nothing, another's fails, a third's has one department."""
    day = datetime(2026, 1, 1)
    bodies = {"none": '{"errcode":0,"result":[]}', "failed": '{"errcode":5}', "one": '{"errcode":0,"result":[{"dept_id":7,"name":"A","parent_id":1}]}'}
    rows = {"department_responses": [(i, corp, day, day, "1", body, None) for i, (corp, body) in enumerate(bodies.items())]
            + [(9, "one", day, day, "7", bodies["none"], None)]}
    for table in ("department_responses", "member_responses", "user_responses"):
        spark.createDataFrame(rows.get(table, []), LANDED_SCHEMAS[table]).write.parquet(str(tmp_path / f"{table}.parquet"))
    got = {r.corp_id: r.tree_rows for r in sync_directory(spark, str(tmp_path)).collect()}
    assert got == {"none": 1, "failed": 0, "one": 2}


def test_representative_user_parses_documents_once(spark, small):
    read = representative_user(spark, small).inputFiles()
    assert read and not any("detail_responses" in file for file in read)
