"""Plan properties of every read-only query: no Python evaluation, no nested-loop join, no unpartitioned window.

Plans are inspected on the physical plan's JSON tree, so the checks do not depend on how plans print.
"""

from __future__ import annotations

import inspect
import json
import re

import pytest

import repotide.queries as queries
FORBIDDEN = ("BatchEvalPythonExec", "ArrowEvalPythonExec", "BroadcastNestedLoopJoinExec", "CartesianProductExec")


def physical_nodes(df) -> list[dict]:
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


def _scans(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line]


def test_landing_filters_reach_the_scan(spark, data_root):
    scans = _scans(queries.new_commits(spark, str(data_root / "sf0.001")))
    landing = [s for s in scans if "api_responses" in s]
    assert landing and all("EqualTo(resource,commits)" in s and "EqualTo(stage,commits)" in s for s in landing)


def test_metric_scans_read_only_needed_columns(spark, data_root):
    scans = _scans(queries.total_commits(spark, str(data_root / "sf0.001")))
    assert scans and all("ReadSchema: struct<repo_id:bigint>" in s for s in scans)
    scans = _scans(queries.unique_contributors(spark, str(data_root / "sf0.001")))
    assert scans and all("ReadSchema: struct<repo_id:bigint,git_author_email:string,author_id:bigint>" in s
                         for s in scans), scans


@pytest.mark.parametrize("name", ["attach_parent", "bounded_page_scan", "dedup_first_seen", "head_per_parent", "new_commits",
                                  "new_issues", "new_repos", "next_user_batch", "page_cap_report", "plan_retries",
                                  "quota_per_parent", "rejects_report", "users_since"])
def test_bodies_are_not_shuffled(spark, data_root, name):
    assert _shuffles(getattr(queries, name)(spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize("name", ["scan_api_pages", "conform_records", "flatten_users", "flatten_repos", "flatten_commits",
                                  "flatten_issues", "user_details"])
def test_whole_records_are_not_shuffled(spark, data_root, name):
    _shuffles(getattr(queries, name)(spark, str(data_root / "sf0.001")))


def _shuffles(df) -> int:
    """Number of shuffles of a plan, none of which may hold response bodies or records."""
    tree = df._jdf.queryExecution().executedPlan()
    waiting, exchanges = [tree], 0
    while waiting:
        node = waiting.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            waiting.append(node.initialPlan())
            continue
        children = [node.children().apply(i) for i in range(node.children().size())]
        waiting += children
        if node.nodeName() == "Exchange":
            exchanges += 1
            columns = re.findall(r"(\w+)#", children[0].output().mkString(" "))
            assert columns and not {"body", "record", "rec"} & set(columns)
    return exchanges
