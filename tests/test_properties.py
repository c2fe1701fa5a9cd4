"""Properties: results do not depend on partitioning, and top-up quotas are never exceeded."""

from __future__ import annotations

from collections import Counter

import pytest

import repotide.queries as queries
from tests.compare import assert_same_rows, spark_rows

PARTITION_SENSITIVE = ["repo_activity_summary", "owner_activity_summary", "daily_repo_commits", "shared_commits",
                       "approx_unique_contributors", "quality_report", "dedup_first_seen", "next_user_batch"]


@pytest.mark.parametrize("name", PARTITION_SENSITIVE)
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    folder = str(data_root / "odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(getattr(queries, name)(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(getattr(queries, name)(spark, folder).repartition(7))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert_same_rows(many, one, name)


def test_top_up_quotas_hold(spark, data_root):
    folder = str(data_root / "sf0.01")
    commits = Counter(r["repo_id"] for r in queries.top_up_commits(spark, folder).collect())
    assert commits and max(commits.values()) <= 3
    shas = [r["sha"] for r in queries.top_up_commits(spark, folder).collect()]
    assert len(shas) == len(set(shas))
    issues = Counter(r["repo_id"] for r in queries.top_up_issues(spark, folder).collect())
    assert max(issues.values(), default=0) <= 10
    ranks = queries.quota_per_parent(spark, folder).collect()
    assert all(1 <= r["rank"] <= 5 for r in ranks)
