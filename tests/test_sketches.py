"""Approximate metrics against exact answers computed from the same tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import repotide.queries as queries
from repotide.operators.metrics import approx_unique_contributors


def _commits(folder):
    columns = ["repo_id", "author_id", "git_author_email"]
    return pq.read_table(folder / "raw_commits.parquet", columns=columns).to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_contributor_estimate_within_five_percent(spark, data_root, scale):
    exact = defaultdict(set)
    for r in _commits(data_root / scale):
        key = (f"id:{r['author_id']}" if r["author_id"] is not None
               else f"email:{r['git_author_email'].lower()}" if r["git_author_email"] is not None else None)
        exact[r["repo_id"]]
        if key is not None:
            exact[r["repo_id"]].add(key)
    got = {r["repo_id"]: r["contributors_estimate"]
           for r in queries.approx_unique_contributors(spark, str(data_root / scale)).collect()}
    assert set(got) == set(exact)
    for repo, people in exact.items():
        n = len(people)
        assert (got[repo] == 0) if n == 0 else abs(got[repo] - n) <= 0.05 * n, (repo, n, got[repo])


def test_contributor_estimate_is_exact_for_small_repos_and_the_same_for_any_partitioning(spark):
    small = spark.range(40_000 * 19).selectExpr("id div 19 repo_id", "id % (2 + id div 19 % 18) author_id")
    large = spark.range(200_000).selectExpr("-1L repo_id", "id author_id")
    commits = small.unionAll(large).withColumn("git_author_email", F.lit(None).cast("string"))
    results = [{r["repo_id"]: r["contributors_estimate"] for r in approx_unique_contributors(rows).collect()}
               for rows in (commits.repartition(3), commits.repartition(11))]
    assert results[0] == results[1]
    assert abs(results[0].pop(-1) - 200_000) <= 0.05 * 200_000
    assert all(n == 2 + repo % 18 for repo, n in results[0].items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_commit_quantiles_within_one_percent_rank(spark, data_root, scale):
    counts = sorted(Counter(r["repo_id"] for r in _commits(data_root / scale)).values())
    n = len(counts)
    got = {r["q"]: r["commits_at_q"] for r in queries.approx_repo_commit_quantiles(spark, str(data_root / scale))
           .collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        target, slack = math.ceil(q * n), math.ceil(0.01 * n)
        ranks = [i for i, c in enumerate(counts, 1) if c == value]
        assert ranks and min(abs(i - target) for i in ranks) <= slack, (q, value)
