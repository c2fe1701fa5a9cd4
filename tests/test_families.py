"""Fork families and contributors against union-find in plain Python. All commits are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from repotide.operators.components import components
from repotide.operators.families import contributors, fork_families


def _expected(held):
    family = {repo: repo for repo, _ in held}

    def root(repo):
        while family[repo] != repo:
            family[repo] = family[family[repo]]
            repo = family[repo]
        return repo

    first = {}
    for repo, sha in held:
        a, b = root(first.setdefault(sha, repo)), root(repo)
        family[max(a, b)] = min(a, b)
    repos = Counter(root(repo) for repo in family)
    commits = Counter(root(repo) for repo in first.values())
    return {(repo, root(repo), repos[root(repo)], commits[root(repo)]) for repo in family}


def _random_repos(seed):
    choose = random.Random(seed)
    return [(choose.randint(1, 60), f"sha{choose.randint(1, 110)}") for _ in range(130)]


@pytest.mark.parametrize("held", [
    _random_repos(1), _random_repos(2), [*_random_repos(3), *_random_repos(3)],
    [(1000 - i, f"sha{i + step}") for i in range(1000) for step in (0, 1)],
    [(i, "everywhere") for i in range(500)] + [(7, "SHA"), (900, "sha")],
], ids=["random", "other", "repeated", "chain", "one-sha"])
def test_families_equal_union_find(spark, held):
    found = fork_families(spark.createDataFrame(held, "repo_id long, sha string"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(_expected(held))


def test_a_shared_sha_makes_few_links(spark):
    links = spark.range(1, 2000).select("id", F.lit(0).cast("long").alias("root"))
    assert components(links).count() == 1999


def test_identities_without_a_partner_and_without_commits(spark):
    rows = [(1, None, 2, "Web@x", "a", 10), (None, "ME@x", 1, "me@X", "b", 10), (None, " ", None, None, "c", 11),
            (3, "", None, "", "d", 12)]
    commits = spark.createDataFrame(rows, "author_id long, git_author_email string, committer_id long, git_committer_email string,"
                                          " sha string, repo_id long")
    assert {tuple(r) for r in contributors(commits).collect()} == {
        ("id:1", "email:me@x", 2, 2, 1), ("email:me@x", "email:me@x", 2, 2, 1), ("id:2", "email:web@x", 2, 0, 0),
        ("email:web@x", "email:web@x", 2, 0, 0), ("id:3", "id:3", 1, 1, 1)}
