"""Repos that share history, and identities that belong to one person: connected components over stored commits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.operators.components import components
from repotide.session import written


def fork_families(raw_commits: DataFrame) -> DataFrame:
    """The family of each repo with commits: repos that hold a common sha, directly or through other repos.

    Returns repo_id, family_id (the family's smallest repo_id), family_repos and family_commits (its distinct shas). A sha in n
    repos makes n - 1 links, each to the smallest of them. Since all its repos are in one family, a family's shas can be counted
    by that smallest repo.
    """
    held = written(raw_commits.select("repo_id", "sha").distinct(), "held-commits")
    first = held.groupBy("sha").agg(F.min("repo_id").alias("first_repo"), F.count("*").alias("n"))
    links = held.join(first.where("n > 1"), "sha").where("repo_id != first_repo").select("repo_id", "first_repo").distinct()
    roots = components(links).select(F.col("node").alias("repo_id"), F.col("root").alias("family_id"))
    owned = first.groupBy(F.col("first_repo").alias("repo_id")).agg(F.count("sha").alias("n_first"))
    repos = (held.select("repo_id").distinct().join(roots, "repo_id", "left").join(owned, "repo_id", "left")
             .withColumn("family_id", F.coalesce("family_id", "repo_id")))
    sizes = repos.groupBy("family_id").agg(F.count("*").alias("family_repos"),
                                           F.coalesce(F.sum("n_first"), F.lit(0)).alias("family_commits"))
    return repos.select("repo_id", "family_id").join(sizes, "family_id").select("repo_id", "family_id", "family_repos", "family_commits")


def _identities(who: str) -> list:
    account, email = F.col(f"{who}_id"), F.col(f"git_{who}_email")
    return [F.concat(F.lit("id:"), account.cast("string")).alias("account"),
            F.when(F.trim(email) != "", F.concat(F.lit("email:"), F.lower(email))).alias("email")]


def contributors(raw_commits: DataFrame) -> DataFrame:
    """The person behind each account and e-mail that commits name.

    An account and an e-mail that stand on one commit, as its author or as its committer, belong to one person, and so do
    identities connected through others. Returns identity (`id:` and the account, or `email:` and the lower-cased address),
    contributor_id (the person's smallest identity), n_identities, and n_commits and n_repos of which the person is the author.
    """
    authored = written(raw_commits.select(*_identities("author"), "sha", "repo_id").distinct(), "authored")
    pairs = authored.select("account", "email").unionAll(raw_commits.select(*_identities("committer"))).distinct()
    pairs = written(pairs, "identity-pairs")
    roots = written(components(pairs.where("account IS NOT NULL AND email IS NOT NULL")), "people")
    people = (pairs.select(F.explode(F.array("account", "email")).alias("identity")).where("identity IS NOT NULL").distinct()
              .join(roots.withColumnRenamed("node", "identity"), "identity", "left")
              .select("identity", F.coalesce("root", "identity").alias("contributor_id")))
    people = written(people, "identities")
    work = (authored.select(F.coalesce("account", "email").alias("identity"), "sha", "repo_id").where("identity IS NOT NULL")
            .join(people, "identity").groupBy("contributor_id")
            .agg(F.count_distinct("sha").alias("n_commits"), F.count_distinct("repo_id").alias("n_repos")))
    sizes = people.groupBy("contributor_id").agg(F.count("*").alias("n_identities"))
    return people.join(sizes, "contributor_id").join(work, "contributor_id", "left").select(
        "identity", "contributor_id", "n_identities", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_commits", "n_repos")))
