"""What the collector should request next: first requests of a load cycle, and requests that never succeeded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.operators.incremental import owner_repos
from repotide.schemas import REQUEST_COLUMNS
from repotide.sources.landing import classify

LISTING_SIZES = {"user_list": 20, "repos": 20, "commits": 100, "issues": 100}


def first_requests(raw_users: DataFrame, raw_repos: DataFrame) -> DataFrame:
    """The first request of every listing that a load cycle reads, planned from the stored tables.

    New users are listed from the largest stored id on. Stored users have their repos listed, and stored repos with a stored
    owner their commits and, where enabled, their issues.
    """
    repos = owner_repos(raw_users, raw_repos)
    nothing = F.lit(None).cast("string")

    def requests(targets: DataFrame, stage: str, resource: str) -> DataFrame:
        return targets.select(F.lit(stage).alias("stage"), F.lit(resource).alias("resource"), "login", "repo_name",
                              F.lit(1).alias("page"), F.lit(LISTING_SIZES[resource]).alias("per_page"), "since_user_id")

    cursor = raw_users.agg(F.coalesce(F.max("user_id"), F.lit(0)).cast("bigint").alias("since_user_id"))
    no_cursor = F.lit(None).cast("bigint").alias("since_user_id")
    owners = raw_users.select("login").distinct().select("login", nothing.alias("repo_name"), no_cursor)
    names = repos.select("login", "repo_name").distinct().withColumn("since_user_id", no_cursor)
    with_issues = repos.where("has_issues").select("login", "repo_name").distinct().withColumn("since_user_id", no_cursor)
    return (requests(cursor.select(nothing.alias("login"), nothing.alias("repo_name"), "since_user_id"), "initial", "user_list")
            .unionByName(requests(owners, "repos", "repos"))
            .unionByName(requests(names, "commits", "commits"))
            .unionByName(requests(with_issues, "issues", "issues")))


def failed_requests(responses: DataFrame) -> DataFrame:
    """Requests of which every response is an error, with the number of distinct responses and the latest fetch.

    `responses` may hold copies of a row. Bodies are compared by digest, so they stay out of the shuffle.
    """
    answer = F.struct("status", F.sha2("body", 256).alias("body"), "fetched_at", "landed_at")
    rows = classify(responses).select(*REQUEST_COLUMNS, "fetched_at", (F.col("outcome") == "error").alias("failed"),
                                      answer.alias("answer"))
    return (rows.groupBy(*REQUEST_COLUMNS)
            .agg(F.count_distinct("answer").alias("n_attempts"), F.max("fetched_at").alias("last_fetched_at"),
                 F.bool_and("failed").alias("failed"))
            .where("failed").drop("failed"))
