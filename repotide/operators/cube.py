"""Activity totals for dashboards, with every subtotal: distinct counts can't be added up from smaller groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.columns import contributor_key, to_instant, utc_day

DIMENSIONS = {"by_month": "month", "by_language": "repo_language", "by_owner_type": "owner_type"}
MEASURES = ("commits", "issues", "repos", "contributors")


def activity_cube(raw_users: DataFrame, raw_repos: DataFrame, raw_commits: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """Distinct commits, issues, repos and contributors by month, repo language and owner type, and by all subsets of these.

    `by_month`, `by_language` and `by_owner_type` say which of the three a row is by; the others are null in it. A repo stored
    with several languages or owners counts with the smallest. Facts become distinct (dimensions, measure, value) rows before
    the eight groupings are made, so a busy repo is small by then.
    """
    def facts(raw: DataFrame, date: str, **values) -> DataFrame:
        month = F.trunc(utc_day(to_instant(date)), "month").alias("month")
        values |= {"repos": F.col("repo_id").cast("string")}
        pairs = F.array(*(F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in values.items()))
        return raw.select("repo_id", month, F.explode(pairs).alias("fact")).select("repo_id", "month", "fact.*").distinct()

    found = facts(raw_commits, "git_author_date", commits=F.col("sha"), contributors=contributor_key()).unionByName(
        facts(raw_issues, "created_at", issues=F.col("issue_id").cast("string")))
    types = raw_users.groupBy(F.col("user_id").alias("owner_id")).agg(F.min("user_type").alias("owner_type"))
    repos = raw_repos.groupBy("repo_id").agg(F.min("repo_language").alias("repo_language"), F.min("owner_id").alias("owner_id"))
    repos = repos.join(types, "owner_id", "left").select("repo_id", "repo_language", "owner_type")
    rows = found.join(repos, "repo_id", "left").select(*DIMENSIONS.values(), "measure", "value").distinct()
    subsets = F.array(*(F.struct(*(F.lit(bool(subset >> i & 1)).alias(flag) for i, flag in enumerate(DIMENSIONS)))
                        for subset in range(1 << len(DIMENSIONS))))
    grouped = rows.withColumn("used", F.explode(subsets)).select(
        "used.*", *(F.when(F.col(f"used.{flag}"), F.col(name)).alias(name) for flag, name in DIMENSIONS.items()), "measure", "value")
    return grouped.distinct().groupBy(*DIMENSIONS, *DIMENSIONS.values()).agg(
        *(F.count(F.when(F.col("measure") == m, F.col("value"))).alias(f"n_{m}") for m in MEASURES))
