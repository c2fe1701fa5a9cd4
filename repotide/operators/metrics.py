"""Repository activity metrics over the commit and issue tables.

Every metric is one declarative aggregation that Spark plans with map-side partial aggregation. Distinct counts
(active days, contributors) are rewritten by Catalyst into an aggregation on (repo, value) first and a count per
repo second, so a hot repository (one repo may hold a tenth of all commits) is spread over many tasks before it
is reduced. Facts are aggregated *before* any join to the repo dimension, so joins see one row per repo.

Definitions:

* a commit's instant is its author date (ISO-8601 with `Z` or an offset) and its day is the UTC date;
  rows without a date count as commits but have no day or instant;
* a contributor is the linked account (`id:<author_id>`) or else the lower-cased git e-mail
  (`email:<address>`); rows with neither are not counted;
* every stored row counts, so duplicate rows and commits shared by forks count once per row.

Pull requests are issue rows too (their `html_url` has `/pull/`), as the source lists them with issues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.columns import contributor_key, to_instant, utc_day


def commit_events(raw_commits: DataFrame) -> DataFrame:
    """repo_id, sha, instant, day and contributor of every commit row."""
    instant = to_instant("git_author_date")
    return raw_commits.select("repo_id", "sha", instant.alias("instant"), utc_day(instant).alias("day"),
                              contributor_key().alias("contributor"))


def commit_activity(raw_commits: DataFrame) -> DataFrame:
    """Per repo_id: total_commits, active_commit_days, avg_commits_per_active_day, unique_contributors,
    first_commit_at, last_commit_at, span_days. Unused columns are pruned by the optimizer."""
    ev = commit_events(raw_commits)
    agg = ev.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("total_commits"),
        F.count_distinct("day").alias("active_commit_days"),
        F.count_distinct("contributor").alias("unique_contributors"),
        F.min("instant").alias("first_commit_at"),
        F.max("instant").alias("last_commit_at"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return agg.select(
        "repo_id", "total_commits", "active_commit_days",
        F.try_divide(F.col("total_commits").cast("double"),
                     F.nullif(F.col("active_commit_days"), F.lit(0)).cast("double"))
        .alias("avg_commits_per_active_day"),
        "unique_contributors", "first_commit_at", "last_commit_at",
        F.datediff("last_day", "first_day").alias("span_days"),
    )


def total_commits(raw_commits: DataFrame) -> DataFrame:
    return commit_activity(raw_commits).select("repo_id", "total_commits")


def active_commit_days(raw_commits: DataFrame) -> DataFrame:
    return commit_activity(raw_commits).select("repo_id", "active_commit_days")


def avg_commits_per_active_day(raw_commits: DataFrame) -> DataFrame:
    return commit_activity(raw_commits).select("repo_id", "avg_commits_per_active_day")


def unique_contributors(raw_commits: DataFrame) -> DataFrame:
    return commit_activity(raw_commits).select("repo_id", "unique_contributors")


def commit_activity_span(raw_commits: DataFrame) -> DataFrame:
    return commit_activity(raw_commits).select("repo_id", "first_commit_at", "last_commit_at", "span_days")


def issue_engagement(raw_issues: DataFrame) -> DataFrame:
    """Per repo_id: issue counts by state, total and mean comments and reactions (NULLs ignored)."""
    return raw_issues.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("total_issues"),
        F.count_if(F.col("issue_state") == "open").alias("open_issues"),
        F.count_if(F.col("issue_state") == "closed").alias("closed_issues"),
        F.coalesce(F.sum("issue_comments"), F.lit(0)).cast("bigint").alias("total_comments"),
        F.avg("issue_comments").alias("avg_comments"),
        F.coalesce(F.sum("reaction_total_count"), F.lit(0)).cast("bigint").alias("total_reactions"),
        F.avg("reaction_total_count").alias("avg_reactions"),
    )


def pull_request_share(raw_issues: DataFrame) -> DataFrame:
    """Per repo: issue rows, how many are pull requests (web URL with `/pull/`), plain issues, and the share.

    The source lists pull requests among issues, so issue counts mix both; this splits them.
    """
    is_pull = F.coalesce(F.col("html_url").contains("/pull/"), F.lit(False))
    counts = raw_issues.groupBy("repo_id").agg(F.count(F.lit(1)).alias("total_items"),
                                               F.count_if(is_pull).alias("pull_requests"))
    return counts.select("repo_id", "total_items", "pull_requests",
                         (F.col("total_items") - F.col("pull_requests")).alias("plain_issues"),
                         (F.col("pull_requests") / F.col("total_items")).alias("pull_request_share"))


def owner_logins(raw_users: DataFrame) -> DataFrame:
    """user_id -> smallest stored login (a user stored twice may differ in letter case)."""
    return raw_users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("login").alias("login"))


_COMMIT_ZEROS = ("total_commits", "active_commit_days", "unique_contributors")
_ISSUE_ZEROS = ("total_issues", "open_issues", "closed_issues", "total_comments", "total_reactions")


def repo_activity_summary(raw_users: DataFrame, raw_repos: DataFrame, raw_commits: DataFrame,
                          raw_issues: DataFrame) -> DataFrame:
    """One row per stored repo with its owner's login and every commit and issue metric.

    Repos are first reduced to one row per repo_id; commit and issue metrics are aggregated per repo before the
    left joins, so duplicate repo rows never multiply counts and inactive repos get zeros and NULL ratios.
    """
    repos = raw_repos.groupBy("repo_id").agg(F.min("repo_name").alias("repo_name"),
                                             F.min("owner_id").alias("owner_id"))
    owners = owner_logins(raw_users).withColumnRenamed("user_id", "owner_id").withColumnRenamed(
        "login", "owner_login")
    out = (repos.join(owners, "owner_id", "left")
           .join(commit_activity(raw_commits), "repo_id", "left")
           .join(issue_engagement(raw_issues), "repo_id", "left"))
    fills = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in _COMMIT_ZEROS + _ISSUE_ZEROS}
    return out.select(
        "repo_id", "repo_name", "owner_id", "owner_login", fills["total_commits"].alias("total_commits"),
        fills["active_commit_days"].alias("active_commit_days"), "avg_commits_per_active_day",
        fills["unique_contributors"].alias("unique_contributors"), "first_commit_at", "last_commit_at",
        "span_days", *[fills[c].alias(c) for c in ("total_issues", "open_issues", "closed_issues",
                                                   "total_comments")],
        "avg_comments", fills["total_reactions"].alias("total_reactions"), "avg_reactions")


def daily_repo_commits(raw_commits: DataFrame) -> DataFrame:
    """Commits and distinct contributors per repo and UTC day; undated rows left out."""
    return (commit_events(raw_commits).where(F.col("day").isNotNull())
            .groupBy("repo_id", "day")
            .agg(F.count(F.lit(1)).alias("n_commits"), F.count_distinct("contributor").alias("n_contributors")))


def owner_activity_summary(raw_users: DataFrame, raw_repos: DataFrame, raw_commits: DataFrame,
                           raw_issues: DataFrame) -> DataFrame:
    """Per repo owner: repos, commit rows, issue rows, open issues and distinct contributors over its repos.

    Commits are first reduced to (repo, contributor) pairs and per-repo counts, so the join to owners sees
    pre-aggregated rows, not raw commits.
    """
    owned = raw_repos.where(F.col("owner_id").isNotNull()).select("owner_id", "repo_id").distinct()
    commit_counts = raw_commits.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_commits"))
    issue_counts = raw_issues.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("n_issues"), F.count_if(F.col("issue_state") == "open").alias("n_open"))
    pairs = (raw_commits.select("repo_id", contributor_key().alias("contributor"))
             .where(F.col("contributor").isNotNull()).distinct())
    contributors = (pairs.join(owned, "repo_id").select("owner_id", "contributor").distinct()
                    .groupBy("owner_id").agg(F.count(F.lit(1)).alias("unique_contributors")))
    per_owner = (owned.join(commit_counts, "repo_id", "left").join(issue_counts, "repo_id", "left")
                 .groupBy("owner_id").agg(
                     F.count_distinct("repo_id").alias("n_repos"),
                     F.coalesce(F.sum("n_commits"), F.lit(0)).cast("bigint").alias("total_commits"),
                     F.coalesce(F.sum("n_issues"), F.lit(0)).cast("bigint").alias("total_issues"),
                     F.coalesce(F.sum("n_open"), F.lit(0)).cast("bigint").alias("open_issues")))
    owners = owner_logins(raw_users).withColumnRenamed("user_id", "owner_id").withColumnRenamed(
        "login", "owner_login")
    return (per_owner.join(owners, "owner_id", "left").join(contributors, "owner_id", "left")
            .select("owner_id", "owner_login", "n_repos", "total_commits", "total_issues", "open_issues",
                    F.coalesce(F.col("unique_contributors"), F.lit(0)).cast("bigint").alias(
                        "unique_contributors")))


def repo_language_mix(raw_repos: DataFrame, raw_commits: DataFrame) -> DataFrame:
    """Per owner and repo language: distinct repos and their commit rows.

    Each repo counts once, under its smallest stored owner_id and language (NULL when no row names one); commits
    are counted per repo before the join, so a hot repository is one row by then.
    """
    repos = raw_repos.where(F.col("repo_id").isNotNull()).groupBy("repo_id").agg(
        F.min("owner_id").alias("owner_id"), F.min("repo_language").alias("repo_language"))
    commits = raw_commits.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_commits"))
    return (repos.where(F.col("owner_id").isNotNull()).join(commits, "repo_id", "left")
            .groupBy("owner_id", "repo_language")
            .agg(F.count(F.lit(1)).alias("n_repos"),
                 F.coalesce(F.sum("n_commits"), F.lit(0)).cast("bigint").alias("total_commits")))


def contributor_retention(raw_commits: DataFrame) -> DataFrame:
    """Per repo and UTC month: contributors active that month and how many of them were active in an earlier month.

    Commits are first reduced to distinct (repo, month, contributor) triples, so the hot repository is spread
    over months and people before anything is counted; undated rows and rows with no author identity are left out.
    """
    ev = commit_events(raw_commits).where(F.col("day").isNotNull() & F.col("contributor").isNotNull())
    triples = ev.select("repo_id", F.trunc("day", "month").alias("month"), "contributor").distinct()
    first = triples.groupBy("repo_id", "contributor").agg(F.min("month").alias("first_month"))
    return (triples.join(first, ["repo_id", "contributor"])
            .groupBy("repo_id", "month")
            .agg(F.count(F.lit(1)).alias("active_contributors"),
                 F.count_if(F.col("first_month") < F.col("month")).alias("returning_contributors")))


def top_repos_by_commits(raw_commits: DataFrame, k: int = 10) -> DataFrame:
    """The k repos with the most commit rows, ties by smaller repo_id, ranked from 1.

    `orderBy().limit()` plans as a top-k (each task keeps k rows); the k survivors are then ranked by sorting
    one array of at most k entries, so no window ever sees more than k rows.
    """
    counts = raw_commits.groupBy("repo_id").agg(F.count(F.lit(1)).alias("total_commits"))
    top = counts.orderBy(F.desc("total_commits"), F.asc("repo_id")).limit(k)
    ranked = top.agg(F.sort_array(F.collect_list(F.struct((-F.col("total_commits")).alias("neg"), "repo_id")))
                     .alias("entries")).select(F.posexplode("entries").alias("pos", "e"))
    return ranked.select((F.col("pos") + 1).cast("int").alias("rank"), F.col("e.repo_id").alias("repo_id"),
                         (-F.col("e.neg")).alias("total_commits"))


def shared_commits(raw_commits: DataFrame) -> DataFrame:
    """Shas stored under two or more distinct repos (forks), with how many and the smallest repo holding it."""
    return (raw_commits.select("sha", "repo_id").distinct().groupBy("sha")
            .agg(F.count(F.lit(1)).alias("n_repos"), F.min("repo_id").alias("first_repo_id"))
            .where(F.col("n_repos") >= 2))


def approx_unique_contributors(raw_commits: DataFrame, log_entries: int = 14) -> DataFrame:
    """Theta-sketch estimate of distinct contributors per repo.

    A sketch keeps the 2^`log_entries` smallest hashes. Up to so many contributors the count is exact; beyond, its relative
    standard deviation is 2^(-`log_entries` / 2), or 0.8%. The smallest hashes do not depend on how rows are partitioned, and
    the sketch of a small repo stays small.
    """
    sketch = F.theta_sketch_agg("contributor", log_entries)
    return (raw_commits.select("repo_id", contributor_key().alias("contributor")).groupBy("repo_id")
            .agg(F.theta_sketch_estimate(sketch).cast("double").alias("contributors_estimate")))


def approx_repo_commit_quantiles(raw_commits: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of commit rows per repo; rank error at most n / accuracy, values from the data."""
    counts = raw_commits.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    approx = counts.agg(F.percentile_approx("n", qs, accuracy).alias("values"))
    return (approx.where(F.col("values").isNotNull())
            .select(F.posexplode("values").alias("pos", "value"))
            .select(F.element_at(qs, F.col("pos") + 1).cast("double").alias("q"),
                    F.col("value").cast("bigint").alias("commits_at_q")))


def commit_history_gaps(raw_commits: DataFrame) -> DataFrame:
    """Parents that a repo's commits name but that are not stored under it.

    Returns repo_id, missing_sha, n_children (distinct commits that name it) and stored_elsewhere: whether another repo has
    it, so that it can be copied instead of fetched.
    """
    named = (raw_commits.select("repo_id", "sha", F.explode("parent_shas").alias("missing_sha"))
             .where(F.col("missing_sha").isNotNull())
             .groupBy("repo_id", "missing_sha").agg(F.count_distinct("sha").alias("n_children")))
    stored = raw_commits.select(F.col("repo_id").alias("_repo"), F.col("sha").alias("_sha"))
    gaps = named.join(stored, F.col("repo_id").eqNullSafe(F.col("_repo")) & (F.col("missing_sha") == F.col("_sha")), "left_anti")
    shas = raw_commits.select(F.col("sha").alias("_sha")).distinct()
    return gaps.join(shas, F.col("missing_sha") == F.col("_sha"), "left").select(
        "repo_id", "missing_sha", "n_children", F.col("_sha").isNotNull().alias("stored_elsewhere"))


def monthly_issue_backlog(raw_issues: DataFrame) -> DataFrame:
    """Per repo and UTC month: issues opened and closed, and how many are open at its end.

    Of an issue stored several times, the rows with the latest update count, with their earliest opening and latest closing.
    Issues without a time of opening are left out. Months without an event have no row.
    """
    updated, opened, closed = (to_instant(c) for c in ("updated_at", "created_at", "closed_at"))
    issues = raw_issues.groupBy("repo_id", "issue_id").agg(
        F.max(F.struct(updated, (-F.unix_micros(opened)).alias("before"), utc_day(opened).alias("day"))).alias("opened"),
        F.max(F.struct(updated, closed.alias("at"), utc_day(closed).alias("day"))).alias("closed"))
    events = issues.where("opened.day is not null").select("repo_id", F.explode(F.array(
        F.struct(F.col("opened.day").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("closed.day").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("event"))
    months = (events.where("event.day is not null").groupBy("repo_id", F.trunc("event.day", "month").alias("month"))
              .agg(F.sum("event.opened").alias("n_opened"), F.sum("event.closed").alias("n_closed")))
    so_far = Window.partitionBy("repo_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("open_at_end", F.sum(F.col("n_opened") - F.col("n_closed")).over(so_far))
