"""The dimensional model: staging views over the raw tables and the four mart tables.

Staging models select and cast; marts are narrower projections of them. Both are `DataFrame -> DataFrame`
functions, so `mart(staging(raw))` collapses into a single scan-project stage (Catalyst inlines the view).
Staging models are published as views that re-read the raw table on every query, so rows appended later show
up without a rebuild. Marts are materialised as Parquet tables, rebuilt in full each time and swapped in only
after the whole build succeeded, so a failed build (a timestamp that does not parse, say) leaves the previous
marts readable.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.columns import to_instant
from repotide.schemas import REPO_URL_TEMPLATE_COLUMNS, RAW_SCHEMAS, USER_URL_COLUMNS
from repotide.session import run_together
from repotide.sources.raw import RawStore, marker_exists, read_marker, write_marker

STAGING_CASTS = {
    "users": ("created_at", "updated_at"),
    "repos": ("created_at", "updated_at", "pushed_at"),
    "commits": ("git_author_date", "verified_at"),
    "issues": ("created_at", "updated_at", "closed_at"),
}
# Raw columns each staging model leaves out.
STAGING_DROPS = {"users": ("gravatar_id",), "repos": ("has_pages",), "commits": (), "issues": ("user_id",)}


def _staged(raw: DataFrame, entity: str) -> DataFrame:
    casts, drops = STAGING_CASTS[entity], STAGING_DROPS[entity]
    return raw.select(*[to_instant(c).alias(c) if c in casts else F.col(c)
                        for c in RAW_SCHEMAS[entity].fieldNames() if c not in drops])


def stg_users(raw_users: DataFrame) -> DataFrame:
    """Users without `gravatar_id`; `created_at`, `updated_at` as instants."""
    return _staged(raw_users, "users")


def stg_repos(raw_repos: DataFrame) -> DataFrame:
    """Repos without `has_pages`; `created_at`, `updated_at`, `pushed_at` as instants."""
    return _staged(raw_repos, "repos")


def stg_commits(raw_commits: DataFrame) -> DataFrame:
    """All commit columns; `git_author_date` and `verified_at` as instants, `git_committer_date` still text."""
    return _staged(raw_commits, "commits")


def stg_issues(raw_issues: DataFrame) -> DataFrame:
    """Issues without the author's `user_id`; `created_at`, `updated_at`, `closed_at` as instants."""
    return _staged(raw_issues, "issues")


STAGING = {"users": stg_users, "repos": stg_repos, "commits": stg_commits, "issues": stg_issues}

DIM_USERS_COLUMNS = [
    "user_id", "login", "html_url", "user_type", "user_view_type", "site_admin", "user_name", "company", "blog",
    "user_location", "email", "hireable", "bio", "twitter_username", "public_repos", "public_gists", "followers",
    "user_following", "created_at", "updated_at",
]
_DIM_REPOS_HEAD = ["repo_id", "repo_name", "owner_id", "full_name", "private", "html_url", "description", "fork",
                   "created_at", "updated_at", "pushed_at", "homepage"]
_DIM_REPOS_TAIL = ["topics", "visibility", "forks", "open_issues", "watchers", "default_branch",
                   "permissions_admin", "permissions_maintain", "permissions_push", "permissions_triage",
                   "permissions_pull", "license_key", "license_name", "license_spdx_id", "license_node_id"]


def _dim_repos_columns() -> list[str]:
    raw = RAW_SCHEMAS["repos"].fieldNames()
    middle = raw[raw.index("repo_size"):raw.index("pull_request_creation_policy") + 1]
    return _DIM_REPOS_HEAD + [c for c in middle if c not in ("has_pages", "mirror_url")] + _DIM_REPOS_TAIL


DIM_REPOS_COLUMNS = _dim_repos_columns()
FACT_COMMITS_COLUMNS = [
    "sha", "repo_id", "repo_message", "comment_count", "git_author_name", "git_author_email", "git_author_date",
    "git_committer_name", "git_committer_email", "git_committer_date", "author_login", "author_id",
    "author_type", "author_site_admin", "author_user_view_type", "committer_login", "committer_id",
    "committer_type", "committer_site_admin", "committer_user_view_type", "tree_sha", "verified",
    "verification_reason", "verified_at", "parent_shas", "html_url",
]
_ISSUE_SUMMARY_COLUMNS = [c for c in RAW_SCHEMAS["issues"].fieldNames()
                          if c.startswith(("sub_issues_summary_", "issue_dependencies_summary_"))]
_REACTION_COLUMNS = [c for c in RAW_SCHEMAS["issues"].fieldNames() if c.startswith("reaction_")]
FACT_ISSUES_COLUMNS = (
    ["issue_id", "issue_number", "repo_id", "title", "body", "issue_state", "state_reason", "issue_locked",
     "author_association", "issue_comments", "created_at", "updated_at", "closed_at",
     "assignee_id", "assignee_login", "assignee_type", "assignee_site_admin",
     "closed_by_id", "closed_by_login", "closed_by_type", "closed_by_site_admin",
     "labels_json", "assignees_json", "milestone_json"]
    + _ISSUE_SUMMARY_COLUMNS + _REACTION_COLUMNS + ["html_url"]
)

# Sanity of the column lists above: users drop node_id and every URL but html_url.
assert set(DIM_USERS_COLUMNS).isdisjoint(set(USER_URL_COLUMNS) - {"html_url"})
assert set(DIM_REPOS_COLUMNS).isdisjoint(REPO_URL_TEMPLATE_COLUMNS)


def dim_users(staged_users: DataFrame) -> DataFrame:
    """User dimension: 20 columns, URLs except `html_url` dropped."""
    return staged_users.select(*DIM_USERS_COLUMNS)


def dim_repos(staged_repos: DataFrame) -> DataFrame:
    """Repo dimension: 45 columns, API URLs, `node_id`, `mirror_url` and `license_url` dropped."""
    return staged_repos.select(*DIM_REPOS_COLUMNS)


def fact_commits(staged_commits: DataFrame) -> DataFrame:
    """Commit fact: 26 columns, `git_committer_date` cast here, `parent_shas` an array next to `html_url`."""
    return staged_commits.withColumn("git_committer_date", to_instant("git_committer_date")).select(
        *FACT_COMMITS_COLUMNS)


def fact_issues(staged_issues: DataFrame) -> DataFrame:
    """Issue fact: 41 columns; API URLs, `node_id`, lock reason and app JSON dropped. Pull requests stay rows."""
    return staged_issues.select(*FACT_ISSUES_COLUMNS)


MARTS = {"dim_users": ("users", dim_users), "dim_repos": ("repos", dim_repos),
         "fact_commits": ("commits", fact_commits), "fact_issues": ("issues", fact_issues)}
STAGING_VIEW_NAMES = {"users": "stg_users", "repos": "stg_repos", "commits": "stg_commits",
                      "issues": "stg_issues"}


def raw_files_sql(entity: str, paths: list[str]) -> str:
    """SQL relation over a raw table's files, columns cast to the table's schema.

    Written as SQL text over `parquet.`path``, the relation is re-resolved each time a view that uses it is
    queried, so files appended after the view was registered are read too.
    """
    cols = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                     for f in RAW_SCHEMAS[entity].fields)
    return " UNION ALL ".join(f"SELECT {cols} FROM parquet.`{p}`" for p in paths)


def staging_view_sql(entity: str, paths: list[str]) -> str:
    """SQL text of the staging view of `entity` over the raw table's files."""
    casts, drops = STAGING_CASTS[entity], STAGING_DROPS[entity]
    cols = []
    for c in RAW_SCHEMAS[entity].fieldNames():
        if c in drops:
            continue
        if c in casts:
            cols.append(f"CASE WHEN `{c}` IS NOT NULL AND try_cast(`{c}` AS TIMESTAMP) IS NULL "
                        f"THEN raise_error(concat('not an ISO-8601 timestamp: ', `{c}`)) "
                        f"ELSE try_cast(`{c}` AS TIMESTAMP) END AS `{c}`")
        else:
            cols.append(f"`{c}`")
    return f"SELECT {', '.join(cols)} FROM ({raw_files_sql(entity, paths)}) AS raw_{entity}"


def register_staging_views(spark: SparkSession, raw_paths: dict[str, list[str]]) -> dict[str, str]:
    """Register `stg_users`, `stg_repos`, `stg_commits`, `stg_issues` as temporary views over raw table files.

    The views read the files at query time, so rows appended to a raw table later appear in its view without
    re-registering anything. Returns entity -> view name.
    """
    names = {}
    for entity, paths in raw_paths.items():
        view = STAGING_VIEW_NAMES[entity]
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {staging_view_sql(entity, list(paths))}")
        names[entity] = view
    return names


def _write_marts(raw: dict[str, DataFrame], mart_root: str, names: tuple[str, ...]) -> dict[str, str]:
    """Project raw rows into a new folder for each mart; returns mart -> path."""
    version = uuid.uuid4().hex[:12]
    paths = {mart: f"{mart_root}/{mart}/v={version}" for mart in names}

    def build(mart: str) -> None:
        entity, project = MARTS[mart]
        project(STAGING[entity](raw[entity])).write.mode("overwrite").parquet(paths[mart])

    run_together([lambda m=m: build(m) for m in names])
    return paths


def _point_to(spark: SparkSession, mart_root: str, paths: dict[str, list[str]], loads: list[str]) -> None:
    write_marker(spark, f"{mart_root}/_current", json.dumps({"paths": paths, "loads": sorted(loads)}, sort_keys=True))


def _current(spark: SparkSession, mart_root: str) -> dict:
    if not marker_exists(spark, f"{mart_root}/_current"):
        raise FileNotFoundError(f"no completed mart build under {mart_root}")
    return json.loads(read_marker(spark, f"{mart_root}/_current"))


def build_marts(spark: SparkSession, raw: dict[str, DataFrame], mart_root: str,
                names: tuple[str, ...] = tuple(MARTS), loads: tuple[str, ...] = ()) -> dict[str, str]:
    """Build the marts (all four unless `names` says otherwise) under `mart_root`; returns mart -> path.

    A build writes into a new version folder and only then rewrites the small `_current` pointer, so a build
    that fails half way (a timestamp that does not parse, say) leaves the earlier marts current and readable. `loads` names
    the loads that `raw` includes, so that `extend_marts` does not add them again.
    """
    paths = _write_marts(raw, mart_root, names)
    _point_to(spark, mart_root, {mart: [path] for mart, path in paths.items()}, list(loads))
    return paths


def extend_marts(spark: SparkSession, store: RawStore, loads: list[str], mart_root: str) -> None:
    """Add the rows of some loads to the marts under `mart_root`, without reading or writing what earlier loads brought.

    Loads that the marts hold already are left out, so a repeated call adds nothing twice.
    """
    current = _current(spark, mart_root)
    new = sorted(set(loads) - set(current["loads"]))
    if new:
        paths = _write_marts({e: store.read_loads(e, new) for e in STAGING}, mart_root, tuple(current["paths"]))
        _point_to(spark, mart_root, {mart: [*old, paths[mart]] for mart, old in current["paths"].items()}, current["loads"] + new)


def current_marts(spark: SparkSession, mart_root: str) -> dict[str, DataFrame]:
    """The marts under `mart_root` as of the latest completed build or extension."""
    return {mart: spark.read.parquet(*paths) for mart, paths in _current(spark, mart_root)["paths"].items()}
