"""Names, order and types of the raw tables, staging views and marts."""

from __future__ import annotations

import pytest

import repotide.queries as queries
from repotide.schemas import RAW_SCHEMAS, columns

DIM_USERS = ("user_id bigint, login string, html_url string, user_type string, user_view_type string, "
             "site_admin boolean, user_name string, company string, blog string, user_location string, "
             "email string, hireable boolean, bio string, twitter_username string, public_repos int, public_gists int, "
             "followers int, user_following int, created_at timestamp, updated_at timestamp")
FACT_COMMITS = ("sha string, repo_id bigint, repo_message string, comment_count int, git_author_name string, "
                "git_author_email string, git_author_date timestamp, git_committer_name string, "
                "git_committer_email string, git_committer_date timestamp, author_login string, author_id bigint, "
                "author_type string, author_site_admin boolean, author_user_view_type string, committer_login string, "
                "committer_id bigint, committer_type string, committer_site_admin boolean, "
                "committer_user_view_type string, tree_sha string, verified boolean, verification_reason string, "
                "verified_at timestamp, parent_shas array<string>, html_url string")

DIM_REPOS = ("repo_id bigint, repo_name string, owner_id bigint, full_name string, private boolean, html_url string, "
             "description string, fork boolean, created_at timestamp, updated_at timestamp, pushed_at timestamp, "
             "homepage string, repo_size int, stargazers_count int, watchers_count int, repo_language string, "
             "has_issues boolean, has_projects boolean, has_downloads boolean, has_wiki boolean, "
             "has_discussions boolean, forks_count int, archived boolean, disabled boolean, open_issues_count int, "
             "allow_forking boolean, is_template boolean, web_commit_signoff_required boolean, "
             "has_pull_requests boolean, pull_request_creation_policy string, topics array<string>, "
             "visibility string, forks int, open_issues int, watchers int, default_branch string, "
             "permissions_admin boolean, permissions_maintain boolean, permissions_push boolean, "
             "permissions_triage boolean, permissions_pull boolean, license_key string, license_name string, "
             "license_spdx_id string, license_node_id string")
FACT_ISSUES = ("issue_id bigint, issue_number int, repo_id bigint, title string, body string, issue_state string, "
               "state_reason string, issue_locked boolean, author_association string, issue_comments int, "
               "created_at timestamp, updated_at timestamp, closed_at timestamp, assignee_id bigint, "
               "assignee_login string, assignee_type string, assignee_site_admin boolean, closed_by_id bigint, "
               "closed_by_login string, closed_by_type string, closed_by_site_admin boolean, labels_json string, "
               "assignees_json string, milestone_json string, sub_issues_summary_total int, "
               "sub_issues_summary_completed int, sub_issues_summary_percent_completed int, "
               "issue_dependencies_summary_blocked_by int, issue_dependencies_summary_total_blocked_by int, "
               "issue_dependencies_summary_blocking int, issue_dependencies_summary_total_blocking int, "
               "reaction_total_count int, reaction_plus int, reaction_minus int, reaction_laugh int, "
               "reaction_hooray int, reaction_confused int, reaction_heart int, reaction_rocket int, "
               "reaction_eyes int, html_url string")


def _staged(entity, drops, casts):
    return [(f.name, "timestamp" if f.name in casts else f.dataType.simpleString())
            for f in RAW_SCHEMAS[entity].fields if f.name not in drops]


EXPECTED = {
    "stg_users": _staged("users", {"gravatar_id"}, {"created_at", "updated_at"}),
    "stg_repos": _staged("repos", {"has_pages"}, {"created_at", "updated_at", "pushed_at"}),
    "stg_commits": _staged("commits", set(), {"git_author_date", "verified_at"}),
    "stg_issues": _staged("issues", {"user_id"}, {"created_at", "updated_at", "closed_at"}),
    "dim_users": [(f.name, f.dataType.simpleString()) for f in columns(DIM_USERS).fields],
    "fact_commits": [(f.name, f.dataType.simpleString()) for f in columns(FACT_COMMITS).fields],
    "dim_repos": [(f.name, f.dataType.simpleString()) for f in columns(DIM_REPOS).fields],
    "fact_issues": [(f.name, f.dataType.simpleString()) for f in columns(FACT_ISSUES).fields],
}
SIZES = {"stg_users": 32, "stg_repos": 89, "stg_commits": 32, "stg_issues": 50, "dim_users": 20, "dim_repos": 45,
         "fact_commits": 26, "fact_issues": 41}


@pytest.mark.parametrize("name", sorted(SIZES))
def test_model_schema(spark, data_root, name):
    df = getattr(queries, name)(spark, str(data_root / "sf0.001"))
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert len(got) == SIZES[name]
    if name in EXPECTED:
        assert got == EXPECTED[name]


def test_raw_table_sizes():
    assert {e: len(s.fields) for e, s in RAW_SCHEMAS.items()} == {"users": 33, "repos": 90, "commits": 32,
                                                                  "issues": 51}
