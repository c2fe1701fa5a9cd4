"""Explicit schemas for every layer: landed responses, payloads and the four raw tables.

Nothing is ever inferred. Raw tables keep timestamps as ISO-8601 text, exactly as the source API sends them;
staging models cast them. All fields are nullable, because real batches contain columns that are entirely NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The column types the tables use, by their SQL names.
_TYPES: dict[str, DataType] = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "boolean": BooleanType(),
    "timestamp": TimestampType(), "array<string>": ArrayType(StringType()),
}


def columns(spec: str) -> StructType:
    """A flat schema from `name type, name type, ...` using the column types above (all nullable)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.strip().rsplit(" ", 1)
        fields.append(StructField(name.strip("`"), _TYPES[type_name], True))
    return StructType(fields)


def struct(*fields: tuple[str, DataType | str]) -> StructType:
    """A nested schema from (name, type) pairs; a type may be given by its SQL name."""
    return StructType([StructField(n, _TYPES[t] if isinstance(t, str) else t, True) for n, t in fields])


RESPONSE_DDL = (
    "run_id string, stage string, resource string, login string, repo_name string, page int, per_page int, "
    "status int, body string, fetched_at timestamp, landed_at timestamp"
)
RESPONSE_SCHEMA = columns(RESPONSE_DDL)

# Identity of one request; exact copies of a landed row share it, and so do retries of the same request.
REQUEST_COLUMNS = ["run_id", "stage", "resource", "login", "repo_name", "page", "per_page"]

# The API's URL columns, in the order the tables store them.
USER_URL_COLUMNS = [
    "url", "html_url", "followers_url", "following_url", "gists_url", "starred_url", "subscriptions_url",
    "organizations_url", "repos_url", "events_url", "received_events_url",
]
REPO_URL_TEMPLATE_COLUMNS = [
    "forks_url", "keys_url", "collaborators_url", "teams_url", "hooks_url", "issue_events_url", "events_url",
    "assignees_url", "branches_url", "tags_url", "blobs_url", "git_tags_url", "git_refs_url", "trees_url",
    "statuses_url", "languages_url", "stargazers_url", "contributors_url", "subscribers_url", "subscription_url",
    "commits_url", "git_commits_url", "comments_url", "issue_comment_url", "contents_url", "compare_url",
    "merges_url", "archive_url", "downloads_url", "issues_url", "pulls_url", "milestones_url",
    "notifications_url", "labels_url", "releases_url", "deployments_url",
]


def _strings(names: list[str]) -> str:
    return ", ".join(f"{n} string" for n in names)


RAW_USERS_DDL = (
    "login string, user_id bigint, node_id string, avatar_url string, gravatar_id string, "
    + _strings(USER_URL_COLUMNS)
    + ", user_type string, user_view_type string, site_admin boolean, user_name string, company string, "
    "blog string, user_location string, email string, hireable boolean, bio string, twitter_username string, "
    "public_repos int, public_gists int, followers int, user_following int, created_at string, updated_at string"
)

RAW_REPOS_DDL = (
    "repo_id bigint, node_id string, repo_name string, full_name string, private boolean, html_url string, "
    "description string, fork boolean, url string, "
    + _strings(REPO_URL_TEMPLATE_COLUMNS)
    + ", created_at string, updated_at string, pushed_at string, git_url string, ssh_url string, clone_url string, "
    "svn_url string, homepage string, repo_size int, stargazers_count int, watchers_count int, "
    "repo_language string, has_issues boolean, has_projects boolean, has_downloads boolean, has_wiki boolean, "
    "has_pages boolean, has_discussions boolean, forks_count int, mirror_url string, archived boolean, "
    "disabled boolean, open_issues_count int, allow_forking boolean, is_template boolean, "
    "web_commit_signoff_required boolean, has_pull_requests boolean, pull_request_creation_policy string, "
    "topics array<string>, visibility string, forks int, open_issues int, watchers int, default_branch string, "
    "owner_id bigint, permissions_admin boolean, permissions_maintain boolean, permissions_push boolean, "
    "permissions_triage boolean, permissions_pull boolean, license_key string, license_name string, "
    "license_spdx_id string, license_url string, license_node_id string"
)

RAW_COMMITS_DDL = (
    "sha string, node_id string, url string, html_url string, comments_url string, repo_id bigint, "
    "repo_message string, comment_count int, git_author_name string, git_author_email string, "
    "git_author_date string, git_committer_name string, git_committer_email string, git_committer_date string, "
    "author_login string, author_id bigint, author_type string, author_site_admin boolean, "
    "author_user_view_type string, committer_login string, committer_id bigint, committer_type string, "
    "committer_site_admin boolean, committer_user_view_type string, tree_sha string, tree_url string, "
    "verified boolean, verification_reason string, verification_signature string, verification_payload string, "
    "verified_at string, parent_shas array<string>"
)

RAW_ISSUES_DDL = (
    "url string, repository_url string, labels_url string, comments_url string, events_url string, "
    "html_url string, issue_id bigint, node_id string, issue_number int, title string, labels_json string, "
    "issue_state string, issue_locked boolean, assignees_json string, milestone_json string, issue_comments int, "
    "created_at string, updated_at string, closed_at string, author_association string, "
    "active_lock_reason string, body string, timeline_url string, performed_via_github_app string, "
    "state_reason string, user_id bigint, repo_id bigint, sub_issues_summary_total int, "
    "sub_issues_summary_completed int, sub_issues_summary_percent_completed int, "
    "issue_dependencies_summary_blocked_by int, issue_dependencies_summary_total_blocked_by int, "
    "issue_dependencies_summary_blocking int, issue_dependencies_summary_total_blocking int, "
    "reaction_total_count int, reaction_plus int, reaction_minus int, reaction_laugh int, reaction_hooray int, "
    "reaction_confused int, reaction_heart int, reaction_rocket int, reaction_eyes int, assignee_id bigint, "
    "assignee_login string, assignee_type string, assignee_site_admin boolean, closed_by_id bigint, "
    "closed_by_login string, closed_by_type string, closed_by_site_admin boolean"
)

RAW_SCHEMAS: dict[str, StructType] = {
    "users": columns(RAW_USERS_DDL),
    "repos": columns(RAW_REPOS_DDL),
    "commits": columns(RAW_COMMITS_DDL),
    "issues": columns(RAW_ISSUES_DDL),
}

# Entity name -> the landed table that stores it.
RAW_TABLE_NAMES = {"users": "raw_users", "repos": "raw_repos", "commits": "raw_commits", "issues": "raw_issues"}

# Key that identifies a stored record of each entity.
ENTITY_KEYS = {"users": "user_id", "repos": "repo_id", "commits": "sha", "issues": "issue_id"}

# Payload field -> raw column renames applied after flattening, one map per entity (the source's own names
# collide with SQL keywords or with columns of other tables).
RENAMES = {
    "users": {"id": "user_id", "type": "user_type", "name": "user_name", "location": "user_location",
              "following": "user_following"},
    "repos": {"id": "repo_id", "language": "repo_language", "size": "repo_size", "name": "repo_name"},
    "commits": {"message": "repo_message"},
    "issues": {"id": "issue_id", "comments": "issue_comments", "number": "issue_number", "locked": "issue_locked",
               "state": "issue_state"},
}

_ACCOUNT = struct(("login", "string"), ("id", "bigint"), ("type", "string"), ("site_admin", "boolean"),
                  ("user_view_type", "string"))
_PERSON = struct(("name", "string"), ("email", "string"), ("date", "string"))
_SMALL_ACCOUNT = struct(("id", "bigint"), ("login", "string"), ("type", "string"), ("site_admin", "boolean"))


def _payload_from_raw(entity: str, nested: list[tuple[str, DataType | str]], derived: set[str]) -> StructType:
    """Payload schema: every raw column not derived from a nested object, under its source name, plus `nested`."""
    back = {v: k for k, v in RENAMES[entity].items()}
    fields = [(back.get(f.name, f.name), f.dataType) for f in RAW_SCHEMAS[entity].fields if f.name not in derived]
    return struct(*fields, *nested)


USER_PAYLOAD = _payload_from_raw("users", [], set())

_REPO_DERIVED = {"owner_id"} | {f"permissions_{f}" for f in ("admin", "maintain", "push", "triage", "pull")} | {
    f"license_{f}" for f in ("key", "name", "spdx_id", "url", "node_id")}
REPO_PAYLOAD = _payload_from_raw("repos", [
    ("owner", struct(("id", "bigint"))),
    ("permissions", struct(*[(f, "boolean") for f in ("admin", "maintain", "push", "triage", "pull")])),
    ("license", struct(*[(f, "string") for f in ("key", "name", "spdx_id", "url", "node_id")])),
], _REPO_DERIVED)

COMMIT_PAYLOAD = struct(
    ("sha", "string"), ("node_id", "string"), ("url", "string"), ("html_url", "string"), ("comments_url", "string"),
    ("commit", struct(
        ("message", "string"), ("comment_count", "int"), ("author", _PERSON), ("committer", _PERSON),
        ("tree", struct(("sha", "string"), ("url", "string"))),
        ("verification", struct(("verified", "boolean"), ("reason", "string"), ("signature", "string"),
                                ("payload", "string"), ("verified_at", "string"))))),
    ("author", _ACCOUNT), ("committer", _ACCOUNT), ("parents", ArrayType(struct(("sha", "string")))),
)

_ISSUE_DERIVED = {"labels_json", "assignees_json", "milestone_json", "performed_via_github_app", "user_id",
                  "repo_id"} | {c for c in RAW_SCHEMAS["issues"].fieldNames()
                                if c.startswith(("sub_issues_summary_", "issue_dependencies_summary_", "reaction_",
                                                 "assignee_", "closed_by_"))}
# Subtrees declared as strings are captured whole as JSON text (labels, assignees, milestone, app).
ISSUE_PAYLOAD = _payload_from_raw("issues", [
    ("performed_via_github_app", "string"), ("user", struct(("id", "bigint"))),
    ("sub_issues_summary", struct(("total", "int"), ("completed", "int"), ("percent_completed", "int"))),
    ("issue_dependencies_summary", struct(("blocked_by", "int"), ("total_blocked_by", "int"), ("blocking", "int"),
                                          ("total_blocking", "int"))),
    ("reactions", struct(*[(k, "int") for k in ("total_count", "+1", "-1", "laugh", "hooray", "confused", "heart",
                                                "rocket", "eyes")])),
    ("assignee", _SMALL_ACCOUNT), ("closed_by", _SMALL_ACCOUNT),
    ("labels", "string"), ("assignees", "string"), ("milestone", "string"),
], _ISSUE_DERIVED)

PAYLOADS: dict[str, StructType] = {"users": USER_PAYLOAD, "repos": REPO_PAYLOAD, "commits": COMMIT_PAYLOAD,
                                   "issues": ISSUE_PAYLOAD}

# Top-level payload keys that some raw column comes from, per resource, including objects that are flattened
# and keys the API sends that are dropped on purpose (pull request markers and the like).
_ISSUE_DROPPED = ["pull_request", "pinned_comment", "draft", "type"]


def known_payload_keys(entity: str) -> list[str]:
    names = PAYLOADS[entity].fieldNames()
    return names + (_ISSUE_DROPPED if entity == "issues" else [])


# Which entity a landed resource carries.
RESOURCE_ENTITY = {"user_list": "users", "user": "users", "repos": "repos", "commits": "commits",
                   "issues": "issues"}
