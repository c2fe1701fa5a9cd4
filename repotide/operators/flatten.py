"""Flattening nested payloads into the raw table columns, and the payload-key conformance report.

A record is parsed once with an explicit payload schema (`repotide.schemas.PAYLOADS`) into a struct column. The
flatteners below are pure projections from that struct, written as SQL expressions so that a whole projection
reaches Spark in one call: nested objects become prefixed columns,
payload names are renamed to raw column names, and a missing object yields NULLs for all of its fields (struct
field access propagates NULL). Columns come from the schema, never from whatever keys the first record happens
to have, so a key absent from a record is NULL and an unexpected key cannot break a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.schemas import PAYLOADS, RAW_SCHEMAS, RENAMES, known_payload_keys

_PERMISSIONS = ("admin", "maintain", "push", "triage", "pull")
_LICENSE = ("key", "name", "spdx_id", "url", "node_id")
_ACCOUNT = ("login", "id", "type", "site_admin", "user_view_type")
_PERSON = ("name", "email", "date")
_VERIFICATION = {"verified": "verified", "reason": "verification_reason", "signature": "verification_signature",
                 "payload": "verification_payload", "verified_at": "verified_at"}
_SMALL_ACCOUNT = ("id", "login", "type", "site_admin")
# Reaction keys as the API names them, with the column suffix each one becomes.
_REACTIONS = {"total_count": "total_count", "+1": "plus", "-1": "minus", "laugh": "laugh", "hooray": "hooray",
              "confused": "confused", "heart": "heart", "rocket": "rocket", "eyes": "eyes"}


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _path(rec: str, *names: str) -> str:
    return ".".join([_q(rec), *[_q(n) for n in names]])


def json_or_empty_sql(expr: str) -> str:
    """JSON text of a captured subtree; missing, null, `{}` or `[]` become `[]`."""
    empty = r"^\\s*([{]\\s*[}]|[\\[]\\s*[\\]]|null)\\s*$"
    return f"CASE WHEN {expr} IS NULL OR {expr} RLIKE '{empty}' THEN '[]' ELSE {expr} END"


def _renamed(entity: str, rec: str) -> dict[str, str]:
    """Raw column -> expression for every column read straight from a top-level payload field."""
    back = {v: k for k, v in RENAMES[entity].items()}
    payload = set(PAYLOADS[entity].fieldNames())
    return {name: _path(rec, back.get(name, name)) for name in RAW_SCHEMAS[entity].fieldNames()
            if back.get(name, name) in payload}


def _ordered(entity: str, exprs: dict[str, str]) -> list[str]:
    return [f"CAST({exprs[f.name]} AS {f.dataType.simpleString()}) AS {_q(f.name)}"
            for f in RAW_SCHEMAS[entity].fields]


def user_sql(rec: str) -> list[str]:
    """The 33 raw user columns from a user payload (detail or listing entry)."""
    return _ordered("users", _renamed("users", rec))


def repo_sql(rec: str) -> list[str]:
    """The 90 raw repo columns: owner id, permissions and license lifted out of their objects."""
    exprs = _renamed("repos", rec)
    exprs["owner_id"] = _path(rec, "owner", "id")
    for f in _PERMISSIONS:
        exprs[f"permissions_{f}"] = _path(rec, "permissions", f)
    for f in _LICENSE:
        exprs[f"license_{f}"] = _path(rec, "license", f)
    return _ordered("repos", exprs)


def commit_sql(rec: str, repo_id: str) -> list[str]:
    """The 32 raw commit columns; `repo_id` (an expression) comes from the request, not the payload.

    The git identity (`commit.author`) and the linked account (`author`) are different objects: the first is
    always present, the second is NULL when the e-mail matches no account.
    """
    exprs = _renamed("commits", rec)
    exprs["repo_id"] = repo_id
    exprs["repo_message"] = _path(rec, "commit", "message")
    exprs["comment_count"] = _path(rec, "commit", "comment_count")
    for who in ("author", "committer"):
        for f in _PERSON:
            exprs[f"git_{who}_{f}"] = _path(rec, "commit", who, f)
        for f in _ACCOUNT:
            exprs[f"{who}_{f}"] = _path(rec, who, f)
    exprs["tree_sha"] = _path(rec, "commit", "tree", "sha")
    exprs["tree_url"] = _path(rec, "commit", "tree", "url")
    for f, name in _VERIFICATION.items():
        exprs[name] = _path(rec, "commit", "verification", f)
    exprs["parent_shas"] = (f"coalesce(transform({_path(rec, 'parents')}, p -> p.`sha`), "
                            f"CAST(array() AS array<string>))")
    return _ordered("commits", exprs)


def issue_sql(rec: str, repo_id: str) -> list[str]:
    """The 51 raw issue columns. Labels, assignees and milestone stay whole as JSON text (`[]` when absent)."""
    exprs = _renamed("issues", rec)
    exprs["repo_id"] = repo_id
    exprs["user_id"] = _path(rec, "user", "id")
    for obj in ("sub_issues_summary", "issue_dependencies_summary"):
        for name in RAW_SCHEMAS["issues"].fieldNames():
            if name.startswith(obj + "_"):
                exprs[name] = _path(rec, obj, name[len(obj) + 1:])
    for key, suffix in _REACTIONS.items():
        exprs[f"reaction_{suffix}"] = _path(rec, "reactions", key)
    for obj in ("assignee", "closed_by"):
        for f in _SMALL_ACCOUNT:
            exprs[f"{obj}_{f}"] = _path(rec, obj, f)
    for obj in ("labels", "assignees", "milestone"):
        exprs[f"{obj}_json"] = json_or_empty_sql(_path(rec, obj))
    exprs["performed_via_github_app"] = _path(rec, "performed_via_github_app")
    return _ordered("issues", exprs)


def flat_sql(entity: str, rec: str = "rec", repo_id: str | None = None) -> list[str]:
    """SQL expressions of the raw columns of `entity` from the parsed payload struct column named `rec`."""
    parent = _q(repo_id) if repo_id else "CAST(NULL AS BIGINT)"
    if entity == "users":
        return user_sql(rec)
    if entity == "repos":
        return repo_sql(rec)
    if entity == "commits":
        return commit_sql(rec, parent)
    if entity == "issues":
        return issue_sql(rec, parent)
    raise ValueError(f"unknown entity {entity!r}")


def flat_columns(entity: str, rec: str = "rec", repo_id: str | None = None) -> list[Column]:
    """The raw columns of `entity` as Columns (see `flat_sql`); `repo_id` names the parent repo column."""
    return [F.expr(e) for e in flat_sql(entity, rec, repo_id)]


def flatten(df: DataFrame, entity: str, rec: str = "rec", repo_id: str | None = None,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """`keep` columns followed by the raw columns of `entity`, in one projection."""
    return df.selectExpr(*[_q(c) for c in keep], *flat_sql(entity, rec, repo_id))


def known_keys(entity: str) -> list[str]:
    """Top-level payload keys some raw column of `entity` comes from (source names and flattened objects)."""
    back = {v: k for k, v in RENAMES[entity].items()}
    raw = [back.get(n, n) for n in RAW_SCHEMAS[entity].fieldNames()]
    return sorted(set(known_payload_keys(entity)) | set(raw))


def unknown_keys(records: DataFrame, entity_of_resource: dict[str, str]) -> DataFrame:
    """Payload keys that no raw column comes from: one row per resource and key with the records holding it.

    `records` has `resource` and the record's JSON text in `record`. Records still load by column name; this
    report is how new API fields get noticed instead of silently lost.
    """
    known = F.create_map(*[x for res, ent in sorted(entity_of_resource.items())
                           for x in (F.lit(res), F.array(*[F.lit(k) for k in known_keys(ent)]))])
    keys = F.array_distinct(F.json_object_keys("record"))
    unknown = F.array_except(keys, F.element_at(known, F.col("resource")))
    return (records.select("resource", F.explode(unknown).alias("key_name"))
            .groupBy("resource", "key_name").agg(F.count(F.lit(1)).alias("n_records")))
