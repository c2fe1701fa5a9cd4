"""A plain-Python, sequential model of the loading rules, used to check the distributed jobs.

It walks listings page by page and record by record, as a crawler would, keeping Python sets of stored keys.
It is deliberately naive and only meant for the small test tables.
"""

from __future__ import annotations

import json
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

EMPTY_STATUSES = (404, 409, 451)


def read(folder: Path, name: str) -> list[dict]:
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def distinct_rows(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = tuple(sorted((k, str(v)) for k, v in r.items()))
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def parse(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def outcome(r: dict) -> str:
    if r["status"] in EMPTY_STATUSES:
        return "empty"
    if r["status"] != 200:
        return "error"
    v = parse(r["body"])
    if isinstance(v, list) and not v:
        return "empty"
    if r["resource"] == "user":
        return "ok" if isinstance(v, dict) else "error"
    return "ok" if isinstance(v, list) and v else "error"


def records(r: dict) -> list[tuple[int, object]]:
    """(ordinal, record) of an ok response."""
    v = parse(r["body"])
    if r["resource"] == "user":
        return [(1, v)]
    return [((r["page"] - 1) * r["per_page"] + i + 1, x) for i, x in enumerate(v)]


class Landing:
    def __init__(self, folder: Path):
        self.rows = distinct_rows(read(folder, "api_responses"))
        self.ok = [r for r in self.rows if outcome(r) == "ok"]

    def runs(self) -> list[str]:
        return sorted({r["run_id"] for r in self.rows})

    def pages(self, run, stage, resource, login=None, repo_name=None, page=None) -> list[dict]:
        return [r for r in self.ok if r["run_id"] == run and r["stage"] == stage and r["resource"] == resource
                and (login is None or r["login"] == login) and (repo_name is None or r["repo_name"] == repo_name)
                and (page is None or r["page"] == page)]

    def bounded(self, run, stage, resource, login, repo_name, cap) -> list[tuple[int, dict]]:
        """Records of a listing's pages 1.. up to the first page that is missing or not ok, within the cap."""
        out = []
        for p in range(1, cap + 1):
            rows = [r for r in self.rows if r["run_id"] == run and r["stage"] == stage
                    and r["resource"] == resource and r["login"] == login and r["repo_name"] == repo_name
                    and r["page"] == p]
            if not rows or any(outcome(r) != "ok" for r in rows):
                break
            for r in rows:
                out.extend(records(r))
        return sorted(out, key=lambda x: x[0])


class Stored:
    """The keys and fields of stored rows that the loading rules look at."""

    def __init__(self, folder: Path):
        self.users = [(r["user_id"], r["login"]) for r in read(folder, "raw_users")]
        self.repos = [dict(repo_id=r["repo_id"], repo_name=r["repo_name"], owner_id=r["owner_id"],
                           has_issues=r["has_issues"], full_name=r["full_name"]) for r in read(folder, "raw_repos")]
        self.commits = [(r["sha"], r["repo_id"]) for r in read(folder, "raw_commits")]
        self.issues = [(r["issue_id"], r["repo_id"]) for r in read(folder, "raw_issues")]

    def copy(self) -> Stored:
        c = Stored.__new__(Stored)
        c.users, c.repos, c.commits, c.issues = list(self.users), list(self.repos), list(self.commits), \
            list(self.issues)
        return c

    def append(self, entity: str, rec: dict, repo_id=None) -> None:
        if entity == "users":
            self.users.append((rec.get("id"), rec.get("login")))
        elif entity == "repos":
            self.repos.append(dict(repo_id=rec.get("id"), repo_name=rec.get("name"),
                                   owner_id=(rec.get("owner") or {}).get("id"), has_issues=rec.get("has_issues"),
                                   full_name=rec.get("full_name")))
        elif entity == "commits":
            self.commits.append((rec.get("sha"), repo_id))
        else:
            self.issues.append((rec.get("id"), repo_id))

    def max_per_repo(self, rows) -> int | None:
        counts = defaultdict(int)
        for _, repo in rows:
            counts[repo] += 1
        return max(counts.values()) if counts else None

    def work_list(self, issues_only: bool) -> list[tuple]:
        logins = defaultdict(set)
        for uid, login in self.users:
            if uid is not None:
                logins[uid].add(login)
        enabled = {r["repo_id"] for r in self.repos if r["has_issues"] is True}
        pairs = defaultdict(set)
        for r in self.repos:
            for login in logins.get(r["owner_id"], ()):
                if not issues_only or r["repo_id"] in enabled:
                    pairs[r["repo_id"]].add((login, r["repo_name"]))
        return sorted((rid, *min(ps)) for rid, ps in pairs.items() if rid is not None)


def _key(entity: str, rec: dict) -> str:
    return rec.get("sha") if entity == "commits" else (None if rec.get("id") is None else str(rec.get("id")))


def initial_load(land: Landing, stored: Stored, run: str, all_rounds: bool = False) -> list[tuple]:
    cursor = max((u for u, _ in stored.users if u is not None), default=0)
    listed = {}
    for r in land.pages(run, "initial", "user_list"):
        for ordinal, rec in records(r):
            uid = rec.get("id") if isinstance(rec, dict) else None
            if uid is not None and uid > cursor and (uid not in listed or ordinal < listed[uid][0]):
                listed[uid] = (ordinal, rec.get("login"))
    ids = sorted(listed)
    if not all_rounds:
        ids = ids[:60]
    details = {}
    for r in sorted(land.pages(run, "initial", "user"), key=lambda r: r["fetched_at"]):
        details.setdefault(r["login"], records(r)[0][1])
    out = []
    for uid in ids:
        login = listed[uid][1]
        if login not in details:
            continue
        detail = details[login]
        out.append(("users", _key("users", detail), None))
        for r in land.pages(run, "initial", "repos", login=login, page=1):
            for ordinal, repo in records(r):
                repo = repo if isinstance(repo, dict) else {}
                if ordinal > 10:
                    continue
                out.append(("repos", _key("repos", repo), repo.get("id")))
                kinds = ["commits"] + (["issues"] if repo.get("has_issues") is True else [])
                for kind in kinds:
                    for cr in land.pages(run, "initial", kind, login=login, repo_name=repo.get("name"), page=1):
                        for o, child in records(cr):
                            if o <= 20:
                                out.append((kind, _key(kind, child if isinstance(child, dict) else {}),
                                            repo.get("id")))
    return out


def top_up_repos(land: Landing, stored: Stored, run: str, num: int = 5) -> list[tuple]:
    stored_ids = {r["repo_id"] for r in stored.repos}
    logins = sorted({login for _, login in stored.users if login is not None})
    cands = []
    for login in logins:
        for ordinal, rec in land.bounded(run, "repos", "repos", login, None, 5):
            rec = rec if isinstance(rec, dict) else {}
            if rec.get("id") not in stored_ids:
                cands.append((login, ordinal, rec))
    seen, once = set(), []
    for login, ordinal, rec in sorted(cands, key=lambda c: (c[0], c[1])):
        if rec.get("id") not in seen:
            seen.add(rec.get("id"))
            once.append((login, ordinal, rec))
    per_user = defaultdict(list)
    for login, ordinal, rec in once:
        per_user[login].append((ordinal, rec))
    kc = stored.max_per_repo(stored.commits) or 20
    ki = stored.max_per_repo(stored.issues) or 20
    out = []
    for login, items in per_user.items():
        for ordinal, repo in sorted(items, key=lambda x: x[0])[:num]:
            out.append(("repos", _key("repos", repo), repo.get("id")))
            for kind, cap in (("commits", kc), ("issues", ki)):
                if kind == "issues" and repo.get("has_issues") is not True:
                    continue
                for cr in land.pages(run, "repos", kind, login=login, repo_name=repo.get("name"), page=1):
                    for o, child in records(cr):
                        child = child if isinstance(child, dict) else {}
                        if o <= cap:
                            out.append((kind, _key(kind, child), repo.get("id")))
    return out


def _claimed(land: Landing, run: str, kind: str, key: str, known: set, work: list[tuple], pages: int, num: int) -> list[tuple]:
    """(repo_id, key, ordinal) taken, repos claiming in ascending repo_id order."""
    taken, out = set(), []
    for repo_id, login, repo_name in work:
        mine = set()
        for ordinal, rec in land.bounded(run, kind, kind, login, repo_name, pages):
            if len(mine) == num:
                break
            value = rec.get(key) if isinstance(rec, dict) else None
            if value in known or value in taken or value in mine:
                continue
            mine.add(value)
            out.append((repo_id, value, ordinal))
        taken |= mine
    return out


def top_up_commits(land: Landing, stored: Stored, run: str, num: int = 3) -> list[tuple]:
    return _claimed(land, run, "commits", "sha", {sha for sha, _ in stored.commits}, stored.work_list(False), 5, num)


def top_up_issues(land: Landing, stored: Stored, run: str, num: int = 10) -> list[tuple]:
    return _claimed(land, run, "issues", "id", {i for i, _ in stored.issues}, stored.work_list(True), 3, num)


def _children_rows(land: Landing, run: str, stage: str, kind: str, taken: list[tuple]) -> list[tuple]:
    return [(kind, str(k) if k is not None else None, repo_id) for repo_id, k, _ in taken]


def load_cycle(land: Landing, base: Stored, with_run: bool = False) -> list[tuple]:
    """(stage, entity, record_key, repo_id) appended by the initial load and the three top-ups of every run."""
    out = []
    for run in land.runs():
        stored = base.copy()

        def apply(rows, stage):
            for entity, key, repo_id in rows:
                out.append(((run,) if with_run else ()) + (stage, entity, key, repo_id))

        rows = initial_load(land, stored, run)
        apply(rows, "initial")
        _replay(land, stored, run, "initial", rows)
        rows = top_up_repos(land, stored, run)
        apply(rows, "repos")
        _replay(land, stored, run, "repos", rows)
        taken = top_up_commits(land, stored, run)
        rows = _children_rows(land, run, "commits", "commits", taken)
        apply(rows, "commits")
        for repo_id, sha, _ in taken:
            stored.append("commits", {"sha": sha}, repo_id)
        taken = top_up_issues(land, stored, run)
        apply(_children_rows(land, run, "issues", "issues", taken), "issues")
        for repo_id, iid, _ in taken:
            stored.append("issues", {"id": iid}, repo_id)
    return out


def _replay(land: Landing, stored: Stored, run: str, stage: str, rows: list[tuple]) -> None:
    """Append the stored fields of rows a step loaded (repos need their full records for later steps)."""
    repo_records = {}
    users = {}
    for r in land.pages(run, stage, "repos") + (land.pages(run, stage, "user") if stage == "initial" else []):
        for _, rec in records(r):
            if isinstance(rec, dict) and r["resource"] == "repos":
                repo_records[str(rec.get("id"))] = rec
            elif isinstance(rec, dict):
                users[str(rec.get("id"))] = rec
    for entity, key, repo_id in rows:
        if entity == "users":
            stored.append("users", users[key])
        elif entity == "repos":
            stored.append("repos", repo_records[key])
        elif entity == "commits":
            stored.append("commits", {"sha": key}, repo_id)
        else:
            stored.append("issues", {"id": None if key is None else int(key)}, repo_id)


def repo_lookup(land: Landing, stored: Stored) -> dict:
    ids = defaultdict(list)
    for r in stored.repos:
        if r["full_name"] is not None and r["repo_id"] is not None:
            ids[r["full_name"]].append(r["repo_id"])
    for r in land.ok:
        if r["resource"] == "repos":
            for _, rec in records(r):
                if isinstance(rec, dict) and rec.get("full_name") is not None and rec.get("id") is not None:
                    ids[rec["full_name"]].append(rec["id"])
    return {k: min(v) for k, v in ids.items()}


def landed_records(land: Landing, lookup: dict) -> list[tuple]:
    """(entity, rec, repo_id, order) of every ok record; children stamped via the lookup (None if unknown)."""
    out = []
    for r in land.ok:
        entity = {"user": "users", "repos": "repos", "commits": "commits", "issues": "issues"}.get(r["resource"])
        if entity is None:
            continue
        for ordinal, rec in records(r):
            rec = rec if isinstance(rec, dict) else {}
            if entity in ("commits", "issues"):
                repo_id = lookup.get(f"{r['login']}/{r['repo_name']}")
            else:
                repo_id = rec.get("id") if entity == "repos" else None
            out.append((entity, rec, repo_id, r, ordinal))
    return out


def bulk_load(land: Landing, stored: Stored) -> list[tuple]:
    lookup = repo_lookup(land, stored)
    best = {}
    for entity, rec, repo_id, r, ordinal in landed_records(land, lookup):
        if entity in ("commits", "issues") and repo_id is None:
            continue
        key = (entity, repo_id, rec.get("sha")) if entity == "commits" else (entity, rec.get("id"))
        order = (r["fetched_at"], ordinal, r["run_id"], r["stage"], r["login"] or "", r["repo_name"] or "",
                 r["page"], repo_id if repo_id is not None else -1)
        if key not in best or order < best[key][0]:
            best[key] = (order, entity, rec, repo_id)
    return [(e, _key(e, rec), repo_id) for _, e, rec, repo_id in best.values()]


def stream_load(land: Landing, stored: Stored) -> list[tuple]:
    lookup = repo_lookup(land, stored)
    known = {"users": {u for u, _ in stored.users}, "repos": {r["repo_id"] for r in stored.repos},
             "commits": {s for s, _ in stored.commits}, "issues": {i for i, _ in stored.issues}}
    best = {}
    for entity, rec, repo_id, r, ordinal in landed_records(land, lookup):
        if entity in ("commits", "issues") and repo_id is None:
            continue
        k = rec.get("sha") if entity == "commits" else rec.get("id")
        if k in known[entity]:
            continue
        order = (r["landed_at"], r["fetched_at"], ordinal, repo_id if repo_id is not None else -1)
        if (entity, k) not in best or order < best[(entity, k)][0]:
            best[(entity, k)] = (order, rec, repo_id)
    return [(e, _key(e, rec), repo_id) for (e, _), (_, rec, repo_id) in best.items()]


def backfill(land: Landing, stored: Stored) -> list[tuple]:
    out = []
    for run in land.runs():
        out.extend(initial_load(land, stored, run, all_rounds=True))
    return out
