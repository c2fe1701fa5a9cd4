"""Hand-written edge cases: classification, flattening, casts, anti-joins, quotas, page scans and checks.

All rows here are made up for the tests; logins, ids and hashes are invented.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from repotide.functions.columns import to_instant, utc_day
from repotide.operators import incremental as inc
from repotide.operators import metrics as mt
from repotide.operators import quality as qa
from repotide.operators.flatten import flat_columns
from repotide.schemas import PAYLOADS, RAW_SCHEMAS, RESPONSE_SCHEMA
from repotide.sources.landing import classify, scan_records

T0 = dt.datetime(2026, 5, 4, 12, 0, 0)


def responses(spark, rows):
    """Landed responses from (resource, login, repo_name, page, per_page, status, body) tuples."""
    full = [("run-x", "initial", res, login, repo, page, per, status, body, T0 + dt.timedelta(seconds=i), T0)
            for i, (res, login, repo, page, per, status, body) in enumerate(rows)]
    return spark.createDataFrame(full, RESPONSE_SCHEMA)


def test_classify_outcomes(spark):
    rows = [
        ("repos", "a", None, 1, 20, 404, '{"message": "Not Found"}'),
        ("commits", "a", "r", 1, 20, 409, '{"message": "Git Repository is empty."}'),
        ("issues", "a", "r", 1, 20, 451, "{}"),
        ("repos", "b", None, 1, 20, 200, "[]"),
        ("repos", "c", None, 1, 20, 403, '{"message": "rate limited"}'),
        ("repos", "d", None, 1, 20, 500, None),
        ("repos", "e", None, 1, 20, None, None),
        ("repos", "f", None, 1, 20, 200, '[{"id": 1}, {"id": 2'),
        ("repos", "g", None, 1, 20, 200, '{"message": "error object"}'),
        ("repos", "h", None, 1, 20, 200, ' [ {"id": 1} ,\n {"id": 2} ] '),
        ("user", "i", None, 1, None, 200, '{"login": "i", "id": 9}'),
        ("user", "j", None, 1, None, 200, '[{"login": "j"}]'),
    ]
    got = {r["login"]: (r["outcome"], r["n_records"]) for r in classify(responses(spark, rows)).collect()}
    assert got == {"a": ("empty", 0), "b": ("empty", 0), "c": ("error", None), "d": ("error", None),
                   "e": ("error", None), "f": ("error", None), "g": ("error", None), "h": ("ok", 2),
                   "i": ("ok", 1), "j": ("error", None)}


def test_scan_records_ordinals_and_null_elements(spark):
    rows = [("repos", "a", None, 2, 20, 200, '[{"id": 1}, null, {"id": 3}]'),
            ("user", "a", None, 1, None, 200, '{"login": "a", "id": 7}')]
    pages = classify(responses(spark, rows)).where("outcome = 'ok'")
    got = sorted((r["resource"], r["ordinal"], r["record"] and json.loads(r["record"]))
                 for r in scan_records(pages).collect())
    assert got == [("repos", 21, {"id": 1}), ("repos", 22, None), ("repos", 23, {"id": 3}),
                   ("user", 1, {"login": "a", "id": 7})]


def _flatten(spark, entity, records, repo_id=None):
    df = spark.createDataFrame([(json.dumps(r),) for r in records], "record string")
    df = df.withColumn("rec", F.from_json("record", PAYLOADS[entity])).withColumn(
        "repo_id", F.lit(repo_id).cast("bigint"))
    return df.select(*flat_columns(entity, "rec", "repo_id" if entity in ("commits", "issues") else None))


def test_repo_without_license_or_permissions(spark):
    row = _flatten(spark, "repos", [{"id": 5, "name": "r", "full_name": "a/r", "owner": {"id": 3},
                                     "license": None, "topics": ["x", "y"], "size": 12,
                                     "custom_properties": {"k": 1}}]).collect()[0]
    assert row["repo_id"] == 5 and row["repo_name"] == "r" and row["owner_id"] == 3 and row["repo_size"] == 12
    assert row["topics"] == ["x", "y"]
    nulls = [c for c in RAW_SCHEMAS["repos"].fieldNames() if c.startswith(("license_", "permissions_"))]
    assert len(nulls) == 10 and all(row[c] is None for c in nulls)
    assert len(row) == 90


def test_commit_without_account_and_parents(spark):
    base = {"sha": "s1", "commit": {"message": "m\n", "comment_count": 0,
                                    "author": {"name": "N", "email": "N@X.example",
                                               "date": "2024-03-01T23:30:00-05:00"},
                                    "committer": {"name": "C", "email": "c@x.example", "date": "2024-03-02T00:00:00Z"},
                                    "tree": {"sha": "t", "url": "u"}, "verification": {"verified": False}},
            "author": None, "committer": {"login": "c", "id": 4, "type": "User", "site_admin": False}}
    recs = [dict(base), dict(base, sha="s2", parents=[]),
            dict(base, sha="s3", parents=[{"sha": "p1", "url": "x"}, {"sha": "p2"}])]
    rows = {r["sha"]: r for r in _flatten(spark, "commits", recs, repo_id=42).collect()}
    assert [rows[s]["parent_shas"] for s in ("s1", "s2", "s3")] == [[], [], ["p1", "p2"]]
    r = rows["s1"]
    assert r["repo_id"] == 42 and r["repo_message"] == "m\n" and r["git_author_email"] == "N@X.example"
    assert all(r[f"author_{f}"] is None for f in ("login", "id", "type", "site_admin", "user_view_type"))
    assert r["committer_id"] == 4 and r["tree_sha"] == "t" and r["verified"] is False
    assert r["git_author_date"] == "2024-03-01T23:30:00-05:00"


def test_issue_reactions_json_fields_and_pull_requests(spark):
    base = {"id": 1, "number": 1, "title": "  T ", "state": "open", "comments": 2, "user": {"id": 9},
            "reactions": {"+1": 2, "-1": 1}, "labels": [], "assignees": [{"login": "z"}],
            "pull_request": {"url": "x"}, "draft": False, "type": None}
    recs = [dict(base), dict(base, id=2, milestone=None), dict(base, id=3, milestone={}),
            dict(base, id=4, milestone={"title": "v1", "due_on": None, "extra": [1]}),
            dict(base, id=5, performed_via_github_app={"slug": "app"})]
    del recs[0]["pull_request"]
    rows = {r["issue_id"]: r for r in _flatten(spark, "issues", recs, repo_id=7).collect()}
    assert len(rows) == 5
    r = rows[1]
    assert (r["reaction_plus"], r["reaction_minus"], r["reaction_laugh"]) == (2, 1, None)
    assert r["issue_number"] == 1 and r["issue_comments"] == 2 and r["title"] == "  T " and r["user_id"] == 9
    assert r["labels_json"] == "[]" and json.loads(r["assignees_json"]) == [{"login": "z"}]
    assert [rows[i]["milestone_json"] for i in (1, 2, 3)] == ["[]", "[]", "[]"]
    assert json.loads(rows[4]["milestone_json"]) == {"title": "v1", "due_on": None, "extra": [1]}
    assert json.loads(rows[5]["performed_via_github_app"]) == {"slug": "app"}
    assert rows[1]["performed_via_github_app"] is None and rows[1]["repo_id"] == 7


def test_timestamp_casts(spark):
    df = spark.createDataFrame([("2024-03-01T23:30:00-05:00",), (None,), ("2024-03-01T23:30:00Z",)], "s string")
    got = df.select(F.date_format(to_instant("s"), "yyyy-MM-dd HH:mm:ss").alias("t"),
                    utc_day(to_instant("s")).alias("d")).collect()
    assert [(r["t"], str(r["d"]) if r["d"] else None) for r in got] == [
        ("2024-03-02 04:30:00", "2024-03-02"), (None, None), ("2024-03-01 23:30:00", "2024-03-01")]
    bad = spark.createDataFrame([("",)], "s string")
    with pytest.raises(PySparkException):
        bad.select(to_instant("s")).collect()


def test_anti_join_is_null_safe(spark):
    cands = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    with_null = spark.createDataFrame([(2,), (None,)], "k bigint")
    assert sorted(r["k"] for r in inc.new_by_key(cands, "k", with_null).collect()) == [1]
    no_null = spark.createDataFrame([(2,)], "k bigint")
    assert sorted((r["k"] is None, r["k"]) for r in inc.new_by_key(cands, "k", no_null).collect()) == [
        (False, 1), (True, None)]


def test_quota_of_zero_keeps_nothing(spark):
    cands = spark.createDataFrame([("p", 1), ("p", 2)], "parent string, ordinal int")
    assert inc.quota_rank(cands, ["parent"], 0).count() == 0
    assert [r["ordinal"] for r in inc.quota_rank(cands, ["parent"], 1).collect()] == [1]


def test_listing_skips_stored_and_takes_next(spark):
    listing = spark.createDataFrame([("p", o, k) for o, k in enumerate("abcde", 1)],
                                    "parent string, ordinal int, k string")
    stored = spark.createDataFrame([("a",), ("c",)], "k string")
    new = inc.new_by_key(listing, "k", stored)
    assert [r["k"] for r in inc.quota_rank(new, ["parent"], 2).orderBy("rank").collect()] == ["b", "d"]


def _claim(spark, rows, num):
    df = spark.createDataFrame([("run", r, s, o) for r, s, o in rows],
                               "run_id string, repo_id bigint, sha string, ordinal int")
    return sorted((r["repo_id"], r["sha"]) for r in
                  inc.claim_in_repo_order(df, num, lambda d, i: d.checkpoint(eager=True)).collect())


def _claim_sequential(rows, num):
    taken, out = set(), []
    for repo in sorted({r for r, _, _ in rows}):
        mine = []
        for _, sha, _ in sorted((x for x in rows if x[0] == repo), key=lambda x: x[2]):
            if sha not in taken and sha not in mine and len(mine) < num:
                mine.append(sha)
        taken |= set(mine)
        out += [(repo, s) for s in mine]
    return sorted(out)


def test_two_forks_share_commits(spark):
    rows = [(1, s, o) for o, s in enumerate("abcd", 1)] + [(2, s, o) for o, s in enumerate("abcd", 1)]
    assert _claim(spark, rows, 2) == [(1, "a"), (1, "b"), (2, "c"), (2, "d")]


def test_claim_matches_sequential_rule_on_random_families(spark):
    rng = random.Random(7)
    for _ in range(6):
        rows = []
        for repo in range(1, rng.randint(2, 6)):
            shas = rng.sample("abcdefghij", rng.randint(1, 8))
            rows += [(repo, s, o) for o, s in enumerate(shas, 1)]
        num = rng.randint(1, 4)
        assert _claim(spark, rows, num) == _claim_sequential(rows, num), rows


def test_many_equal_forks_are_settled_at_once(spark):
    rows = [(repo, f"sha{o}", o) for repo in range(12) for o in range(1, 31)]
    df = spark.createDataFrame([("run", *row) for row in rows], "run_id string, repo_id bigint, sha string, ordinal int")
    rounds = []
    taken = inc.claim_in_repo_order(df, 3, lambda d, i: rounds.append(i) or d.checkpoint(eager=True)).collect()
    assert sorted((r["repo_id"], r["sha"]) for r in taken) == _claim_sequential(rows, 3)
    assert len(rounds) == 1


def test_commit_listings_beyond_cap(spark):
    """Five pages of two commits; a repo is reported when the first four gave it fewer than two."""
    pages = [(login, p) for login, last in (("none", 5), ("late", 5), ("early", 5), ("short", 4), ("unknown", 5))
             for p in range(1, last + 1)]
    df = responses(spark, [("commits", login, "r", p, 2, 200, '[{"sha": "x"}, {"sha": "y"}]') for login, p in pages])
    work = spark.createDataFrame([(1, "none", "r"), (2, "late", "r"), (3, "early", "r"), (4, "short", "r")],
                                 "repo_id bigint, login string, repo_name string")
    taken = spark.createDataFrame([("run-x", 2, 8), ("run-x", 2, 9), ("run-x", 3, 1), ("run-x", 3, 8), ("other", 1, 1)],
                                  "run_id string, repo_id bigint, ordinal int")
    found = inc.commit_listings_beyond_cap(df.withColumn("stage", F.lit("commits")), work, taken, 2)
    assert sorted(map(tuple, found.collect())) == [("run-x", "late", "r"), ("run-x", "none", "r")]


def test_bounded_scan_stops_at_failed_page(spark):
    rows = [("repos", "a", None, 1, 2, 200, '[{"id": 1}, {"id": 2}]'),
            ("repos", "a", None, 2, 2, 502, None),
            ("repos", "a", None, 3, 2, 200, '[{"id": 5}]'),
            ("repos", "b", None, 2, 2, 200, '[{"id": 7}]'),
            ("repos", "c", None, 1, 2, 200, '[{"id": 8}, {"id": 9}]'),
            ("repos", "c", None, 2, 2, 200, "[]")]
    df = responses(spark, rows).withColumn("stage", F.lit("repos"))
    got = sorted((r["login"], r["page"]) for r in inc.bounded_pages(df).collect())
    assert got == [("a", 1), ("c", 1)]


def test_quality_checks_find_seeded_faults(spark):
    users = spark.createDataFrame([(1, "a", "User", False), (1, "b", "User", False), (None, "c", None, None),
                                   (None, None, "User", False)],
                                  "user_id bigint, login string, user_type string, site_admin boolean")
    repos = spark.createDataFrame([(10, "r", 1), (11, "s", 999), (12, "t", None)],
                                  "repo_id bigint, repo_name string, owner_id bigint")
    commits = spark.createDataFrame([("x", 10), ("y", 13), (None, None)], "sha string, repo_id bigint")
    issues = spark.createDataFrame([(100, 10), (100, 10)], "issue_id bigint, repo_id bigint")
    marts = {"dim_users": users, "dim_repos": repos, "fact_commits": commits, "fact_issues": issues}
    unique = {(r["model"], r["value"]): r["n_rows"] for r in qa.check_unique(marts).collect()}
    assert unique == {("dim_users", "1"): 2, ("fact_issues", "100"): 2}
    nn = {(r["model"], r["column_name"]): r["failures"] for r in qa.check_not_null(marts).collect()}
    assert nn[("dim_users", "user_id")] == 2 and nn[("dim_users", "login")] == 1 and len(nn) == 10
    assert nn[("fact_commits", "sha")] == 1 and nn[("dim_repos", "repo_id")] == 0
    rel = {(r["model"], r["value"]): r["n_rows"] for r in qa.check_relationships(marts).collect()}
    assert rel == {("dim_repos", 999): 1, ("fact_commits", 13): 1}
    report = {(r["model"], r["column_name"], r["check_name"]): (r["failures"], r["passed"])
              for r in qa.quality_report(marts).collect()}
    assert len(report) == 16
    assert report[("dim_users", "user_id", "unique")] == (1, False)
    assert report[("dim_repos", "owner_id", "relationships")] == (1, False)
    assert report[("fact_issues", "repo_id", "not_null")] == (0, True)


def test_inactive_repo_gets_zeros_and_null_ratios(spark):
    users = spark.createDataFrame([(1, "Owner"), (1, "owner")], "user_id bigint, login string")
    repos = spark.createDataFrame([(10, "r", 1), (10, "r", 1), (11, "quiet", 1)],
                                  "repo_id bigint, repo_name string, owner_id bigint")
    commits = spark.createDataFrame(
        [(10, "a", 5, "x@y.example", "2024-01-01T10:00:00Z"),
         (10, "b", None, "X@Y.example", "2024-01-03T23:00:00-02:00"),
         (10, "c", None, None, None), (99, "d", 1, None, "2024-01-01T00:00:00Z")],
        "repo_id bigint, sha string, author_id bigint, git_author_email string, git_author_date string")
    issues = spark.createDataFrame([(10, "open", 2, None), (10, "closed", None, 4)],
                                   "repo_id bigint, issue_state string, issue_comments int, reaction_total_count int")
    rows = {r["repo_id"]: r for r in mt.repo_activity_summary(users, repos, commits, issues).collect()}
    assert set(rows) == {10, 11}
    busy, quiet = rows[10], rows[11]
    assert busy["owner_login"] == "Owner" and busy["total_commits"] == 3 and busy["active_commit_days"] == 2
    assert busy["unique_contributors"] == 2 and busy["avg_commits_per_active_day"] == 1.5
    assert busy["span_days"] == 3 and busy["total_issues"] == 2 and busy["avg_comments"] == 2.0
    assert (quiet["total_commits"], quiet["active_commit_days"], quiet["total_issues"]) == (0, 0, 0)
    assert quiet["avg_commits_per_active_day"] is None and quiet["span_days"] is None
    assert quiet["first_commit_at"] is None and quiet["avg_reactions"] is None


def test_empty_tables_give_cursor_zero_and_no_cap(spark):
    users = spark.createDataFrame([], RAW_SCHEMAS["users"])
    commits = spark.createDataFrame([], RAW_SCHEMAS["commits"])
    assert spark.range(1).select(inc.high_water_mark(users).alias("c")).first()["c"] == 0
    assert inc.max_children_per_repo(commits).first()["max_rows"] is None
    assert spark.range(1).select(inc.child_cap(commits).alias("c")).first()["c"] == 20


def test_page_cap_report_rule(spark):
    """Two-page cap, quota 2: a parent is reported when it reached its last page with fewer new records before it."""
    def listing(login, pages):
        return [("repos", login, None, p, 2, 200, json.dumps([{"id": i} for i in ids])) for p, ids in pages]

    rows = (listing("filled-on-last", [(1, [1, 2]), (2, [3, 4])])      # 1 and 2 stored: quota filled on page 2
            + listing("filled-early", [(1, [5, 6]), (2, [7])])           # two new on page 1
            + listing("short", [(1, [8])])                               # never reaches page 2
            + listing("gap", [(1, [1]), (3, [9])]))                      # page 2 missing
    df = responses(spark, rows).withColumn("stage", F.lit("repos"))
    stored = spark.createDataFrame([(1,), (2,)], "repo_id bigint")
    found = inc.page_cap_parents(df, stored, "repo_id", "$.id", 2, ["run_id", "login"], caps={"repos": 2})
    assert [r["login"] for r in found.collect()] == ["filled-on-last"]


def test_bounded_scan_matches_rule_on_random_listings(spark):
    """Random listings (made up for the test) of ok, empty, failed, unparsable and missing pages."""
    rng = random.Random(11)
    rows, expected = [], set()
    for n in range(60):
        login = f"user{n}"
        kinds = [rng.choice(["ok", "ok", "ok", "empty", "failed", "broken", "missing"]) for _ in range(7)]
        for page, kind in enumerate(kinds, 1):
            if kind == "missing":
                continue
            status, body = {"ok": (200, '[{"id": %d}]' % page), "empty": (200, "[]"), "failed": (502, None),
                            "broken": (200, '[{"id": 1')}[kind]
            rows.append(("repos", login, None, page, 1, status, body))
        for page, kind in enumerate(kinds[:5], 1):
            if kind != "ok":
                break
            expected.add((login, page))
    df = responses(spark, rows).withColumn("stage", F.lit("repos"))
    got = {(r["login"], r["page"]) for r in inc.bounded_pages(df).collect()}
    assert got == expected
