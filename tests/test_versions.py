"""The tables behind record versions: whole rows of the newest version, and of every version. Landed records are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

import repotide.queries as queries
from repotide.plans import versions
from repotide.schemas import RAW_SCHEMAS, RESPONSE_SCHEMA
from repotide.sources.landing import read_responses

OLD, NEW = "2024-01-01T00:00:00Z", "2024-01-01T03:00:00+02:00"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Stored issues 1 to 3 (issue 2 twice) and landed copies of 1, 2 and 4."""
    root = str(tmp_path_factory.mktemp("versions"))
    stored = [{"issue_id": i, "repo_id": 9, "title": title, "updated_at": at}
              for i, title, at in ((1, "stored", OLD), (2, "older", OLD), (2, "stored", NEW), (3, "undated", None))]
    landed = [{"id": i, "title": "landed", "updated_at": at, "labels": [{"id": 5}]} for i, at in ((1, NEW), (2, NEW), (4, OLD))]
    at = dt.datetime(2024, 2, 1)
    page = dict(run_id="r", stage="issues", resource="issues", login="o", repo_name="n", page=1, per_page=100, status=200,
                fetched_at=at, landed_at=at)
    pages = [page | {"body": json.dumps(landed)}] * 2 + [page | {"body": "[{]", "page": 2}, page | {"status": 500, "body": None}]
    for name, schema, rows in (("issues", RAW_SCHEMAS["issues"], stored), ("responses", RESPONSE_SCHEMA, pages)):
        spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema).write.parquet(f"{root}/{name}")
    return f"{root}/responses", f"{root}/issues", spark.createDataFrame([("o/n", 9)], "full_name string, repo_id long")


def _rows(spark, tables, chosen, keep=()):
    landing, raw, repos = tables
    return versions.whole_rows(spark, landing, raw, "issues", chosen, repos, keep)


def test_current_rows_come_whole_from_the_newest_version(spark, tables):
    found = versions.current_versions(versions.versions(spark, *tables[:2], "issues"))
    rows = _rows(spark, tables, found)
    assert rows.columns == RAW_SCHEMAS["issues"].fieldNames()
    assert {(r["issue_id"], r["title"], r["repo_id"], r["labels_json"]) for r in rows.collect()} == {
        (1, "landed", 9, '[{"id":5}]'), (2, "stored", 9, None), (3, "undated", 9, None)}
    assert rows.count() == 3


def test_history_has_every_dated_version_once(spark, tables):
    found = versions.periods(versions.versions(spark, *tables[:2], "issues"))
    rows = _rows(spark, tables, found, ("version", "valid_to")).collect()
    assert sorted((r["issue_id"], r["version"], r["title"], r["valid_to"] is None) for r in rows) == [
        (1, 1, "stored", False), (1, 2, "landed", True), (2, 1, "older", False), (2, 2, "stored", True), (4, 1, "landed", True)]


def test_surplus_copies_are_left_out_without_shuffling_bodies(spark, tables):
    responses = read_responses(spark, tables[0])
    assert responses.count() == 3 and responses.columns == RESPONSE_SCHEMA.fieldNames()


@pytest.mark.parametrize("query", ["refresh_stored_records", "record_history", "backfill_repo_commits"])
def test_raw_tables_stay_as_they_are(spark, data_root, query):
    folder = data_root / "sf0.001"
    before = {p.name: (p.stat().st_mtime_ns, p.stat().st_size) for p in folder.iterdir()}
    getattr(queries, query)(spark, str(folder)).collect()
    assert before == {p.name: (p.stat().st_mtime_ns, p.stat().st_size) for p in folder.iterdir()}
