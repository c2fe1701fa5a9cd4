"""The distributed loading jobs agree with a sequential, record-by-record model of the same rules."""

from __future__ import annotations

import pytest

import repotide.queries as queries
from tests import model
from tests.compare import assert_same_rows, plain_rows, spark_rows

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    folder = data_root / request.param
    return folder, model.Landing(folder), model.Stored(folder)


def test_ingest_new_users(spark, case):
    folder, land, stored = case
    expected = [row for run in land.runs() for row in model.initial_load(land, stored, run)]
    assert_same_rows(spark_rows(queries.ingest_new_users(spark, str(folder))), plain_rows(expected), "ingest")


def test_backfill_users(spark, case):
    folder, land, stored = case
    assert_same_rows(spark_rows(queries.backfill_users(spark, str(folder))),
                     plain_rows(model.backfill(land, stored)), "backfill")


def test_top_up_repos(spark, case):
    folder, land, stored = case
    expected = [row for run in land.runs() for row in model.top_up_repos(land, stored, run)]
    assert_same_rows(spark_rows(queries.top_up_repos(spark, str(folder))), plain_rows(expected), "top_up_repos")


def test_top_up_commits(spark, case):
    folder, land, stored = case
    expected = [row for run in land.runs() for row in model.top_up_commits(land, stored, run)]
    assert_same_rows(spark_rows(queries.top_up_commits(spark, str(folder))), plain_rows(expected),
                     "top_up_commits")


def test_top_up_issues(spark, case):
    folder, land, stored = case
    expected = [row for run in land.runs() for row in model.top_up_issues(land, stored, run)]
    assert_same_rows(spark_rows(queries.top_up_issues(spark, str(folder))), plain_rows(expected),
                     "top_up_issues")


def test_load_cycle(spark, case):
    folder, land, stored = case
    assert_same_rows(spark_rows(queries.load_cycle(spark, str(folder))),
                     plain_rows(model.load_cycle(land, stored)), "load_cycle")


def test_bulk_load_from_landing(spark, case):
    folder, land, stored = case
    assert_same_rows(spark_rows(queries.bulk_load_from_landing(spark, str(folder))),
                     plain_rows(model.bulk_load(land, stored)), "bulk")


def test_stream_incremental_load(spark, case):
    folder, land, stored = case
    assert_same_rows(spark_rows(queries.stream_incremental_load(spark, str(folder))),
                     plain_rows(model.stream_load(land, stored)), "stream")


def test_load_row_counts(spark, case):
    from collections import Counter

    folder, land, stored = case
    counts = Counter((run, stage, entity) for run, stage, entity, _, _ in
                     model.load_cycle(land, stored, with_run=True))
    expected = [(run, stage, entity, n) for (run, stage, entity), n in counts.items()]
    assert_same_rows(spark_rows(queries.load_row_counts(spark, str(folder))), plain_rows(expected), "row counts")
