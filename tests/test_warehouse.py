"""The warehouse refresh, and loads whose cost in Spark jobs does not grow with their rounds."""

from __future__ import annotations

from collections import Counter

import repotide.queries as queries
from repotide.plans import loads, warehouse
from repotide.plans.models import MARTS, current_marts
from repotide.session import new_work_dir
from repotide.sources.landing import read_responses
from repotide.sources.raw import ENTITIES, PUBLISH_ORDER, RawStore
from tests import model
from tests.compare import spark_rows


def _store(spark, folder):
    seed = {e: str(folder / f"raw_{e}.parquet") for e in ENTITIES}
    return RawStore(spark, new_work_dir(spark, "t-warehouse"), seed).create()


def test_marts_grow_to_what_a_full_build_gives(spark, data_root):
    folder = data_root / "odd"
    land, stored = model.Landing(folder), model.Stored(folder)
    appended = Counter(entity for _, entity, _, _ in model.load_cycle(land, stored))
    tests = Counter(r["model"] for r in queries.quality_report(spark, str(folder)).where("NOT passed").collect())
    store, root = _store(spark, folder), new_work_dir(spark, "t-marts")
    queries.md.build_marts(spark, {e: store.read(e) for e in ENTITIES}, root)
    responses = read_responses(spark, str(folder / "api_responses.parquet"))
    first = {r["mart_name"]: r for r in warehouse.refresh_warehouse(spark, responses, store, root).collect()}
    for mart, (entity, _) in MARTS.items():
        row = first[mart]
        assert row["appended_rows"] == appended[entity]
        assert row["stored_rows"] == len(getattr(stored, entity)) and row["n_rows"] == row["stored_rows"] + appended[entity]
        assert row["failed_tests"] >= min(tests[mart], 1)
    grown = {mart: Counter(spark_rows(df)) for mart, df in current_marts(spark, root).items()}
    again = {r["mart_name"]: r for r in warehouse.refresh_warehouse(spark, responses, store, root).collect()}
    assert again == first
    rebuilt = {r["mart_name"]: r for r in warehouse.refresh_warehouse(spark, responses, store, root, rebuild=True).collect()}
    assert rebuilt == first
    assert grown == {mart: Counter(spark_rows(df)) for mart, df in current_marts(spark, root).items()}


def test_more_backfill_rounds_cost_no_more_jobs(spark, data_root):
    folder = data_root / "sf0.01"
    responses = read_responses(spark, str(folder / "api_responses.parquet"))
    jobs, rows, rounds = [], [], []
    for batch in (1, 1000):
        store, seen = _store(spark, folder), []
        before = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        published = loads.backfill_users(spark, responses, store, loads.LoadLimits(users_per_batch=batch),
                                         lambda load_id, entity, seen=seen: seen.append((load_id, entity)))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - before)
        rows.append(Counter(tuple(r) for r in loads.appended_rows(store, published).collect()))
        rounds.append(len(published))
        assert seen == [(load_id, entity) for load_id in published for entity in PUBLISH_ORDER]
    assert rounds[0] > rounds[1] and rows[0] == rows[1]
    assert abs(jobs[0] - jobs[1]) <= 2, jobs


def test_a_second_rebuild_replaces_the_first(spark, data_root):
    folder, root = data_root / "sf0.001", new_work_dir(spark, "t-rebuild")
    responses = read_responses(spark, str(folder / "api_responses.parquet"))
    repos = _store(spark, folder).read("repos")
    loads.rebuild_from_landing(spark, responses, repos, root)
    first = {e: loads.current_store(spark, root).read(e).count() for e in ENTITIES}
    loads.rebuild_from_landing(spark, responses.where("resource != 'issues'"), repos, root)
    second = {e: loads.current_store(spark, root).read(e).count() for e in ENTITIES}
    assert first["issues"] > 0 and second == first | {"issues": 0}
