"""Collection runs that are loaded in one plan: each sees only its own rows, and more runs cost no more Spark jobs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from repotide.plans.loads import appended_rows, backfill_users, load_cycle
from repotide.session import new_work_dir
from repotide.sources.landing import read_responses
from repotide.sources.raw import ENTITIES, RawStore


def _store(spark, folder):
    seed = {e: str(folder / f"raw_{e}.parquet") for e in ENTITIES}
    return RawStore(spark, new_work_dir(spark, "together"), seed).create()


def _copies(responses, names):
    """The same responses under several run ids."""
    return responses.withColumn("run_id", F.explode(F.array(*[F.lit(n) for n in names])))


def _rows(store, published):
    rows = {}
    for run, *row in appended_rows(store, published, with_run=True).collect():
        rows.setdefault(run, Counter())[tuple(row)] += 1
    return rows


@pytest.fixture(scope="module")
def landed(spark, data_root):
    folder = data_root / "sf0.01"
    return folder, read_responses(spark, str(folder / "api_responses.parquet"))


def test_runs_in_one_plan_load_what_each_loads_alone(spark, landed):
    """One of the runs lacks its user listings, so that it loads other rows than the rest."""
    folder, responses = landed
    names = ["a:1", "b 2", "c"]
    several = _copies(responses, names).where("NOT (run_id = 'c' AND resource = 'user_list')")
    store = _store(spark, folder)
    together = _rows(store, load_cycle(spark, several, store, separate_runs=True))
    assert together["a:1"] == together["b 2"] != together["c"]
    for name in ("a:1", "c"):
        alone = _store(spark, folder)
        assert _rows(alone, load_cycle(spark, several.where(F.col("run_id") == name), alone))[name] == together[name]


def test_a_stopped_load_of_several_runs_is_finished_once(spark, landed):
    folder, responses = landed
    several = _copies(responses, ["a", "b"])
    whole = _store(spark, folder)
    expected = _rows(whole, load_cycle(spark, several, whole, separate_runs=True))
    store = _store(spark, folder)

    def stop(load_id, entity):
        if (load_id, entity) == ("b-repos", "issues"):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_cycle(spark, several, store, on_publish=stop, separate_runs=True)
    assert _rows(store, load_cycle(spark, several, store, separate_runs=True)) == expected


@pytest.mark.parametrize("load", [load_cycle, backfill_users])
def test_more_runs_cost_no_more_jobs(spark, data_root, load):
    folder = data_root / "sf0.001"
    responses = read_responses(spark, str(folder / "api_responses.parquet"))
    jobs, rows = [], []
    for n in (2, 6):
        store = _store(spark, folder)
        several = _copies(responses, [f"run-{i}" for i in range(n)])
        before = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        published = load(spark, several, store, separate_runs=True)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - before)
        rows.append(list(_rows(store, published).values()))
    assert len(rows[0]) == 2 and rows[1] == rows[0] * 3 and rows[0][0]
    assert abs(jobs[0] - jobs[1]) <= 3, jobs
