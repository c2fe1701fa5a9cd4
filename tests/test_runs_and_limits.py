"""Several collection runs in one landing, and loads with their caps lifted."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from repotide.plans.loads import LoadLimits, appended_rows, load_cycle
from repotide.session import new_work_dir
from repotide.sources.landing import read_responses
from repotide.sources.raw import ENTITIES, RawStore


def _appended(spark, responses, folder, **options):
    seed = {e: str(folder / f"raw_{e}.parquet") for e in ENTITIES}
    store = RawStore(spark, new_work_dir(spark, "runs"), seed).create()
    rows = appended_rows(store, load_cycle(spark, responses, store, steps=("initial",), **options), with_run=True)
    return Counter((r["run_id"], r["entity"]) for r in rows.collect())


def test_each_run_is_loaded_separately(spark, data_root):
    folder = data_root / "sf0.001"
    once = read_responses(spark, str(folder / "api_responses.parquet"))
    twice = once.withColumn("run_id", F.lit("first")).unionByName(once.withColumn("run_id", F.lit("second")))
    counts = _appended(spark, twice, folder, separate_runs=True)
    assert counts["first", "users"] > 0
    assert all(counts["first", e] == counts["second", e] for e in ENTITIES)


def test_lifted_caps_load_all_children(spark, data_root):
    folder = data_root / "sf0.01"
    responses = read_responses(spark, str(folder / "api_responses.parquet"))
    capped = _appended(spark, responses, folder, limits=LoadLimits(commits_per_repo=1, issues_per_repo=1))
    lifted = _appended(spark, responses, folder, limits=LoadLimits(None, None, None, None, None, None, None, None))
    assert capped and all(lifted[key] >= n for key, n in capped.items())
    assert sum(lifted.values()) > sum(capped.values())
