"""Tables that grow with the collection are never sent to every executor, however small they are taken to be."""

from __future__ import annotations

import pytest

from repotide.operators.incremental import commit_listings_beyond_cap
from repotide.plans import loads
from repotide.schemas import RAW_TABLE_NAMES, RESPONSE_SCHEMA
from repotide.session import new_work_dir
from repotide.sources.raw import RawStore


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("step", ["issues", "commits", "repos"])
def test_top_ups_join_by_sorting(spark, data_root, step):
    folder, plans = data_root / "sf0.001", []
    store = RawStore(spark, new_work_dir(spark, "t-joins"), {e: str(folder / f"{n}.parquet") for e, n in RAW_TABLE_NAMES.items()}).create()
    responses = spark.read.schema(RESPONSE_SCHEMA).parquet(str(folder / "api_responses.parquet"))
    scratch = loads.Scratch(spark, f"{store.root}/_scratch")

    def planned(df, name):
        plans.append(_plan(df))
        return scratch(df, name)

    landed = loads.Landed(responses).of(step, loads.run_ids(responses))
    plans += map(_plan, loads.STEP_BUILDERS[step](landed, store, loads.LoadLimits(), planned).values())
    assert sum("SortMergeJoin" in plan for plan in plans) > 1 and not any("Broadcast" in plan for plan in plans)


def test_listings_beyond_the_last_page_are_joined_by_sorting(spark):
    pages = spark.createDataFrame([], RESPONSE_SCHEMA)
    work = spark.createDataFrame([(1, "a", "b")], "repo_id long, login string, repo_name string")
    taken = spark.createDataFrame([("r", 1, 1)], "run_id string, repo_id long, ordinal int")
    work, taken = (df.where("repo_id > rand()") for df in (work, taken))
    assert "Broadcast" not in _plan(commit_listings_beyond_cap(pages.where("page > rand()"), work, taken, 3))
