"""Restart and replay guarantees: publishing, views over appended files, mart swaps and stream replays.

Rows are made up for the tests.
"""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from repotide.plans import models as md
from repotide.schemas import RAW_SCHEMAS, RAW_TABLE_NAMES
from repotide.session import new_work_dir
from repotide.sources.raw import RawStore, read_raw
from repotide.streaming import jobs as st


def _commits(spark, shas, repo_id=1, date="2024-01-01T00:00:00Z"):
    rows = [{"sha": s, "repo_id": repo_id, "git_author_date": date, "parent_shas": []} for s in shas]
    return spark.createDataFrame([tuple(r.get(f) for f in RAW_SCHEMAS["commits"].fieldNames()) for r in rows],
                                 RAW_SCHEMAS["commits"])


def test_publish_is_idempotent_and_resumable(spark):
    store = RawStore(spark, new_work_dir(spark, "t-store")).create()
    store.stage("load-a", {"commits": _commits(spark, ["a", "b"])})
    calls = []

    def stop_after_first(load_id, entity):
        calls.append(entity)
        if len(calls) == 1:
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        store.publish("load-a", stop_after_first)
    assert store.read("commits").count() == 2 and not store.is_published("load-a")
    store.publish("load-a")
    store.publish("load-a")
    assert store.read("commits").count() == 2 and store.is_published("load-a")
    built = []
    store.stage_and_publish("load-a", lambda: built.append(1) or {})
    assert built == [] and store.read("commits").count() == 2


def test_staging_view_sees_appended_files(spark):
    folder = Path(tempfile.mkdtemp(prefix="t-view-", dir="/tmp"))
    path = str(folder / "raw_commits")
    _commits(spark, ["a"]).write.parquet(f"{path}/load=1")
    md.register_staging_views(spark, {"commits": [path]})
    assert spark.table("stg_commits").count() == 1
    _commits(spark, ["b", "c"]).write.parquet(f"{path}/load=2")
    assert spark.table("stg_commits").count() == 3
    assert dict(spark.table("stg_commits").dtypes)["git_author_date"] == "timestamp"


def test_failed_mart_build_keeps_earlier_marts(spark, data_root):
    raw = {e: read_raw(spark, str(data_root / "sf0.001" / f"{n}.parquet"), e) for e, n in RAW_TABLE_NAMES.items()}
    root = new_work_dir(spark, "t-marts")
    md.build_marts(spark, raw, root)
    before = {m: df.count() for m, df in md.current_marts(spark, root).items()}
    broken = dict(raw, commits=raw["commits"].withColumn("git_author_date", F.lit("not a date")))
    with pytest.raises(PySparkException):
        md.build_marts(spark, broken, root)
    after = {m: df.count() for m, df in md.current_marts(spark, root).items()}
    assert before == after and before["fact_commits"] == raw["commits"].count()


def test_stream_replay_and_restart_add_nothing(spark, data_root):
    """A second run over the same landing, and a redelivered file, append nothing."""
    src = data_root / "sf0.001"
    landing = Path(tempfile.mkdtemp(prefix="t-landing-", dir="/tmp"))
    shutil.copy(src / "api_responses.parquet", landing / "part-0.parquet")
    seed = {e: str(src / f"{n}.parquet") for e, n in RAW_TABLE_NAMES.items()}
    store = RawStore(spark, new_work_dir(spark, "t-stream"), seed).create()
    state, checkpoint = f"{store.root}/_stream", f"{store.root}/_checkpoint"
    st.start_incremental_load(spark, str(landing), store, state, checkpoint).awaitTermination()
    sizes = {e: store.read(e).count() for e in RAW_TABLE_NAMES}
    st.start_incremental_load(spark, str(landing), store, state, checkpoint).awaitTermination()
    shutil.copy(src / "api_responses.parquet", landing / "part-1-redelivered.parquet")
    st.start_incremental_load(spark, str(landing), store, state, checkpoint).awaitTermination()
    assert {e: store.read(e).count() for e in RAW_TABLE_NAMES} == sizes
    assert len(st.stream_load_ids(spark, state)) == 2
    for key, entity in (("user_id", "users"), ("repo_id", "repos"), ("issue_id", "issues")):
        appended = store.read(entity).subtract(read_raw(spark, seed[entity], entity))
        assert appended.groupBy(key).count().where("count > 1").count() == 0


def test_counting_streams_survive_restarts(spark, data_root):
    """Restarted on the same checkpoint with a redelivered file: requests count once, commit rows count again."""
    src = data_root / "sf0.001"
    landing = Path(tempfile.mkdtemp(prefix="t-counts-", dir="/tmp"))
    shutil.copy(src / "api_responses.parquet", landing / "part-0.parquet")
    root = new_work_dir(spark, "t-counts")
    st.start_request_counts(spark, str(landing), f"{root}/state", f"{root}/ck").awaitTermination()
    first = sorted(map(tuple, st.read_current(spark, f"{root}/state/counts", st.COUNTS_DDL).collect()),
                   key=str)
    shutil.copy(src / "api_responses.parquet", landing / "part-1-redelivered.parquet")
    st.start_request_counts(spark, str(landing), f"{root}/state", f"{root}/ck").awaitTermination()
    again = sorted(map(tuple, st.read_current(spark, f"{root}/state/counts", st.COUNTS_DDL).collect()), key=str)
    assert first == again and len(first) > 1

    commits = Path(tempfile.mkdtemp(prefix="t-commits-", dir="/tmp"))
    shutil.copy(src / "raw_commits.parquet", commits / "part-0.parquet")
    for q in st.start_repo_activity(spark, str(commits), f"{root}/activity", f"{root}/ck-activity"):
        q.awaitTermination()
    before = {r["repo_id"]: r for r in st.read_activity(spark, f"{root}/activity").collect()}
    shutil.copy(src / "raw_commits.parquet", commits / "part-1-again.parquet")
    for q in st.start_repo_activity(spark, str(commits), f"{root}/activity", f"{root}/ck-activity"):
        q.awaitTermination()
    after = {r["repo_id"]: r for r in st.read_activity(spark, f"{root}/activity").collect()}
    assert set(before) == set(after)
    for repo, row in before.items():
        assert after[repo]["total_commits"] == 2 * row["total_commits"]
        assert after[repo]["active_commit_days"] == row["active_commit_days"]
        assert after[repo]["unique_contributors"] == row["unique_contributors"]
        assert after[repo]["last_commit_at"] == row["last_commit_at"]


def test_loads_keep_rejected_responses(spark, data_root):
    """Failed and unparsable responses of a load are kept in the store's rejects output, bodies included."""
    from repotide.plans import loads
    from repotide.sources.landing import classify, read_responses

    src = data_root / "sf0.01"
    responses = read_responses(spark, str(src / "api_responses.parquet"))
    store = RawStore(spark, new_work_dir(spark, "t-rejects")).create()
    loads.load_cycle(spark, responses, store, steps=("initial",))
    run = loads.run_ids(responses)[0]
    kept = spark.read.parquet(f"{store.root}/_rejects/responses/run={run}")
    expected = classify(responses).where("outcome = 'error' AND stage = 'initial'")
    assert kept.count() == expected.count() > 0
    assert "body" in kept.columns


def test_stream_loads_children_whose_repo_lands_later(spark):
    """Commits land before their repo record; once the repo lands, a later batch appends them.

    Logins, repos and hashes are made up for the test.
    """
    import datetime as dt
    import json

    from repotide.schemas import RESPONSE_SCHEMA

    t0 = dt.datetime(2026, 1, 1)
    commits = json.dumps([{"sha": "c1", "commit": {"message": "m", "author": {"date": "2026-01-01T00:00:00Z"}}},
                          {"sha": "c2", "commit": {"message": "n"}}])
    repos = json.dumps([{"id": 77, "name": "late", "full_name": "someone/late", "owner": {"id": 5}}])
    landing = Path(tempfile.mkdtemp(prefix="t-late-", dir="/tmp"))
    first = [("run", "repos", "commits", "someone", "late", 1, 100, 200, commits, t0, t0)]
    second = [("run", "repos", "repos", "someone", None, 1, 20, 200, repos, t0, t0 + dt.timedelta(days=1))]
    spark.createDataFrame(first, RESPONSE_SCHEMA).coalesce(1).write.parquet(str(landing / "a"))
    store = RawStore(spark, new_work_dir(spark, "t-late")).create()
    state, checkpoint = f"{store.root}/_stream", f"{store.root}/_checkpoint"
    st.start_incremental_load(spark, f"{landing}/*", store, state, checkpoint).awaitTermination()
    assert store.read("commits").count() == 0
    other = [("run", "repos", "repos", "other", None, 1, 20, 200, "[]", t0, t0)]
    spark.createDataFrame(other, RESPONSE_SCHEMA).coalesce(1).write.parquet(str(landing / "between"))
    st.start_incremental_load(spark, f"{landing}/*", store, state, checkpoint).awaitTermination()
    spark.createDataFrame(second, RESPONSE_SCHEMA).coalesce(1).write.parquet(str(landing / "b"))
    st.start_incremental_load(spark, f"{landing}/*", store, state, checkpoint).awaitTermination()
    got = sorted((r["sha"], r["repo_id"]) for r in store.read("commits").collect())
    assert got == [("c1", 77), ("c2", 77)]
    assert [r["repo_id"] for r in store.read("repos").collect()] == [77]
    assert [spark.read.parquet(f"{state}/pending/batch={i}").count() for i in range(3)] == [2, 2, 0]
    st.start_incremental_load(spark, f"{landing}/*", store, state, checkpoint).awaitTermination()
    assert store.read("commits").count() == 2
