"""Clean marts, exports, live marts, and issues named by commits. Rows are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import pytest

import repotide.queries as queries
from repotide.plans import clean, export
from repotide.plans.models import MARTS, STAGING, current_marts
from repotide.schemas import RAW_SCHEMAS, RAW_TABLE_NAMES
from repotide.session import new_work_dir
from repotide.sources.raw import read_raw
from repotide.streaming import marts as live
from tests.compare import spark_rows


def _paths(folder):
    return {e: str(folder / f"{name}.parquet") for e, name in RAW_TABLE_NAMES.items()}


def _marts(spark, paths):
    return {mart: project(STAGING[e](read_raw(spark, paths[e], e))) for mart, (e, project) in MARTS.items()}


def test_clean_marts_pass_every_test_and_lose_no_row(spark, data_root):
    root, paths = new_work_dir(spark, "t-clean"), _paths(data_root / "odd")
    kept = {r["mart_name"]: r["n"] for r in clean.build_clean_marts(spark, paths, root).where("outcome = 'kept'")
            .groupBy("mart_name").agg({"n_rows": "sum"}).toDF("mart_name", "n").collect()}
    results = spark.read.parquet(f"{root}/test_results").collect()
    assert len(results) == 16 and all(r["passed"] for r in results)
    marts = current_marts(spark, f"{root}/marts")
    assert {mart: df.count() for mart, df in marts.items()} == kept
    for mart, (entity, _) in MARTS.items():
        aside = spark.read.parquet(f"{root}/quarantine/{entity}")
        assert aside.columns == [*RAW_SCHEMAS[entity].fieldNames(), "outcome"]
        assert aside.count() + kept[mart] == read_raw(spark, paths[entity], entity).count()


def test_export_holds_every_row_once_however_often_it_runs(spark, data_root):
    marts, root = _marts(spark, _paths(data_root / "odd")), new_work_dir(spark, "t-export")
    for _ in range(2):
        manifest = export.export_marts(spark, marts, root)
    folder = export.current_export(spark, root)
    for mart, df in marts.items():
        written = spark.read.parquet(f"{folder}/{mart}")
        assert set(df.dtypes) <= set(written.dtypes)
        assert Counter(spark_rows(written.select(*df.columns))) == Counter(spark_rows(df))
        assert manifest.where(f"mart_name = '{mart}'").agg({"n_rows": "sum"}).first()[0] == df.count()


def test_live_marts_follow_appends_and_restarts(spark, data_root):
    raw, root = new_work_dir(spark, "t-raw"), new_work_dir(spark, "t-live")
    paths = _paths(data_root / "sf0.001")
    for _ in range(2):
        for entity in paths:
            read_raw(spark, paths[entity], entity).write.mode("append").parquet(f"{raw}/{entity}")
        for _ in range(2):  # the second start finds nothing new
            for query in live.start_marts(spark, {e: (f"{raw}/{e}", None) for e in paths}, root).values():
                query.awaitTermination()
    expected = _marts(spark, paths)
    for mart, df in live.streamed_marts(spark, root).items():
        assert Counter(spark_rows(df)) == Counter(spark_rows(expected[mart].unionAll(expected[mart])))


@pytest.mark.parametrize("query", ["stream_marts", "stream_repo_activity", "stream_api_call_counts", "stream_incremental_load"])
def test_streams_read_tables_that_are_folders(spark, data_root, query):
    source, folder = data_root / "sf0.001", new_work_dir(spark, "t-folders")
    for name in ("api_responses", *RAW_TABLE_NAMES.values()):
        spark.read.parquet(str(source / f"{name}.parquet")).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    expected = Counter(spark_rows(getattr(queries, query)(spark, str(source))))
    assert expected and Counter(spark_rows(getattr(queries, query)(spark, folder))) == expected


def test_live_marts_are_empty_before_the_first_rows(spark, data_root):
    root = new_work_dir(spark, "t-live")
    for query in live.start_marts(spark, {e: (str(data_root / "sf0.001"), "no such table") for e in RAW_SCHEMAS}, root).values():
        query.awaitTermination()
    assert [df.count() for df in live.streamed_marts(spark, root).values()] == [0, 0, 0, 0]


MESSAGES = ["Fix #12", "#7 and #007, (#8)", "name#9 _#9 é#9 ٣#9", "#10th #11_ #12é #13٣", "##14 #15#16", "#0 #2147483647 #2147483648",
            "#99999999999999999999999999999999999999999999999", "a\n#17\r\n#18.", "", None, "#", "# 19"]


def _numbers(message):
    found = (int(n) for n in re.findall(r"(?<!\w)#([0-9]+)(?!\w)", message or ""))
    return {n for n in found if 1 <= n <= 2147483647}
