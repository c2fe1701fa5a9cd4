"""A landing kept as JSON lines partitioned by resource reads back to the same records as the Parquet landing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from repotide.schemas import RESPONSE_SCHEMA
from repotide.sources.landing import classify, read_responses, scan_records
from tests.compare import assert_same_rows, spark_rows


def test_json_lines_landing_round_trip(spark, data_root):
    source = str(data_root / "sf0.01" / "api_responses.parquet")
    folder = tempfile.mkdtemp(prefix="t-jsonl-", dir="/tmp")
    spark.read.schema(RESPONSE_SCHEMA).parquet(source).write.partitionBy("resource").mode("overwrite").json(folder)

    def records(df):
        ok = classify(df).where(F.col("outcome") == "ok")
        return scan_records(ok).select("run_id", "stage", "resource", "login", "repo_name", "ordinal", "record")

    from_parquet = spark_rows(records(read_responses(spark, source)))
    from_json = spark_rows(records(read_responses(spark, folder, fmt="json")))
    assert len(from_parquet) > 0
    assert_same_rows(from_json, from_parquet, "json lines landing")
    only_commits = read_responses(spark, folder, resources=["commits"], fmt="json")
    plan = only_commits._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(resource" in plan and "commits" in plan
