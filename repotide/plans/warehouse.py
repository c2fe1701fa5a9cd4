"""The daily refresh of the warehouse: load what landed, bring the marts up to date and test them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.operators.quality import quality_report
from repotide.plans.loads import load_cycle
from repotide.plans.models import MARTS, build_marts, current_marts, extend_marts
from repotide.sources.raw import RawStore, marker_exists


def refresh_warehouse(spark: SparkSession, responses: DataFrame, store: RawStore, mart_root: str, rebuild: bool = False) -> DataFrame:
    """Load every collection run of `responses` into `store`, then update the marts under `mart_root` and run the data tests.

    Marts grow by the new loads only; they are built in full where there are none yet, or with `rebuild`. A refresh that was
    stopped can be repeated: neither loads nor marts take a row twice. Test results are kept in `test_results`; failing tests
    undo nothing. Returns for each mart: mart_name, stored_rows (raw rows before the load), appended_rows, n_rows (rows of the
    mart) and failed_tests.
    """
    loaded = list(load_cycle(spark, responses, store, separate_runs=True))
    if rebuild or not marker_exists(spark, f"{mart_root}/_current"):
        build_marts(spark, {e: store.read(e) for e, _ in MARTS.values()}, mart_root, loads=tuple(store.loads()))
    else:
        extend_marts(spark, store, store.loads(), mart_root)
    marts = current_marts(spark, mart_root)
    quality_report(marts).write.mode("overwrite").parquet(f"{mart_root}/test_results")
    failed = (spark.read.parquet(f"{mart_root}/test_results").groupBy(F.col("model").alias("mart_name"))
              .agg(F.count_if(~F.col("passed")).alias("failed_tests")))
    rows = [df.select(F.lit(mart).alias("mart_name"), F.lit(what).alias("what")) for mart, (entity, _) in MARTS.items()
            for what, df in (("raw", store.read(entity)), ("appended", store.read_loads(entity, loaded)), ("mart", marts[mart]))]
    counts = reduce(DataFrame.unionAll, rows).groupBy("mart_name").pivot("what", ["raw", "appended", "mart"]).count().fillna(0)
    return counts.join(failed, "mart_name", "left").select(
        "mart_name", (F.col("raw") - F.col("appended")).alias("stored_rows"), F.col("appended").alias("appended_rows"),
        F.col("mart").alias("n_rows"), F.coalesce("failed_tests", F.lit(0)).alias("failed_tests"))
