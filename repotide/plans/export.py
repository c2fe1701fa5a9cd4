"""Marts as files by month with a manifest, to load them into another warehouse and check the load there."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.columns import utc_day
from repotide.session import run_together
from repotide.sources.raw import read_marker, write_marker

#: Mart -> its key, the instant that tells how recent a row is, and the instant whose month divides it.
EXPORTS = {"dim_users": (["user_id"], "updated_at", None), "dim_repos": (["repo_id"], "updated_at", None),
           "fact_commits": (["repo_id", "sha"], "git_author_date", "git_author_date"),
           "fact_issues": (["issue_id"], "updated_at", "created_at")}


def export_marts(spark: SparkSession, marts: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the marts below `root`, facts in a folder for each month, and return the manifest that lies beside them.

    An export is complete in a folder of its own before `current_export` names it, so nothing of an earlier one is left among
    its parts. The manifest, made from the files as written, has a row for each part: mart_name, month (its first day; null for
    dimensions and rows without a date), n_rows, n_keys (distinct keys) and last_at.
    """
    folder = f"{root}/export={uuid.uuid4().hex[:12]}"

    def write(mart: str) -> None:
        dated = EXPORTS[mart][2]
        if dated is None:
            marts[mart].write.parquet(f"{folder}/{mart}")
        else:  # rebalancing brings a month together but splits a large one over several files
            (marts[mart].withColumn("month", F.trunc(utc_day(dated), "month")).hint("rebalance", "month")
             .write.partitionBy("month").parquet(f"{folder}/{mart}"))

    run_together([lambda m=m: write(m) for m in EXPORTS])
    parts = []
    for mart, (key, last, dated) in EXPORTS.items():
        rows = spark.read.parquet(f"{folder}/{mart}")
        month = F.col("month").cast("date") if dated and "month" in rows.columns else F.lit(None).cast("date")
        parts.append(rows.groupBy(F.lit(mart).alias("mart_name"), month.alias("month")).agg(
            F.count("*").alias("n_rows"), F.count_distinct(*key).alias("n_keys"), F.max(last).alias("last_at")))
    reduce(DataFrame.unionAll, parts).coalesce(1).write.parquet(f"{folder}/manifest")  # one row for each part
    write_marker(spark, f"{root}/_current", folder)
    return spark.read.parquet(f"{folder}/manifest")


def current_export(spark: SparkSession, root: str) -> str:
    """The folder of the latest complete export."""
    return read_marker(spark, f"{root}/_current")
