"""Marts that pass their data tests: faulty raw rows are set aside with the reason, not lost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.operators.quality import DECLARED_TESTS, quality_report
from repotide.plans.models import MARTS, build_marts, current_marts
from repotide.session import run_together, written
from repotide.sources.landing import PLACE, located
from repotide.sources.raw import read_raw

_KEYS = {"users": ["user_id"], "repos": ["repo_id"], "commits": ["repo_id", "sha"], "issues": ["issue_id"]}
#: The column that must name a kept row of another table, where it isn't null.
_PARENTS = {"repos": ("owner_id", "users"), "commits": ("repo_id", "repos"), "issues": ("repo_id", "repos")}


def _outcomes(raw: DataFrame, mart: str, entity: str, outcomes: dict[str, DataFrame]) -> DataFrame:
    """What becomes of each raw row, by its place: record_key, repo_id (of commits) and outcome."""
    required = [column for model, column, check, _, _ in DECLARED_TESTS if (model, check) == (mart, "not_null")]
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in required])
    updated = F.lit(None).cast("timestamp") if entity == "commits" else F.col("updated_at").try_cast("timestamp")
    parent, table = _PARENTS.get(entity, (None, None))
    rows = located(raw).select(*PLACE, *dict.fromkeys([*_KEYS[entity], *([parent] if parent else [])]), updated.alias("_updated"),
                               F.when(missing, "null").alias("_fault"))
    if parent:
        kept = outcomes[table].where("outcome = 'kept'").select(F.col("record_key").cast("bigint").alias("_parent"))
        rows = rows.join(kept, F.col(parent) == F.col("_parent"), "left").withColumn("_fault", F.coalesce(
            "_fault", F.when(F.col(parent).isNotNull() & F.col("_parent").isNull(), "orphan")))
    copies = Window.partitionBy(*_KEYS[entity]).orderBy(F.desc_nulls_last("_updated"), *PLACE)
    sound = rows.where("_fault IS NULL").withColumn("_fault", F.when(F.row_number().over(copies) > 1, "surplus").otherwise("kept"))
    repo = F.col("repo_id") if entity == "commits" else F.lit(None).cast("bigint")
    return rows.where("_fault IS NOT NULL").unionByName(sound).select(
        *PLACE, F.col(_KEYS[entity][-1]).cast("string").alias("record_key"), repo.alias("repo_id"), F.col("_fault").alias("outcome"))


def build_clean_marts(spark: SparkSession, raw: dict[str, str], root: str) -> DataFrame:
    """Build marts below `root` from the raw rows that pass all data tests together, and keep the others in `root`/quarantine.

    A row is left out if a column is null that may not be (`null`), if its owner or repo isn't kept (`orphan`), or if a row with
    its key stays that was updated later or as late (`surplus`). What becomes of a row is decided on its keys; whole rows are
    only read to be written. `raw` holds the paths of the raw tables. Returns mart_name, record_key, repo_id, outcome and n_rows.
    """
    tables, outcomes = {e: read_raw(spark, path, e) for e, path in raw.items()}, {}
    for mart, (entity, _) in MARTS.items():  # parents first
        outcomes[entity] = written(_outcomes(tables[entity], mart, entity, outcomes), f"outcomes-{entity}")
    faulty = {e: df.where("outcome != 'kept'").select(*PLACE, "outcome") for e, df in outcomes.items()}
    build_marts(spark, {e: located(df).join(faulty[e], PLACE, "left_anti").drop(*PLACE) for e, df in tables.items()}, f"{root}/marts")
    run_together([lambda e=e: located(tables[e]).join(faulty[e], PLACE).drop(*PLACE).write.parquet(f"{root}/quarantine/{e}")
                  for e in tables])
    quality_report(current_marts(spark, f"{root}/marts")).write.parquet(f"{root}/test_results")
    reports = [outcomes[entity].groupBy(F.lit(mart).alias("mart_name"), "record_key", "repo_id", "outcome")
               .agg(F.count("*").alias("n_rows")) for mart, (entity, _) in MARTS.items()]
    return reduce(DataFrame.unionAll, reports)
