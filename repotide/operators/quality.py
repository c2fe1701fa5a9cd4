"""Declared data tests on the marts: uniqueness, not-null and relationships.

The sixteen tests below are data, and each kind of check is one aggregation:

* `unique`: non-NULL values occurring in two or more rows (group by the column, keep counts above one);
* `not_null`: NULL rows, all not-null checks of one mart in a single pass (`count_if` per column);
* `relationships`: child rows whose non-NULL key has no parent. The child is reduced to (key, rows) before a
  left anti-join against the parent's distinct keys, so a hot key costs one row, not millions.

NULLs are never duplicates and NULL child keys never fail, as in the usual warehouse test definitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (model, column, check, parent model, parent column): the tests declared on the four marts.
DECLARED_TESTS = [
    ("dim_users", "user_id", "unique", None, None),
    ("dim_users", "user_id", "not_null", None, None),
    ("dim_users", "login", "not_null", None, None),
    ("dim_users", "user_type", "not_null", None, None),
    ("dim_users", "site_admin", "not_null", None, None),
    ("dim_repos", "repo_id", "unique", None, None),
    ("dim_repos", "repo_id", "not_null", None, None),
    ("dim_repos", "repo_name", "not_null", None, None),
    ("dim_repos", "owner_id", "relationships", "dim_users", "user_id"),
    ("fact_commits", "sha", "not_null", None, None),
    ("fact_commits", "repo_id", "not_null", None, None),
    ("fact_commits", "repo_id", "relationships", "dim_repos", "repo_id"),
    ("fact_issues", "issue_id", "unique", None, None),
    ("fact_issues", "issue_id", "not_null", None, None),
    ("fact_issues", "repo_id", "not_null", None, None),
    ("fact_issues", "repo_id", "relationships", "dim_repos", "repo_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_unique(marts: dict[str, DataFrame]) -> DataFrame:
    """model, column_name, value (decimal text), n_rows for every duplicated non-NULL key value."""
    frames = []
    for model, column, check, _, _ in DECLARED_TESTS:
        if check != "unique":
            continue
        c = F.col(column)
        frames.append(marts[model].where(c.isNotNull()).groupBy(c.alias("k")).agg(F.count(F.lit(1)).alias("n_rows"))
                      .where(F.col("n_rows") > 1)
                      .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                              F.col("k").cast("string").alias("value"), "n_rows"))
    return _union(frames)


def check_not_null(marts: dict[str, DataFrame]) -> DataFrame:
    """model, column_name, failures (NULL rows) for each declared not-null check, zeros included."""
    frames = []
    by_model: dict[str, list[str]] = {}
    for model, column, check, _, _ in DECLARED_TESTS:
        if check == "not_null":
            by_model.setdefault(model, []).append(column)
    for model, columns in by_model.items():
        counts = marts[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        frames.append(counts.unpivot([], columns, "column_name", "failures")
                      .select(F.lit(model).alias("model"), "column_name", F.col("failures").cast("bigint")))
    return _union(frames)


def check_relationships(marts: dict[str, DataFrame]) -> DataFrame:
    """model, column_name, value, n_rows for every non-NULL child key with no parent row."""
    frames = []
    for model, column, check, parent, parent_column in DECLARED_TESTS:
        if check != "relationships":
            continue
        child = (marts[model].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
                 .agg(F.count(F.lit(1)).alias("n_rows")))
        parents = marts[parent].select(F.col(parent_column).alias("value")).where(
            F.col("value").isNotNull()).distinct()
        frames.append(child.join(parents, "value", "left_anti")
                      .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                              F.col("value").cast("bigint"), "n_rows"))
    return _union(frames)


def quality_report(marts: dict[str, DataFrame]) -> DataFrame:
    """All sixteen declared tests: model, column_name, check_name, failures, passed."""
    unique = (check_unique(marts).groupBy("model", "column_name").agg(F.count(F.lit(1)).alias("failures")))
    rel = check_relationships(marts).groupBy("model", "column_name").agg(F.sum("n_rows").alias("failures"))
    not_null = check_not_null(marts)
    found = _union([
        unique.withColumn("check_name", F.lit("unique")),
        not_null.withColumn("check_name", F.lit("not_null")),
        rel.withColumn("check_name", F.lit("relationships")),
    ]).select("model", "column_name", "check_name", F.col("failures").cast("bigint"))
    declared = marts[DECLARED_TESTS[0][0]].sparkSession.createDataFrame(
        [(m, c, k) for m, c, k, _, _ in DECLARED_TESTS], "model string, column_name string, check_name string")
    return (declared.join(found, ["model", "column_name", "check_name"], "left")
            .select("model", "column_name", "check_name",
                    F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"))
            .withColumn("passed", F.col("failures") == 0))
