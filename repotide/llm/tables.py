"""Reading the corpus tables and keeping intermediate results where every executor finds them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from repotide.session import configure, new_work_dir

ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000


def corpus_session(spark: SparkSession) -> SparkSession:
    """Session settings of the corpus jobs: small Arrow batches, since a text may be many megabytes long."""
    configure(spark)
    spark.conf.set(ARROW_ROWS, BATCH_ROWS)
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables in `data_dir`."""
    return corpus_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def map_batches(df: DataFrame, change: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """`df` with its batches changed by a function that keeps the columns, whatever their names are.

    `mapInArrow` would take a name with a dot for a field within a column, so it gets numbered columns.
    """
    names = df.columns

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return change(pa.RecordBatch.from_arrays(batch.columns, names) for batch in batches)

    return df.toDF(*[f"column{i}" for i in range(len(names))]).mapInArrow(named, df.schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` below the shared checkpoint folder and read it back: later steps restart from these files."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
