"""Marts that follow the raw tables: each appended raw row becomes one mart row, and nothing written earlier is touched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from repotide.plans.models import MARTS, STAGING
from repotide.schemas import RAW_SCHEMAS
from repotide.streaming.jobs import file_stream


def start_marts(spark: SparkSession, raw: dict[str, tuple[str, str | None]], root: str,
                available_now: bool = True) -> dict[str, StreamingQuery]:
    """Start a stream for each mart from the files of its raw table into `root`/<mart>.

    `raw` holds, for each entity, a folder and the name of the table in it (or None if the folder is the table). A checkpoint beside the
    mart remembers which files were read, and the mart's own log which files belong to it, so a stop at any time neither loses
    nor repeats rows.
    """
    return {mart: project(STAGING[entity](file_stream(spark, raw[entity][0], RAW_SCHEMAS[entity], raw[entity][1])))
            .writeStream.format("parquet").option("path", f"{root}/{mart}").option("checkpointLocation", f"{root}/_progress/{mart}")
            .trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"})).start()
            for mart, (entity, project) in MARTS.items()}


def streamed_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The marts as far as the streams have written them; empty before the first rows."""
    def schema(mart: str) -> StructType:
        entity, project = MARTS[mart]
        return project(STAGING[entity](spark.createDataFrame([], RAW_SCHEMAS[entity]))).schema

    return {mart: spark.read.schema(schema(mart)).parquet(f"{root}/{mart}") for mart in MARTS}
