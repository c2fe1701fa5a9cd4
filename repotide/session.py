"""Session settings and the shared work folder.

Every job pins the session time zone to UTC so that instants and UTC days do not depend on where the driver runs.
Intermediate results that must survive executor loss, and the tables that jobs publish, live under the folder the
cluster names in `spark.checkpoint.dir`. It is read from the session; a private folder is only made for local
sessions that have none (tests and single-machine runs).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC session zone, adaptive execution)."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a fresh private one for local sessions without a setting."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="repotide-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` below the shared checkpoint folder and read it back.

    Later steps restart from these files, and Spark knows their size when it plans a join.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Independent jobs that are submitted side by side.
TOGETHER = 8


def run_together(tasks: list[Callable[[], object]]) -> list[object]:
    """Submit independent Spark actions (writes of unrelated outputs) from threads so they run side by side.

    Spark schedules jobs from several threads of one session; results come back in task order and the first
    failure is raised.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(len(tasks), TOGETHER)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
