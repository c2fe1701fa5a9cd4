"""The four raw tables: typed reads, staged loads and idempotent publishing.

Raw tables are append-only Parquet tables with the explicit schemas in `repotide.schemas`. A `RawStore` keeps
them in one folder, one sub-folder per entity, and may be layered over *seed* tables that it reads but never
writes (for example the tables an earlier system landed).

Plain Parquet has no transactions, so loads follow a stage-then-publish protocol:

1. `stage(load_id, frames)` writes everything a load appends to `_staging/<load_id>/` and then a completion
   marker. Nothing is visible to readers yet.
2. `publish(load_id)` moves each staged entity into `<entity>/load=<load_id>/`, children first (commits,
   issues, repos) and users last, then writes a published marker. Users drive the cursor of the next user
   listing, so publishing them last means a stopped load never leaves the cursor past users whose repos,
   commits or issues are missing.

Each load owns its own `load=` partition and a moved partition is never moved again, so publishing a staged load
again after a crash never appends a row twice; `stage_and_publish` runs a load so that a restart finishes it
exactly once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.schemas import RAW_SCHEMAS
from repotide.session import run_together

ENTITIES = ("users", "repos", "commits", "issues")
PUBLISH_ORDER = ("commits", "issues", "repos", "users")


def read_raw(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """A raw table at `path` read with its explicit schema, columns in table order (load partitions dropped)."""
    df = spark.read.schema(RAW_SCHEMAS[entity]).parquet(path)
    return df.drop("load") if "load" in df.columns else df


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def move_folder(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder on its file system (a metadata rename on HDFS and local disks)."""
    p_src, fs = _hadoop_path(spark, src)
    p_dst, _ = _hadoop_path(spark, dst)
    fs.mkdirs(p_dst.getParent())
    if not fs.rename(p_src, p_dst):
        raise OSError(f"could not move {src} to {dst}")


def write_marker(spark: SparkSession, path: str, note: str = "") -> None:
    """A completion marker: `<path>/_SUCCESS` holding `note`, created on the path's (shared) file system."""
    p, fs = _hadoop_path(spark, f"{path}/_SUCCESS")
    out = fs.create(p, True)
    out.write(bytearray(note.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """The note of a completion marker."""
    p, fs = _hadoop_path(spark, f"{path}/_SUCCESS")
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty if it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def marker_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def write_by_run(frames: dict[str, DataFrame], run_ids: list[str], root: str, *parts: str) -> dict[str, dict[str, str]]:
    """Write raw rows with a `run_id` under `root`, a folder for each run and entity, divided further by `parts`.

    Returns run id -> entity -> folder. Folders are numbered, since a run id may hold characters that paths can't. Rows are
    dealt out by folder before they are written, so that files are few; Spark splits the large ones.
    """
    number = F.element_at(F.create_map(*[F.lit(x) for i, run_id in enumerate(run_ids) for x in (run_id, i)]), F.col("run_id"))

    def write(entity: str) -> None:
        rows = frames[entity].select(number.alias("run"), *parts, *[f"`{c}`" for c in RAW_SCHEMAS[entity].fieldNames()])
        rows.hint("rebalance", *[F.col(c) for c in ("run", *parts)]).write.mode("overwrite").partitionBy("run", *parts).parquet(
            f"{root}/{entity}")

    run_together([lambda e=e: write(e) for e in frames])
    return {run_id: {e: f"{root}/{e}/run={i}" for e in ENTITIES} for i, run_id in enumerate(run_ids)}


class RawStore:
    """Four append-only raw tables under `root`, optionally layered over read-only seed tables."""

    def __init__(self, spark: SparkSession, root: str, seed: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = dict(seed or {})
        self.runs: list[str] = []

    def table_path(self, entity: str) -> str:
        return f"{self.root}/{entity}"

    def create(self) -> RawStore:
        """Create the four tables if they do not exist yet (an empty table folder reads as zero rows)."""
        for entity in ENTITIES:
            path = f"{self.table_path(entity)}/load=_created"
            if not marker_exists(self.spark, path):
                write_marker(self.spark, path, entity)
        return self

    def for_runs(self, run_ids: list[str]) -> RawStore:
        """The same store for collection runs that are loaded in one plan, none of which sees what another one appended.

        Its tables have one more column, `seen_by`: the run that appended a row and alone sees it, null if all runs see it.
        """
        view = RawStore(self.spark, self.root, self.seed)
        view.runs = list(run_ids)
        return view

    @property
    def run_key(self) -> list[str]:
        """What tells the rows of `for_each_run` apart by run: `run_id`, or nothing if all runs see the same rows."""
        return ["run_id"] if self.runs else []

    def for_each_run(self, rows: DataFrame) -> DataFrame:
        """Rows with a `seen_by` once for each run that sees them, with its `run_id`; unchanged if all runs see the same."""
        if not self.runs:
            return rows
        everyone = F.array(*[F.lit(r) for r in self.runs])
        seers = F.when(F.col("seen_by").isNull(), everyone).otherwise(F.array("seen_by"))
        return rows.withColumn("run_id", F.explode(seers)).drop("seen_by")

    def read(self, entity: str) -> DataFrame:
        """The whole table: seed rows plus every published load."""
        own = read_raw(self.spark, self.table_path(entity), entity)
        if self.runs:
            loads = self.spark.read.schema(RAW_SCHEMAS[entity]).parquet(self.table_path(entity))
            seen_by = F.lit(None).cast("string")
            if "load" in loads.columns:
                load = F.col("load").cast("string")
                run = F.regexp_replace(load, "-(initial|repos|commits|issues|backfill-[0-9]+)$", "")
                seen_by = F.when((run != load) & run.isin(self.runs), run)
            own = loads.select(*own.columns, seen_by.alias("seen_by"))
        if entity in self.seed:
            return own.unionByName(read_raw(self.spark, self.seed[entity], entity), allowMissingColumns=True)
        return own

    def read_loads(self, entity: str, load_ids: list[str]) -> DataFrame:
        """Rows the given loads appended, with their `load` id; one scan pruned to those partitions."""
        schema = RAW_SCHEMAS[entity]
        df = self.spark.read.schema(schema).parquet(self.table_path(entity))
        if "load" not in df.columns:
            return self.spark.createDataFrame([], schema).withColumn("load", F.lit(None).cast("string"))
        return df.where(F.col("load").cast("string").isin(list(load_ids))).withColumn(
            "load", F.col("load").cast("string"))

    def loads(self) -> list[str]:
        """Ids of all loads that have published rows."""
        folders = {name for entity in ENTITIES for name in list_folders(self.spark, self.table_path(entity))}
        return sorted(name.removeprefix("load=") for name in folders - {"load=_created"} if name.startswith("load="))

    def write_rejects(self, name: str, rejected: DataFrame) -> str:
        """Keep what a load could not use (failed responses, unmatched records) under `_rejects/<name>`."""
        path = f"{self.root}/_rejects/{name}"
        rejected.write.mode("overwrite").parquet(path)
        return path

    def write_rejects_of_runs(self, rejected: DataFrame) -> None:
        """Keep the responses that loads of some runs could not use under `_rejects/responses/run=<run_id>`."""
        (rejected.withColumn("run", F.col("run_id")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run").parquet(f"{self.root}/_rejects/responses"))

    def _staging(self, load_id: str) -> str:
        return f"{self.root}/_staging/{load_id}"

    def _published_marker(self, load_id: str) -> str:
        return f"{self.root}/_published/{load_id}"

    def is_staged(self, load_id: str) -> bool:
        return marker_exists(self.spark, f"{self._staging(load_id)}/_complete")

    def is_published(self, load_id: str) -> bool:
        return marker_exists(self.spark, self._published_marker(load_id))

    def stage(self, load_id: str, frames: dict[str, DataFrame]) -> None:
        """Write a load's output per entity it produces, then mark the stage complete.

        The entity writes are independent Spark jobs, so they are submitted together and share the cluster.
        """
        def write(entity: str) -> None:
            frames[entity].selectExpr(*[f"`{c}`" for c in RAW_SCHEMAS[entity].fieldNames()]).write.mode(
                "overwrite").parquet(f"{self._staging(load_id)}/{entity}")

        run_together([lambda e=e: write(e) for e in ENTITIES if frames.get(e) is not None])
        self._mark_staged(load_id, {e: f"{self._staging(load_id)}/{e}" for e in ENTITIES})

    def stage_runs(self, load_ids: dict[str, str], frames: dict[str, DataFrame]) -> None:
        """Stage one load for each of several runs at once; `load_ids` maps run ids to load ids, `frames` have a `run_id`.

        Each entity is written by one Spark job, however many runs there are, with a folder for each run.
        """
        root = self._staging(f"runs-{uuid.uuid4().hex[:12]}")
        written = write_by_run(frames, list(load_ids), root)
        for run_id, load_id in load_ids.items():
            self._mark_staged(load_id, written[run_id])

    def _mark_staged(self, load_id: str, folders: dict[str, str]) -> None:
        write_marker(self.spark, f"{self._staging(load_id)}/_complete", json.dumps(folders))

    def publish(self, load_id: str, on_publish: Callable[[str, str], None] | None = None) -> None:
        """Publish a staged load, children before users; safe to repeat after a crash.

        Publishing moves each staged entity folder into its table as partition `load=<load_id>` (a rename, so
        files are not rewritten). An entity already moved is skipped, so a restart finishes the remainder.
        """
        if not self.is_staged(load_id):
            raise RuntimeError(f"load {load_id} is not fully staged")
        self.publish_folders(load_id, json.loads(read_marker(self.spark, f"{self._staging(load_id)}/_complete")), on_publish)

    def publish_folders(self, load_id: str, folders: dict[str, str], on_publish: Callable[[str, str], None] | None = None) -> None:
        """Publish complete folders of raw rows, one for each entity that a load has rows of, as `publish` does."""
        for entity in PUBLISH_ORDER:
            dst = f"{self.table_path(entity)}/load={load_id}"
            if not path_exists(self.spark, dst) and path_exists(self.spark, folders[entity]):
                move_folder(self.spark, folders[entity], dst)
            if on_publish is not None:
                on_publish(load_id, entity)
        write_marker(self.spark, self._published_marker(load_id), load_id)

    def stage_and_publish(self, load_id: str, build: Callable[[], dict[str, DataFrame]],
                          on_publish: Callable[[str, str], None] | None = None) -> None:
        """Run one load so that a restart finishes it exactly once.

        Already published: nothing to do. Staged but not (fully) published: publish again. Otherwise build the
        load's frames from the current tables, stage them and publish.
        """
        if self.is_published(load_id):
            return
        if not self.is_staged(load_id):
            self.stage(load_id, build())
        self.publish(load_id, on_publish)
