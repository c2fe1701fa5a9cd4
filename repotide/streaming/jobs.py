"""Structured Streaming jobs: incremental loading, request counts and live repository activity.

All three read files as they land (`readStream` with an explicit schema):

* Request counts and repo activity are stateful streaming queries: keys are de-duplicated and counts kept in
  Spark's state store (RocksDB unless the session names a non-default provider), restored from the checkpoint
  after a restart. No watermark is used: a request or a commit of any age may still land, so no key may ever be
  dropped from state. Each micro-batch publishes the complete result as a new version and moves a pointer, so
  readers never see a half-written table and a replayed batch rewrites its own version.
* The incremental load uses `foreachBatch` with the raw tables themselves as its state: each batch appends only
  keys not stored yet, as one staged-then-published load named after the batch id, so a replayed batch or a
  redelivered file appends nothing. Children whose repo has not landed yet are handed from batch to batch until it
  has, so a batch reads only those that still wait.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repotide.functions.columns import contributor_key, to_instant, utc_day
from repotide.operators.flatten import flat_columns
from repotide.operators.incremental import first_per_key, landed_repo_ids, new_by_key, repo_lookup, \
    with_parent_repo
from repotide.schemas import RAW_SCHEMAS, REQUEST_COLUMNS, RESPONSE_SCHEMA
from repotide.sources.landing import rejects
from repotide.sources.raw import RawStore, list_folders, marker_exists, read_marker, write_marker

# Order that decides which copy of a key is appended: earliest landed, then fetched, then listing position.
_WINNER_ORDER = ["landed_at", "fetched_at", "ordinal", "repo_id", "run_id", "stage", "login", "repo_name", "page"]


def file_stream(spark: SparkSession, path: str, schema, file_name: str | None = None) -> DataFrame:
    """A file stream over a folder, or over one table in it (`file_name`), with an explicit schema.

    That table is a file or a folder of files. A stream can't start from a single file, so it then reads the folder around it
    and leaves out files of other names.
    """
    reader = spark.readStream.schema(schema)
    if file_name and file_name in list_folders(spark, path):
        path = f"{path}/{file_name}"
    elif file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(path)


class BatchTables:
    """Small state tables of a `foreachBatch` job, one folder per table and batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")

    def read(self, name: str, schema: str, batch_id: int) -> DataFrame:
        """Rows written by one batch; batch -1 is empty."""
        path = f"{self.root}/{name}"
        if not marker_exists(self.spark, f"{path}/batch=-1"):
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/batch=-1")
        return self.spark.read.schema(schema).parquet(f"{path}/batch={batch_id}")


# ---------------------------------------------------------------------------------------------- versioned results

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless the session names a provider other than
    the default HDFS-backed one (which keeps all state on the JVM heap)."""
    if not spark.conf.get(_STATE_PROVIDER, None) or spark.conf.get(_STATE_PROVIDER).endswith(
            "HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)


def publish_version(df: DataFrame, root: str, version: int | str) -> None:
    """Write a full result as `version` (a batch id), then point `<root>/_current` at it.

    A replayed batch rewrites its own version; readers follow the pointer, so they never see a half-written one.
    """
    path = f"{root}/v={version}"
    df.write.mode("overwrite").parquet(path)
    write_marker(df.sparkSession, f"{root}/_current", path)


def read_current(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The current version of a result table, or an empty one before the first batch."""
    if not marker_exists(spark, f"{root}/_current"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(read_marker(spark, f"{root}/_current"))


def _start(stream: DataFrame, mode: str, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ---------------------------------------------------------------------------------------------- request counts

COUNTS_DDL = "run_id string, stage string, n_requests bigint"


def request_counts(requests: DataFrame) -> DataFrame:
    """Distinct requests per run and stage, plus a per-run total row with stage NULL."""
    per_stage = requests.groupBy("run_id", "stage").agg(F.count(F.lit(1)).alias("n_requests"))
    return with_run_totals(per_stage)


def with_run_totals(per_stage: DataFrame) -> DataFrame:
    """Per-stage request counts plus one row per run (stage NULL) with their sum."""
    totals = per_stage.groupBy("run_id").agg(F.sum("n_requests").cast("bigint").alias("n_requests")).select(
        "run_id", F.lit(None).cast("string").alias("stage"), "n_requests")
    return per_stage.select("run_id", "stage", F.col("n_requests").cast("bigint")).unionByName(totals)


def start_request_counts(spark: SparkSession, landing_path: str, state_root: str, checkpoint: str,
                         file_name: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep per-run, per-stage request counts current as responses land; results under `<state_root>/counts`.

    A request is counted once however often it lands (copies, retries, late files): the stream de-duplicates
    request keys in the state store, which the checkpoint restores after a restart, then counts per run and
    stage. The per-run rows are few, so each batch publishes the complete result as a new version.
    """
    use_rocksdb_state(spark)
    requests = file_stream(spark, landing_path, RESPONSE_SCHEMA, file_name).select(*REQUEST_COLUMNS)
    counts = requests.dropDuplicates(REQUEST_COLUMNS).groupBy("run_id", "stage").agg(
        F.count(F.lit(1)).alias("n_requests"))

    def sink(df: DataFrame, batch_id: int) -> None:
        publish_version(with_run_totals(df), f"{state_root}/counts", batch_id)

    return _start(counts, "complete", sink, checkpoint, available_now)


# ---------------------------------------------------------------------------------------------- repo activity

_TOTALS_DDL = "repo_id bigint, total_commits bigint, last_commit_at timestamp"
_DISTINCT_DDL = "repo_id bigint, active_commit_days bigint, unique_contributors bigint"


def start_repo_activity(spark: SparkSession, commits_path: str, state_root: str, checkpoint: str,
                        file_name: str | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Keep per-repo commit activity current while commit rows are appended; `read_activity` gives the result.

    Two stateful queries over the same stream, both restored from their checkpoints after a restart:

    * row counts and the latest author instant per repo (a plain streaming aggregation);
    * distinct UTC days and distinct contributors per repo: each row yields a (repo, day) and a
      (repo, contributor) fact, facts are de-duplicated in the state store and then counted per repo.

    Each query publishes its part as a new version, and the parts are joined when read. So it does not matter which
    query finishes first, and late rows with old dates simply update their repo.
    """
    use_rocksdb_state(spark)
    commits = file_stream(spark, commits_path, RAW_SCHEMAS["commits"], file_name)
    instant = to_instant("git_author_date")
    events = commits.select("repo_id", instant.alias("instant"), utc_day(instant).alias("day"),
                            contributor_key().alias("contributor"))
    totals = events.groupBy("repo_id").agg(F.count(F.lit(1)).alias("total_commits"),
                                           F.max("instant").alias("last_commit_at"))
    facts = events.select("repo_id", F.explode(F.array(
        F.struct(F.lit("day").alias("kind"), F.col("day").cast("string").alias("value")),
        F.struct(F.lit("contributor").alias("kind"), F.col("contributor").alias("value")))).alias("f"))
    facts = facts.select("repo_id", "f.kind", "f.value").where(F.col("value").isNotNull())
    distinct = facts.dropDuplicates(["repo_id", "kind", "value"]).groupBy("repo_id").agg(
        F.count_if(F.col("kind") == "day").alias("active_commit_days"),
        F.count_if(F.col("kind") == "contributor").alias("unique_contributors"))

    def part_sink(name: str):
        def sink(df: DataFrame, batch_id: int) -> None:
            publish_version(df, f"{state_root}/{name}", batch_id)
        return sink

    return [_start(totals, "complete", part_sink("totals"), f"{checkpoint}/totals", available_now),
            _start(distinct, "complete", part_sink("distinct"), f"{checkpoint}/distinct", available_now)]


def read_activity(spark: SparkSession, state_root: str) -> DataFrame:
    """Per-repo activity from the current versions of both parts."""
    totals = read_current(spark, f"{state_root}/totals", _TOTALS_DDL)
    distinct = read_current(spark, f"{state_root}/distinct", _DISTINCT_DDL)
    return totals.join(distinct, "repo_id", "left").select(
        "repo_id", "total_commits",
        F.coalesce("active_commit_days", F.lit(0)).cast("bigint").alias("active_commit_days"),
        F.coalesce("unique_contributors", F.lit(0)).cast("bigint").alias("unique_contributors"),
        "last_commit_at")


# ---------------------------------------------------------------------------------------------- incremental load

PENDING_DDL = ("run_id string, stage string, resource string, login string, repo_name string, page int, "
               "per_page int, fetched_at timestamp, landed_at timestamp, ordinal int, record string")
_PENDING_COLS = [c.split()[0] for c in PENDING_DDL.split(", ")]


def incremental_frames(batch: DataFrame, store: RawStore, pending: DataFrame) -> tuple[dict[str, DataFrame],
                                                                                      DataFrame]:
    """New records of one batch of responses: each key not stored yet, once, in landing order.

    Children (commits, issues) whose repo is unknown (neither stored nor landed in this batch) come back as pending, so do
    those of `pending`, from the batch before, that still have none. They are not parsed before their repo is there.
    Returns (entity -> raw rows, the children that wait now).
    """
    from repotide.plans.loads import PAYLOADS, Landed

    landed = Landed(batch)
    frames = {}
    for entity, resource in (("users", "user"), ("repos", "repos")):
        recs = landed.ok(resource, entity).withColumn("_key", F.col("rec.id")).withColumn(
            "repo_id", F.lit(None).cast("bigint"))
        fresh = new_by_key(recs, "_key", store.read(entity), "user_id" if entity == "users" else "repo_id")
        frames[entity] = first_per_key(fresh, ["_key"], _WINNER_ORDER, ["rec"]).select(
            *flat_columns(entity, "rec"))
    lookup = repo_lookup(store.read("repos"), landed_repo_ids(landed.records))
    waiting = []
    for entity, key, stored_key in (("commits", "rec.sha", "sha"), ("issues", "rec.id", "issue_id")):
        records = landed.ok(entity).select(*_PENDING_COLS).unionByName(pending.where(F.col("resource") == entity))
        stamped = with_parent_repo(records, lookup, "left")
        waiting.append(stamped.where(F.col("repo_id").isNull()).select(*_PENDING_COLS))
        matched = stamped.where(F.col("repo_id").isNotNull()).withColumn("rec", F.from_json("record", PAYLOADS[entity]))
        fresh = new_by_key(matched.drop("record").withColumn("_key", F.col(key)), "_key", store.read(entity), stored_key)
        frames[entity] = first_per_key(fresh, ["_key"], _WINNER_ORDER, ["rec", "repo_id"]).select(
            *flat_columns(entity, "rec", "repo_id"))
    return frames, waiting[0].unionByName(waiting[1])


def start_incremental_load(spark: SparkSession, landing_path: str, store: RawStore, state_root: str,
                           checkpoint: str, file_name: str | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Stream landed responses into the raw tables, appending only records whose key is not stored yet.

    Keys: user_id, repo_id, sha (known under any repo), issue_id. Each micro-batch is one load of the store
    (`stream-<batch id>`), staged and then published children before users; an already published batch is
    skipped, so a replayed batch or a redelivered file appends nothing.
    """
    tables = BatchTables(spark, state_root)

    def batch(df: DataFrame, batch_id: int) -> None:
        load_id = f"stream-{batch_id}"
        if store.is_published(load_id):
            return
        if not store.is_staged(load_id):
            responses = df.dropDuplicates().persist(StorageLevel.MEMORY_AND_DISK)
            store.write_rejects(f"responses/batch={batch_id}", rejects(responses))
            pending = tables.read("pending", PENDING_DDL, batch_id - 1)
            frames, waiting = incremental_frames(responses, store, pending)
            tables.write("pending", waiting, batch_id)
            store.stage(load_id, frames)
            responses.unpersist()
        store.publish(load_id)
        write_marker(spark, f"{state_root}/loads/batch={batch_id}", load_id)

    writer = file_stream(spark, landing_path, RESPONSE_SCHEMA, file_name).writeStream.foreachBatch(batch)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_load_ids(spark: SparkSession, state_root: str) -> list[str]:
    """Load ids the incremental stream has published, in batch order (one small marker per batch)."""
    path = f"{state_root}/loads"
    batches = sorted(int(name.split("=", 1)[1]) for name in list_folders(spark, path) if name.startswith("batch="))
    return [read_marker(spark, f"{path}/batch={b}") for b in batches]
