"""Ready-made queries over a data folder, one function per report or job, each `(spark, data_dir) -> DataFrame`.

`data_dir` holds the landed tables as Parquet: `api_responses.parquet` (one row per REST request) and the four
raw tables `raw_users`, `raw_repos`, `raw_commits`, `raw_issues`. Queries that load or publish data never write
into `data_dir`: they layer a fresh store over the given raw tables in the session's shared checkpoint folder,
write there, and return what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.operators import cube, families
from repotide.operators import incremental as inc
from repotide.operators import metrics as mt
from repotide.operators import quality as qa
from repotide.operators.flatten import flat_columns, unknown_keys
from repotide.plans import clean, collection, export, loads, versions, warehouse
from repotide.plans import models as md
from repotide.schemas import ENTITY_KEYS, RAW_TABLE_NAMES, RESOURCE_ENTITY, RESPONSE_SCHEMA
from repotide.session import configure, new_work_dir, written
from repotide.sources.landing import (classify, field_pages, landed_copies, ok_pages, page_fields, read_page_outcomes,
                                      read_record_fields, read_responses, rejects, scan_records)
from repotide.sources.raw import RawStore, read_raw
from repotide.streaming import jobs as st
from repotide.streaming import marts as live

LANDING = "api_responses"


def _landing_path(data_dir: str) -> str:
    return f"{data_dir}/{LANDING}.parquet"


def _responses(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    configure(spark)
    return read_responses(spark, _landing_path(data_dir), **kw)


def _raw(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    configure(spark)
    return read_raw(spark, f"{data_dir}/{RAW_TABLE_NAMES[entity]}.parquet", entity)


def _raw_all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {e: _raw(spark, data_dir, e) for e in RAW_TABLE_NAMES}


def _seeded_store(spark: SparkSession, data_dir: str, purpose: str) -> RawStore:
    seed = {e: f"{data_dir}/{name}.parquet" for e, name in RAW_TABLE_NAMES.items()}
    return RawStore(spark, new_work_dir(spark, purpose), seed).create()


def _ok_records(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return scan_records(ok_pages(_responses(spark, data_dir, **kw)))


def _record_fields(spark: SparkSession, data_dir: str, fields: dict[str, str], **kw) -> DataFrame:
    configure(spark)
    return read_record_fields(spark, _landing_path(data_dir), fields, **kw)


def _record_key() -> Column:
    """The sha of a commit record, or else the id, as text."""
    return F.when(F.col("resource") == "commits", F.col("sha")).otherwise(F.col("id").cast("bigint").cast("string"))


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = _record_fields(spark, data_dir, {"full_name": "$.full_name", "id": "$.id"}, resources=["repos"])
    return inc.repo_lookup(_raw(spark, data_dir, "repos"),
                           landed.select("full_name", F.col("id").cast("bigint").alias("repo_id")))


# ---------------------------------------------------------------------------------------------- landing

def scan_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every ok page, with its request context, listing ordinal and JSON text."""
    return _ok_records(spark, data_dir).select("run_id", "stage", "resource", "login", "repo_name", "page",
                                               "ordinal", "record")


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row (copies included) classed ok / empty / error; errors are written to a rejects output."""
    configure(spark)
    landed = spark.read.schema(RESPONSE_SCHEMA).parquet(_landing_path(data_dir))
    rejects(landed).write.mode("overwrite").parquet(new_work_dir(spark, "response-rejects"))
    return classify(landed).select("run_id", "stage", "resource", "login", "repo_name", "page", "status", "outcome",
                       "n_records")


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload keys no raw column comes from, per resource, with the number of records holding each."""
    return unknown_keys(_ok_records(spark, data_dir), RESOURCE_ENTITY)


def _flattened(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    recs = _ok_records(spark, data_dir, resources=[entity]).withColumn(
        "rec", F.from_json("record", loads.PAYLOADS[entity]))
    # Written first, so that Spark knows its size and need not shuffle whole records to join a small table.
    stamped = inc.with_parent_repo(recs, written(_lookup(spark, data_dir), "repo-names"), "left")
    return stamped.select("run_id", "stage", "login", "repo_name", "ordinal",
                          *flat_columns(entity, "rec", "repo_id"))


def flatten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ok user detail as the 33 raw user columns (payload names renamed), with its request context."""
    recs = _ok_records(spark, data_dir, resources=["user"]).withColumn(
        "rec", F.from_json("record", loads.PAYLOADS["users"]))
    return recs.select("run_id", "stage", F.col("login").alias("requested_login"), "ordinal",
                       *flat_columns("users", "rec"))


def flatten_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed repo record as the 90 raw repo columns: owner id, permissions and license lifted out."""
    recs = _ok_records(spark, data_dir, resources=["repos"]).withColumn(
        "rec", F.from_json("record", loads.PAYLOADS["repos"]))
    return recs.select("run_id", "stage", F.col("login").alias("requested_login"), "ordinal",
                       *flat_columns("repos", "rec"))


def flatten_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed commit record as the 32 raw commit columns, stamped with the requested repo."""
    return _flattened(spark, data_dir, "commits")


def flatten_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed issue record as the 51 raw issue columns; labels, assignees, milestone as JSON text."""
    return _flattened(spark, data_dir, "issues")


def dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, stage and issue id, the occurrence with the smallest parent repo, then listing position."""
    recs = _record_fields(spark, data_dir, {"id": "$.id"}, resources=["issues"])
    stamped = inc.with_parent_repo(recs, _lookup(spark, data_dir), "left").withColumn("issue_id", F.col("id").cast("bigint"))
    firsts = inc.first_per_key(stamped, ["run_id", "stage", "issue_id"],
                               [F.col("repo_id").isNull(), "repo_id", "ordinal"], ["repo_id", "ordinal"])
    return firsts.select("run_id", "stage", "issue_id", "repo_id", "ordinal", "n_seen")


def rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, stage and resource: responses that failed or did not parse, and child records of ok commit and
    issue pages whose login/repo_name names no known repo (copies of a response count once)."""
    configure(spark)
    failed = (read_page_outcomes(spark, _landing_path(data_dir)).groupBy("run_id", "stage", "resource")
              .agg(F.count_if(F.col("outcome") == "error").alias("failed_responses")))
    children = _record_fields(spark, data_dir, {"id": "$.id"}, resources=["commits", "issues"])
    unmatched = (inc.with_parent_repo(children, _lookup(spark, data_dir), "left").where(F.col("repo_id").isNull())
                 .groupBy("run_id", "stage", "resource").agg(F.count(F.lit(1)).alias("unmatched_records")))
    return (failed.join(unmatched, ["run_id", "stage", "resource"], "left")
            .select("run_id", "stage", "resource", "failed_responses",
                    F.coalesce(F.col("unmatched_records"), F.lit(0)).alias("unmatched_records")))


def api_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per run and stage (failed ones included), plus a per-run total with stage NULL."""
    configure(spark)
    requests = spark.read.schema(RESPONSE_SCHEMA).parquet(_landing_path(data_dir)).select(
        "run_id", "stage", "resource", "login", "repo_name", "page", "per_page").distinct()
    return st.request_counts(requests)


def stream_api_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request counts maintained by a stream over the landing, read from the table the stream keeps."""
    configure(spark)
    root = new_work_dir(spark, "request-counts")
    q = st.start_request_counts(spark, data_dir, f"{root}/state", f"{root}/checkpoint",
                                file_name=f"{LANDING}.parquet")
    q.awaitTermination()
    return st.read_current(spark, f"{root}/state/counts", st.COUNTS_DDL)


# ---------------------------------------------------------------------------------------------- models

def _view(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    configure(spark)
    views = md.register_staging_views(spark, {entity: [f"{data_dir}/{RAW_TABLE_NAMES[entity]}.parquet"]})
    return spark.table(views[entity])


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view of users (reads the raw files at query time)."""
    return _view(spark, data_dir, "users")


def stg_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view of commits."""
    return _view(spark, data_dir, "commits")


def stg_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view of issues."""
    return _view(spark, data_dir, "issues")


def stg_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view of repos."""
    return _view(spark, data_dir, "repos")


def build_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four staging views and report their row counts."""
    configure(spark)
    views = md.register_staging_views(
        spark, {e: [f"{data_dir}/{name}.parquet"] for e, name in RAW_TABLE_NAMES.items()})
    counts = [spark.table(v).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(v).alias("view_name"), "n_rows")
              for v in views.values()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _marts(spark: SparkSession, data_dir: str, names: tuple[str, ...] = tuple(md.MARTS)) -> dict[str, DataFrame]:
    root = new_work_dir(spark, "marts")
    md.build_marts(spark, _raw_all(spark, data_dir), root, names)
    return md.current_marts(spark, root)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension, built as a table and read back."""
    return _marts(spark, data_dir, ("dim_users",))["dim_users"]


def dim_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repo dimension, built as a table and read back."""
    return _marts(spark, data_dir, ("dim_repos",))["dim_repos"]


def fact_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commit fact, built as a table and read back."""
    return _marts(spark, data_dir, ("fact_commits",))["fact_commits"]


def fact_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The issue fact, built as a table and read back."""
    return _marts(spark, data_dir, ("fact_issues",))["fact_issues"]


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four marts and report their row counts."""
    marts = _marts(spark, data_dir)
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(m).alias("mart_name"), "n_rows")
              for m, df in sorted(marts.items())]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def build_and_test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging views, then the marts, then the sixteen data tests; results stored and returned."""
    configure(spark)
    build_staging_views(spark, data_dir)
    root = new_work_dir(spark, "models")
    md.build_marts(spark, _raw_all(spark, data_dir), root)
    qa.quality_report(md.current_marts(spark, root)).write.mode("overwrite").parquet(f"{root}/test_results")
    return spark.read.parquet(f"{root}/test_results")


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marts of the stored tables, then a daily refresh: load what landed, add it to the marts, test them."""
    store, root = _seeded_store(spark, data_dir, "refresh"), new_work_dir(spark, "warehouse")
    md.build_marts(spark, _raw_all(spark, data_dir), root)
    return warehouse.refresh_warehouse(spark, _responses(spark, data_dir), store, root)


def build_clean_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build marts that pass every data test; returns what became of the raw rows."""
    configure(spark)
    return clean.build_clean_marts(spark, {e: f"{data_dir}/{name}.parquet" for e, name in RAW_TABLE_NAMES.items()},
                                   new_work_dir(spark, "clean-marts"))


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts as files by month; returns their manifest."""
    return export.export_marts(spark, _projected_marts(spark, data_dir), new_work_dir(spark, "export"))


def stream_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw tables into the marts; returns how many mart rows each record has."""
    configure(spark)
    root = new_work_dir(spark, "live-marts")
    for query in live.start_marts(spark, {e: (data_dir, f"{name}.parquet") for e, name in RAW_TABLE_NAMES.items()}, root).values():
        query.awaitTermination()
    marts, none = live.streamed_marts(spark, root), F.lit(None).cast("bigint")
    rows = [marts[mart].select(F.lit(mart).alias("mart_name"), F.col(ENTITY_KEYS[entity]).cast("string").alias("record_key"),
                               (none if entity == "users" else F.col("repo_id")).alias("repo_id"))
            for mart, (entity, _) in md.MARTS.items()]
    return reduce(DataFrame.unionAll, rows).groupBy("mart_name", "record_key", "repo_id").agg(F.count("*").alias("n_rows"))


# ---------------------------------------------------------------------------------------------- quality

def _projected_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw = _raw_all(spark, data_dir)
    return {m: project(md.STAGING[e](raw[e])) for m, (e, project) in md.MARTS.items()}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_unique(_projected_marts(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_not_null(_projected_marts(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_relationships(_projected_marts(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.quality_report(_projected_marts(spark, data_dir))


# ---------------------------------------------------------------------------------------------- incremental

def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user cursor: largest stored user id, 0 when none."""
    users = _raw(spark, data_dir, "users")
    return users.agg(F.coalesce(F.max("user_id"), F.lit(0)).cast("bigint").alias("last_user_id"))


def max_commits_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.max_children_per_repo(_raw(spark, data_dir, "commits")).withColumnRenamed("max_rows", "max_commits")


def max_issues_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.max_children_per_repo(_raw(spark, data_dir, "issues")).withColumnRenamed("max_rows", "max_issues")


def _listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    listed = _record_fields(spark, data_dir, {"user_id": "$.id", "user_login": "$.login"}, resources=["user_list"])
    return listed.select("run_id", F.col("user_id").cast("bigint").alias("user_id"), F.col("user_login").alias("login"), "ordinal")


def users_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed users above the cursor, per run, at their first listing position."""
    return loads.users_above_cursor(_listed_users(spark, data_dir), _raw(spark, data_dir, "users")).select(
        "run_id", "user_id", "login", "ordinal")


def next_user_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the next 60 listed users above the cursor, ranked by id."""
    return loads.next_user_batch(_listed_users(spark, data_dir), _raw(spark, data_dir, "users"))


def user_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next batch's users replaced by their detail records (users without one dropped)."""
    landed = loads.Landed(_responses(spark, data_dir, resources=["user"]))
    return loads.user_details(landed, next_user_batch(spark, data_dir))


def attach_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit and issue records stamped with their parent repo; records without a known repo dropped."""
    recs = _record_fields(spark, data_dir, {"sha": "$.sha", "id": "$.id"}, resources=["commits", "issues"])
    return inc.with_parent_repo(recs, _lookup(spark, data_dir)).select(
        "run_id", "stage", "resource", "login", "repo_name", "ordinal", "repo_id", _record_key().alias("record_key"))


def owner_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.owner_repos(_raw(spark, data_dir, "users"), _raw(spark, data_dir, "repos"))


def issue_enabled_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.issue_enabled_repos(_raw(spark, data_dir, "repos"))


def _candidates(spark: SparkSession, data_dir: str, resource: str, path: str, key_type: str) -> DataFrame:
    recs = _record_fields(spark, data_dir, {"_key": path}, resources=[resource], stages=[resource])
    return recs.withColumn("_key", F.col("_key").cast(key_type))


def new_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed repo candidates (stage repos) whose id is not stored."""
    c = _candidates(spark, data_dir, "repos", "$.id", "bigint").withColumnRenamed("_key", "repo_id")
    return inc.new_by_key(c, "repo_id", _raw(spark, data_dir, "repos")).select(
        "run_id", "login", "ordinal", "repo_id")


def new_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed commit candidates (stage commits) whose sha is stored under no repo."""
    c = _candidates(spark, data_dir, "commits", "$.sha", "string").withColumnRenamed("_key", "sha")
    return inc.new_by_key(c, "sha", _raw(spark, data_dir, "commits")).select(
        "run_id", "login", "repo_name", "ordinal", "sha")


def new_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed issue candidates (stage issues) whose id is not stored."""
    c = _candidates(spark, data_dir, "issues", "$.id", "bigint").withColumnRenamed("_key", "issue_id")
    return inc.new_by_key(c, "issue_id", _raw(spark, data_dir, "issues")).select(
        "run_id", "login", "repo_name", "ordinal", "issue_id")


def bounded_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-up listing, the pages read: ok pages up to the first bad one, within the page cap."""
    configure(spark)
    listings = ["repos", "commits", "issues"]
    pages = read_page_outcomes(spark, _landing_path(data_dir), resources=listings, stages=listings)
    return inc.bounded_pages(pages).select("run_id", "stage", "resource", "login", "repo_name", "page",
                                               "n_records")


def head_per_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 10 repos per user and 20 commits and issues per repo of the initial load's first pages."""
    recs = _record_fields(spark, data_dir, {"sha": "$.sha", "id": "$.id"}, resources=["repos", "commits", "issues"],
                          stages=["initial"])
    k = F.element_at(F.create_map(*[x for r, n in inc.INITIAL_HEADS.items() for x in (F.lit(r), F.lit(n))]),
                     F.col("resource"))
    return recs.where((F.col("page") == 1) & (F.col("ordinal") <= k)).select(
        "run_id", "resource", "login",
        F.when(F.col("resource") != "repos", F.col("repo_name")).alias("repo_name"), "ordinal",
        _record_key().alias("record_key"))


def _new_repo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    listings = landed_copies(spark, _landing_path(data_dir), resources=["repos"], stages=["repos"])
    recs = page_fields(inc.bounded_pages(field_pages(listings, {"repo_id": "$.id"}))).withColumn(
        "repo_id", F.col("repo_id").cast("bigint"))
    new = inc.new_by_key(recs, "repo_id", _raw(spark, data_dir, "repos"))
    return inc.first_per_key(new, ["run_id", "login", "repo_id"], ["ordinal"], ["ordinal", "page"]).drop("n_seen")


def quota_per_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user listing of the repo top-up, the first 5 repos not stored yet, by listing position."""
    ranked = inc.quota_rank(_new_repo_candidates(spark, data_dir), ["run_id", "login"], 5)
    return ranked.select("run_id", "login", "repo_id", "ordinal", "rank")


def page_cap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parents whose top-up read its last allowed page with fewer new records than the quota before it:
    users of the repo top-up (5 pages, 5 new repos) and repos of the issue top-up (3 pages, 10 new issues)."""
    configure(spark)
    reports = []
    specs = (("repos", "$.id", "repos", "repo_id", 5, ["run_id", "login"]),
             ("issues", "$.id", "issues", "issue_id", 10, ["run_id", "login", "repo_name"]))
    for resource, path, entity, key, num, parent in specs:
        responses = landed_copies(spark, _landing_path(data_dir), resources=[resource], stages=[resource])
        found = inc.page_cap_parents(responses, _raw(spark, data_dir, entity), key, path, num, parent)
        reports.append(found.select("run_id", F.lit(resource).alias("resource"), "login",
                                    (F.col("repo_name") if "repo_name" in parent
                                     else F.lit(None).cast("string")).alias("repo_name")))
    return reports[0].unionByName(reports[1])


def page_cap_report_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repos whose commit top-up read its last allowed page with fewer than 3 commits taken from the pages before it."""
    pages = read_page_outcomes(spark, _landing_path(data_dir), resources=["commits"], stages=["commits"])
    work = inc.work_list(_raw(spark, data_dir, "users"), _raw(spark, data_dir, "repos"))
    limit = loads.LoadLimits().new_commits_per_repo
    return inc.commit_listings_beyond_cap(pages, work, _taken(spark, data_dir, "commits"), limit)


# ---------------------------------------------------------------------------------------------- loading jobs

def _entity_rows(rows: DataFrame) -> DataFrame:
    return rows.select("entity", "record_key", "repo_id")


def ingest_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load of every run against the given tables; returns the appended records."""
    store = _seeded_store(spark, data_dir, "ingest")
    published = loads.load_cycle(spark, _responses(spark, data_dir), store, steps=("initial",), separate_runs=True)
    return _entity_rows(loads.appended_rows(store, published))


def backfill_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial loads repeated until every listed user above the cursor is loaded; returns appended records."""
    store = _seeded_store(spark, data_dir, "backfill")
    published = loads.backfill_users(spark, _responses(spark, data_dir), store, separate_runs=True)
    return _entity_rows(loads.appended_rows(store, published))


def top_up_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repo top-up of every run against the given tables; returns the appended records."""
    store = _seeded_store(spark, data_dir, "top-up-repos")
    published = loads.load_cycle(spark, _responses(spark, data_dir), store, steps=("repos",), separate_runs=True)
    return _entity_rows(loads.appended_rows(store, published))


def _taken(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    store = _seeded_store(spark, data_dir, f"top-up-{entity}")
    published = loads.load_cycle(spark, _responses(spark, data_dir), store, steps=(entity,))
    return loads.taken_children(spark, store, published, entity)


def top_up_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit top-up of every run: the commits taken, with the repo that claimed each and its position."""
    return _taken(spark, data_dir, "commits").drop("run_id")


def top_up_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue top-up of every run: the issues taken, with their repo and listing position."""
    return _taken(spark, data_dir, "issues").drop("run_id")


def load_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load and the three top-ups, each seeing earlier appends; returns every appended record."""
    store = _seeded_store(spark, data_dir, "load-cycle")
    published = loads.load_cycle(spark, _responses(spark, data_dir), store, separate_runs=True)
    return loads.appended_rows(store, published).select("stage", "entity", "record_key", "repo_id")


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a load cycle appends, per run, stage and entity."""
    store = _seeded_store(spark, data_dir, "load-counts")
    published = loads.load_cycle(spark, _responses(spark, data_dir), store, separate_runs=True)
    rows = loads.appended_rows(store, published, with_run=True)
    return rows.groupBy("run_id", "stage", "entity").agg(F.count(F.lit(1)).alias("n_rows"))


def bulk_load_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four raw tables from every landed response, caps lifted, each key once."""
    store = loads.rebuild_from_landing(spark, _responses(spark, data_dir), _raw(spark, data_dir, "repos"), new_work_dir(spark, "bulk-load"))
    return _entity_rows(loads.appended_rows(store, {"bulk": "bulk"}))


def backfill_repo_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every landed commit that a stored repo still lacks; returns the appended commits."""
    return loads.backfill_repo_commits(spark, _landing_path(data_dir), _seeded_store(spark, data_dir, "repo-history"))


def _versioned(spark: SparkSession, data_dir: str) -> tuple:
    raw = {e: f"{data_dir}/{RAW_TABLE_NAMES[e]}.parquet" for e in versions.RESOURCES}
    return spark, _landing_path(data_dir), raw, _lookup(spark, data_dir)


def refresh_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tables of the newest version of every stored user, repo and issue; returns which keys changed."""
    return versions.refresh_stored_records(*_versioned(spark, data_dir), new_work_dir(spark, "current-records"))


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tables of all versions of users, repos and issues; returns each version's period of validity."""
    return versions.record_history(*_versioned(spark, data_dir), new_work_dir(spark, "record-history"))


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing into the given raw tables, appending only unseen keys; returns what was appended."""
    store = _seeded_store(spark, data_dir, "stream-load")
    q = st.start_incremental_load(spark, data_dir, store, f"{store.root}/_stream", f"{store.root}/_checkpoint",
                                  file_name=f"{LANDING}.parquet")
    q.awaitTermination()
    ids = st.stream_load_ids(spark, f"{store.root}/_stream")
    if not ids:
        return spark.createDataFrame([], "entity string, record_key string, repo_id bigint")
    return _entity_rows(loads.appended_rows(store, {i: "stream" for i in ids}))


# ---------------------------------------------------------------------------------------------- metrics

def total_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.total_commits(_raw(spark, data_dir, "commits"))


def active_commit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.active_commit_days(_raw(spark, data_dir, "commits"))


def avg_commits_per_active_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.avg_commits_per_active_day(_raw(spark, data_dir, "commits"))


def unique_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.unique_contributors(_raw(spark, data_dir, "commits"))


def commit_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.commit_activity_span(_raw(spark, data_dir, "commits"))


def issue_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.issue_engagement(_raw(spark, data_dir, "issues"))


def pull_request_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repo: issue rows split into pull requests and plain issues."""
    return mt.pull_request_share(_raw(spark, data_dir, "issues"))


def repo_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-repo activity summary, written as a table and read back."""
    raw = _raw_all(spark, data_dir)
    path = new_work_dir(spark, "repo-activity-summary")
    mt.repo_activity_summary(raw["users"], raw["repos"], raw["commits"], raw["issues"]).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def commit_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent commits missing from a repo's stored history, and whether another repo has them."""
    return mt.commit_history_gaps(_raw(spark, data_dir, "commits"))


def fork_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repos grouped by the history they share."""
    return families.fork_families(_raw(spark, data_dir, "commits"))


def resolve_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and e-mails grouped by the person they belong to."""
    return families.contributors(_raw(spark, data_dir, "commits"))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity by month, language and owner type, with every subtotal."""
    return cube.activity_cube(*(_raw(spark, data_dir, e) for e in ("users", "repos", "commits", "issues")))


def monthly_issue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues opened, closed and still open per repo and month."""
    return mt.monthly_issue_backlog(_raw(spark, data_dir, "issues"))


def plan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first requests of the next load cycle."""
    return collection.first_requests(_raw(spark, data_dir, "users"), _raw(spark, data_dir, "repos"))


def plan_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that failed and never succeeded within their run."""
    configure(spark)
    return collection.failed_requests(spark.read.schema(RESPONSE_SCHEMA).parquet(_landing_path(data_dir)))


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repo and UTC month: active contributors and those already active in an earlier month."""
    return mt.contributor_retention(_raw(spark, data_dir, "commits"))


def daily_repo_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.daily_repo_commits(_raw(spark, data_dir, "commits"))


def owner_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw_all(spark, data_dir)
    return mt.owner_activity_summary(raw["users"], raw["repos"], raw["commits"], raw["issues"])


def repo_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner and repo language: distinct repos and commit rows."""
    return mt.repo_language_mix(_raw(spark, data_dir, "repos"), _raw(spark, data_dir, "commits"))


def top_repos_by_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.top_repos_by_commits(_raw(spark, data_dir, "commits"))


def shared_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.shared_commits(_raw(spark, data_dir, "commits"))


def approx_unique_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.approx_unique_contributors(_raw(spark, data_dir, "commits"))


def approx_repo_commit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.approx_repo_commit_quantiles(_raw(spark, data_dir, "commits"))


def stream_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-repo commit activity kept by a stream over the commit table, read from the tables it maintains."""
    configure(spark)
    root = new_work_dir(spark, "repo-activity")
    for q in st.start_repo_activity(spark, data_dir, f"{root}/state", f"{root}/checkpoint",
                                    file_name=f"{RAW_TABLE_NAMES['commits']}.parquet"):
        q.awaitTermination()
    return st.read_activity(spark, f"{root}/state")
