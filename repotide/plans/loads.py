"""Loading jobs: initial load, backfill, the three top-ups, the load cycle and the bulk rebuild.

Each job reads landed responses and the raw tables, selects records with the rules of the crawl it replaces
(cursor, first-k per parent, page caps, quotas, anti-joins on stored keys), flattens them to the raw schemas and
appends them through `RawStore`'s stage-then-publish protocol: all outputs are staged first, then published
children before users, so a stopped job never leaves the user cursor past users whose children are missing, and
a restarted job publishes its staged output again without appending anything twice.

Each collection run (`run_id`) is loaded against the tables as they stand, plus what earlier steps of the same job
appended. Every step is a distributed plan. Runs that don't see each other's rows go through it together, so more runs
cost no more Spark jobs; the only driver loops are over steps, the few claim rounds of the commit and issue top-ups, and
runs that build on the ones before them.

Record selection works on keys and ordinals; payloads are parsed once, with the entity's explicit schema, only
for records that are kept or still candidates.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.operators.flatten import flat_columns, flatten
from repotide.operators.incremental import (
    LISTING,
    bounded_pages,
    child_cap,
    claim_in_repo_order,
    first_per_key,
    high_water_mark,
    landed_repo_ids,
    large,
    new_by_key,
    owner_repos,
    quota_rank,
    repo_lookup,
    with_parent_repo,
    work_list,
)
from repotide.schemas import ENTITY_KEYS, PAYLOADS, RAW_SCHEMAS, struct
from repotide.sources.landing import (PLACE, classify, located_fields, located_records, read_responses, rejects,
                                      scan_records)
from repotide.session import run_together
from repotide.sources.raw import ENTITIES, RawStore, list_folders, marker_exists, read_marker, write_by_run, write_marker

STAGES = ("initial", "repos", "commits", "issues")
NO_LIMIT = 2**31 - 1


@dataclass
class LoadLimits:
    """The crawl's page sizes, caps and quotas; `None` lifts a cap."""

    users_per_batch: int | None = 60
    repos_per_user: int | None = 10
    commits_per_repo: int | None = 20
    issues_per_repo: int | None = 20
    new_repos_per_user: int | None = 5
    new_commits_per_repo: int | None = 3
    new_issues_per_repo: int | None = 10
    default_child_cap: int | None = 20

    def __post_init__(self) -> None:
        for limit in fields(self):
            if getattr(self, limit.name) is None:
                setattr(self, limit.name, NO_LIMIT)


class Landed:
    """Classified pages and record texts of some landed responses, each computed once.

    `pages` has every response's request context and outcome but no body; `records` has one row per record of
    an ok page with its ordinal and JSON text. With a `scratch`, both are materialised from one de-duplicated,
    classified pass (kept for these writes only), so bodies are parsed once however many rules read them;
    `rejects_to` receives the failed and unparsable responses of that same pass.
    """

    def __init__(self, responses: DataFrame, scratch: Scratch | None = None,
                 rejects_to: Callable[[DataFrame], object] | None = None):
        classified = classify(responses)
        if scratch is not None:
            classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        pages = classified.drop("body")
        records = scan_records(classified.where(F.col("outcome") == "ok"))
        if scratch is not None:
            writes = [lambda: scratch(pages, "pages"), lambda: scratch(records, "records")]
            if rejects_to is not None:
                writes.append(lambda: rejects_to(classified.where(F.col("outcome") == "error")))
            pages, records = run_together(writes)[:2]
            classified.unpersist()
        elif rejects_to is not None:
            rejects_to(classified.where(F.col("outcome") == "error"))
        self.pages, self.records = pages, records

    def of(self, stage: str, run_ids: list[str]) -> Landed:
        """The same responses restricted to one stage of some runs (no new materialisation)."""
        wanted = (F.col("stage") == stage) & F.col("run_id").isin(run_ids)
        sub = Landed.__new__(Landed)
        sub.pages = self.pages.where(wanted)
        sub.records = self.records.where(wanted)
        return sub

    def ok(self, resource: str, entity: str | None = None) -> DataFrame:
        """Records of ok pages of one resource, parsed with the entity's payload schema into `rec` if given."""
        recs = self.records.where(F.col("resource") == resource)
        return recs.withColumn("rec", F.from_json("record", PAYLOADS[entity])) if entity else recs

    def bounded(self, resource: str, caps: dict[str, int] | None = None) -> DataFrame:
        """Records of the pages a top-up reads from each listing of `resource` (see `bounded_pages`)."""
        read = bounded_pages(self.pages.where(F.col("resource") == resource), caps).select(*LISTING, "page")
        recs = self.records.where(F.col("resource") == resource)
        cond = [recs[c].eqNullSafe(read[c]) for c in LISTING + ["page"]]
        return recs.join(large(read), cond, "left_semi")


def _raw(df: DataFrame, entity: str, rec: str = "rec", repo_id: str | None = None,
         extra: tuple[str, ...] = ()) -> DataFrame:
    """Flatten a record struct into the raw columns of `entity`, keeping `extra` context columns."""
    return flatten(df, entity, rec, repo_id, keep=extra)


class Scratch:
    """Materialised intermediate results of one load under the store's folder (cuts lineage, shares work)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def ordered_index(df: DataFrame, group: list[str], order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """1-based position of each row within `group` by `order`, without putting a group in one task.

    Rows are range-partitioned on (group, order); each task numbers its own rows, and per-partition counts (one
    row per partition and group) give each partition's offset. The partitioned rows are materialised first so
    both passes see the same partitioning.
    """
    parted = scratch(df.repartitionByRange(*group, *order).withColumn("_pid", F.spark_partition_id()), name)
    local = parted.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *group).orderBy(*order)))
    counts = parted.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(offsets.select("_pid", *group, "_offset"), ["_pid", *group])
            .withColumn("_index", (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_offset"))


# ---------------------------------------------------------------------------------------------- initial load

def listed_users(landed: Landed) -> DataFrame:
    """Records of ok user listings: run_id, user_id, login, ordinal."""
    listing = landed.ok("user_list").withColumn(
        "rec", F.from_json("record", struct(("id", "bigint"), ("login", "string"))))
    return listing.select("run_id", F.col("rec.id").alias("user_id"), F.col("rec.login").alias("login"), "ordinal")


def users_above_cursor(listed: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Listed users with an id above the stored cursor, where they are seen first.

    If stored users have a `seen_by`, a run's cursor is the largest id that it sees.
    """
    if "seen_by" in raw_users.columns:
        own = raw_users.where("seen_by IS NOT NULL").groupBy(F.col("seen_by").alias("run_id")).agg(F.max("user_id").alias("_own"))
        listed = listed.join(F.broadcast(own), "run_id", "left").where("_own IS NULL OR user_id > _own").drop("_own")
        raw_users = raw_users.where("seen_by IS NULL")
    above = listed.where(F.col("user_id") > high_water_mark(raw_users))
    return first_per_key(above, ["run_id", "user_id"], ["ordinal"], ["login", "ordinal"]).drop("n_seen")


def next_user_batch(listed: DataFrame, raw_users: DataFrame, size: int = 60) -> DataFrame:
    """Per run, the `size` smallest listed ids above the cursor: run_id, user_id, login, rank (keyset page).

    A literal rank limit plans as a per-partition group limit before the shuffle, so each task sends at most
    `size` rows per run.
    """
    w = Window.partitionBy("run_id").orderBy("user_id")
    return (users_above_cursor(listed, raw_users).withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= size).select("run_id", "user_id", "login", "rank"))


def user_detail_records(landed: Landed, batch: DataFrame | None = None) -> DataFrame:
    """One ok user-detail record per (run_id, login), the earliest fetched: run_id, login, rec.

    With a `batch` of a few users per run, only their records are compared, so that no others are shuffled.
    """
    details = landed.ok("user", "users").where(F.col("login").isNotNull())
    if batch is not None:
        details = details.join(F.broadcast(batch.select("run_id", "login")), ["run_id", "login"], "left_semi")
    return first_per_key(details, ["run_id", "login"], ["fetched_at", "stage"], ["rec"]).drop("n_seen")


def user_details(landed: Landed, batch: DataFrame) -> DataFrame:
    """Users of a batch (at most 60 a run) replaced by their detail record (raw user columns); those without one drop."""
    joined = batch.select("run_id", "login", *([c for c in ("round",) if c in batch.columns])).join(
        user_detail_records(landed, batch), ["run_id", "login"])
    extra = ("run_id", "round") if "round" in batch.columns else ("run_id",)
    return _raw(joined, "users", extra=extra)


def initial_children(landed: Landed, users: DataFrame, limits: LoadLimits,
                     scratch: Scratch) -> dict[str, DataFrame]:
    """Repos, commits and issues of loaded users: first k of each parent's first ok page, no deduplication.

    `users` has run_id, login (the listed login the crawl requests children with) and optional `round`.
    """
    keys = ["run_id"] + (["round"] if "round" in users.columns else [])
    repo_recs = landed.ok("repos", "repos").where(
        (F.col("page") == 1) & (F.col("ordinal") <= limits.repos_per_user))
    accepted = scratch(
        repo_recs.join(users.select(*keys, "login"), ["run_id", "login"])
        .select(*keys, "login", F.col("rec.name").alias("_request_repo"), *flat_columns("repos", "rec")),
        "accepted_repos")
    parents = accepted.select(*keys, "login", F.col("_request_repo").alias("repo_name"), "repo_id", "has_issues")
    out = {"repos": accepted.drop("login", "_request_repo")}
    for entity, k in (("commits", limits.commits_per_repo), ("issues", limits.issues_per_repo)):
        recs = landed.ok(entity, entity).where((F.col("page") == 1) & (F.col("ordinal") <= k))
        ps = parents if entity == "commits" else parents.where(F.col("has_issues"))
        joined = recs.join(ps.drop("has_issues"), ["run_id", "login", "repo_name"])
        out[entity] = _raw(joined, entity, repo_id="repo_id", extra=tuple(keys))
    return out


def initial_load_frames(landed: Landed, store: RawStore, limits: LoadLimits, scratch: Scratch,
                        all_rounds: bool = False) -> dict[str, DataFrame]:
    """What an initial load appends: users of the next batch (or of every round), their repos and children.

    `landed` holds the run's initial-stage responses.
    """
    above = users_above_cursor(listed_users(landed), store.read("users"))
    if all_rounds:
        indexed = ordered_index(above, ["run_id"], ["user_id"], scratch, "listed_users")
        batch = indexed.withColumn("round", ((F.col("_index") - 1) / limits.users_per_batch).cast("int"))
    else:
        w = Window.partitionBy("run_id").orderBy("user_id")
        batch = above.withColumn("_rank", F.row_number().over(w)).where(
            F.col("_rank") <= limits.users_per_batch).withColumn("round", F.lit(0))
    users = scratch(
        batch.select("run_id", "round", "login").join(user_detail_records(landed), ["run_id", "login"])
        .select("run_id", "round", "login", "rec"), "users")
    children = initial_children(landed, users.select("run_id", "round", "login"), limits, scratch)
    return {"users": _raw(users, "users", extra=("run_id", "round")), **children}


# ---------------------------------------------------------------------------------------------- top-ups

def _within_child_cap(records: DataFrame, store: RawStore, entity: str, default: int) -> DataFrame:
    """First-page records of new repos up to the largest number of rows that the run sees for any one stored repo."""
    records = records.where(F.col("page") == 1)
    if not store.runs:
        return records.where(F.col("ordinal") <= child_cap(store.read(entity), default))
    counts = store.for_each_run(store.read(entity).groupBy("seen_by", "repo_id").agg(F.count("*").alias("n")))
    caps = (counts.groupBy("run_id", "repo_id").agg(F.sum("n").alias("n"))
            .groupBy("run_id").agg(F.max("n").alias("_cap")))  # one row for each run
    return (records.join(F.broadcast(caps), "run_id", "left")
            .where(F.col("ordinal") <= F.coalesce("_cap", F.lit(default))).drop("_cap"))


def top_up_repos_frames(landed: Landed, store: RawStore, limits: LoadLimits,
                        scratch: Scratch) -> dict[str, DataFrame]:
    """Up to n new repos per stored user from its bounded repo listing, with children capped by stored maxima.

    `landed` holds the run's repos-stage responses. Candidates are repo ids absent from the stored repos, each
    kept once (first by login, then ordinal); each user takes its first n by ordinal. A new repo's commits and
    issues are the first kc / ki records of page 1, kc and ki being the largest stored per-repo counts (20 when
    a table is empty); they are not checked against stored keys.
    """
    by_login = [*store.run_key, "login"]
    logins = store.for_each_run(store.read("users")).select(*by_login).distinct()
    listed = landed.bounded("repos").join(large(logins), by_login, "left_semi")
    cands = listed.select("run_id", "login", "ordinal",
                          F.get_json_object("record", "$.id").cast("bigint").alias("repo_id"))
    new = new_by_key(cands, "repo_id", store.read("repos"))
    once = first_per_key(new, ["run_id", "repo_id"], ["login", "ordinal"], ["login", "ordinal"]).drop("n_seen")
    taken = quota_rank(once, ["run_id", "login"], limits.new_repos_per_user)
    full = listed.join(large(taken.select("run_id", "login", "ordinal")), ["run_id", "login", "ordinal"]).withColumn(
        "rec", F.from_json("record", PAYLOADS["repos"]))
    accepted = scratch(full.select("run_id", "login", F.col("rec.name").alias("_request_repo"),
                                   *flat_columns("repos", "rec")), "accepted_repos")
    parents = accepted.select("run_id", "login", F.col("_request_repo").alias("repo_name"), "repo_id",
                              "has_issues")
    out = {"repos": accepted.drop("login", "_request_repo")}
    for entity in ("commits", "issues"):
        recs = _within_child_cap(landed.ok(entity, entity), store, entity, limits.default_child_cap)
        ps = parents if entity == "commits" else parents.where(F.col("has_issues"))
        out[entity] = _raw(recs.join(large(ps.drop("has_issues")), ["run_id", "login", "repo_name"]), entity,
                           repo_id="repo_id", extra=("run_id",))
    return out


def _listed_children(landed: Landed, store: RawStore, resource: str, issues_only: bool) -> DataFrame:
    """Records of each stored repo's bounded listing, stamped with the repo: run_id, repo_id, ordinal, record."""
    users, repos = (store.for_each_run(store.read(entity)) for entity in ("users", "repos"))
    work = work_list(users, repos, issues_only, store.run_key)
    return landed.bounded(resource).join(large(work), [*store.run_key, "login", "repo_name"]).select(
        "run_id", "repo_id", "login", "repo_name", "ordinal", "record")


def top_up_commits_frames(landed: Landed, store: RawStore, limits: LoadLimits,
                          scratch: Scratch) -> dict[str, DataFrame]:
    """Up to n commits per stored repo whose sha is stored under no repo, repos claiming in ascending id order."""
    listed = _listed_children(landed, store, "commits", False)
    keyed = listed.select("run_id", "repo_id", "ordinal", F.get_json_object("record", "$.sha").alias("sha"))
    new = new_by_key(keyed, "sha", store.read("commits"))
    per_repo = first_per_key(new, ["run_id", "repo_id", "sha"], ["ordinal"], ["ordinal"]).drop("n_seen")
    taken = scratch(claim_in_repo_order(per_repo, limits.new_commits_per_repo,
                                        lambda df, i: scratch(df, f"claim_round_{i}")), "taken")
    rows = listed.join(large(taken.select("run_id", "repo_id", "ordinal")), ["run_id", "repo_id", "ordinal"])
    rows = rows.withColumn("rec", F.from_json("record", PAYLOADS["commits"]))
    return {"commits": _raw(rows, "commits", repo_id="repo_id", extra=("run_id",))}


def top_up_issues_frames(landed: Landed, store: RawStore, limits: LoadLimits,
                         scratch: Scratch) -> dict[str, DataFrame]:
    """Up to n new issues per stored issue-enabled repo from its bounded listing (first 3 pages).

    Repos claim in ascending id order; an issue that a repo lists but doesn't take stays free for the next ones.
    """
    listed = _listed_children(landed, store, "issues", True)
    keyed = listed.select("run_id", "repo_id", "ordinal",
                          F.get_json_object("record", "$.id").cast("bigint").alias("issue_id"))
    new = new_by_key(keyed, "issue_id", store.read("issues"))
    per_repo = first_per_key(new, ["run_id", "repo_id", "issue_id"], ["ordinal"], ["ordinal"]).drop("n_seen")
    taken = scratch(claim_in_repo_order(per_repo, limits.new_issues_per_repo,
                                        lambda df, i: scratch(df, f"claim_round_{i}"), "issue_id"), "taken")
    rows = listed.join(large(taken.select("run_id", "repo_id", "ordinal")), ["run_id", "repo_id", "ordinal"])
    rows = rows.withColumn("rec", F.from_json("record", PAYLOADS["issues"]))
    return {"issues": _raw(rows, "issues", repo_id="repo_id", extra=("run_id",))}


STEP_BUILDERS: dict[str, Callable] = {
    "initial": initial_load_frames,
    "repos": top_up_repos_frames,
    "commits": top_up_commits_frames,
    "issues": top_up_issues_frames,
}


# ---------------------------------------------------------------------------------------------- running loads

def appended_rows(store: RawStore, load_ids: dict[str, str], with_run: bool = False) -> DataFrame:
    """(stage, entity, record_key, repo_id) of every row the given loads published; `load_ids` maps id -> stage.

    With `with_run`, also the run the load belongs to (load ids are `<run_id>-<step>`).
    """
    ids = list(load_ids)
    stage_of = F.create_map(*[x for lid, stage in load_ids.items() for x in (F.lit(lid), F.lit(stage))])
    run_of = F.create_map(*[x for lid in ids for x in (F.lit(lid), F.lit(lid.rsplit("-", 1)[0]))])
    frames = []
    for entity in ENTITIES:
        df = store.read_loads(entity, ids)
        repo = F.lit(None).cast("bigint") if entity == "users" else F.col("repo_id")
        cols = [F.element_at(stage_of, F.col("load")).alias("stage"), F.lit(entity).alias("entity"),
                F.col(ENTITY_KEYS[entity]).cast("string").alias("record_key"), repo.alias("repo_id")]
        if with_run:
            cols.insert(0, F.element_at(run_of, F.col("load")).alias("run_id"))
        frames.append(df.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def taken_children(spark: SparkSession, store: RawStore, load_ids: dict[str, str], entity: str) -> DataFrame:
    """What commit or issue top-ups took that ran one after the other: run_id, repo_id, key and listing ordinal of each child."""
    key = ENTITY_KEYS[entity]
    parts = [spark.read.parquet(f"{store.root}/_scratch/{lid}/taken").select("run_id", "repo_id", key, "ordinal")
             for lid, stage in load_ids.items() if stage == entity]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_step(spark: SparkSession, landed: Landed | None, store: RawStore, runs: list[str], step: str,
             limits: LoadLimits | None = None, on_publish: Callable[[str, str], None] | None = None) -> list[str]:
    """Run one step of the load cycle for some runs, exactly once across restarts; returns their load ids.

    `landed` holds the runs' responses (all stages); the step reads its own stage. Of several runs, `store` must tell
    apart what each sees (`RawStore.for_runs`).
    """
    load_ids = {run_id: f"{run_id}-{step}" for run_id in runs}
    unpublished = {r: i for r, i in load_ids.items() if not store.is_published(i)}
    missing = {r: i for r, i in unpublished.items() if not store.is_staged(i)}
    if missing:
        scratch = Scratch(spark, f"{store.root}/_scratch/{next(iter(missing.values()))}")
        frames = STEP_BUILDERS[step](landed.of(step, list(missing)), store, limits or LoadLimits(), scratch)
        if len(runs) == 1:
            store.stage(load_ids[runs[0]], frames)
        else:
            store.stage_runs(missing, frames)
    for load_id in unpublished.values():
        store.publish(load_id, on_publish)
    return list(load_ids.values())


def landed_runs(spark: SparkSession, responses: DataFrame, store: RawStore, runs: list[str],
                stages: tuple[str, ...] = STAGES) -> Landed:
    """The responses of some runs and stages, classified and exploded once into the store's scratch folder.

    Failed and unparsable responses (bodies included) go to the store's rejects output.
    """
    scratch = Scratch(spark, f"{store.root}/_scratch/{runs[0]}-landed")
    wanted = responses.where(F.col("run_id").isin(runs) & F.col("stage").isin(list(stages)))
    return Landed(wanted, scratch, store.write_rejects_of_runs)


def run_ids(responses: DataFrame) -> list[str]:
    """Distinct collection runs in the landing (a handful of values, so collecting them is cheap)."""
    return sorted(r["run_id"] for r in responses.select("run_id").distinct().collect() if r["run_id"] is not None)


def load_cycle(spark: SparkSession, responses: DataFrame, store: RawStore, steps: tuple[str, ...] = STAGES,
               limits: LoadLimits | None = None,
               on_publish: Callable[[str, str], None] | None = None, separate_runs: bool = False) -> dict[str, str]:
    """Initial load, then the repo, commit and issue top-ups, for every run; each step sees earlier appends.

    With `separate_runs`, a run sees its own appends only, not those of the other runs in `responses`. Such runs are
    independent, so each step loads all of them in one plan; otherwise a run follows the one before it.
    Returns load id -> stage for everything published. Restarting after a stop finishes the cycle exactly once.
    """
    published = {}
    for runs, seen in _loaded_together(responses, store, separate_runs):
        pending = tuple(s for s in steps if not all(store.is_published(f"{r}-{s}") for r in runs))
        landed = landed_runs(spark, responses, store, runs, pending) if pending else None
        for step in steps:
            published |= dict.fromkeys(run_step(spark, landed, seen, runs, step, limits, on_publish), step)
    return published


def _loaded_together(responses: DataFrame, store: RawStore, separate_runs: bool) -> list[tuple[list[str], RawStore]]:
    """The landed runs in groups that are loaded in one plan, each with the store as its runs see it."""
    runs = run_ids(responses)
    if separate_runs and len(runs) > 1:
        return [(runs, store.for_runs(runs))]
    return [([run_id], store) for run_id in runs]


def backfill_users(spark: SparkSession, responses: DataFrame, store: RawStore, limits: LoadLimits | None = None,
                   on_publish: Callable[[str, str], None] | None = None, separate_runs: bool = False) -> dict[str, str]:
    """Initial loads repeated until no listed user is above the cursor, one published round per batch.

    Round r holds the listed ids ranked r*batch+1 .. (r+1)*batch above the starting cursor, so every listed user
    with an ok detail is loaded once. All rounds are selected and written in one distributed pass, a folder for each; then
    the folders are moved into the raw tables round by round, children before users, which moves the cursor past that round's
    ids. So more rounds cost no more Spark jobs. `separate_runs` is as in `load_cycle`.
    """
    published = {}
    for runs, seen in _loaded_together(responses, store, separate_runs):
        selections = {r: f"{store.root}/_scratch/{r}-backfill" for r in runs}
        missing = [r for r in runs if not marker_exists(spark, f"{selections[r]}/_selected")]
        if missing:
            scratch = Scratch(spark, selections[missing[0]])
            landed = landed_runs(spark, responses, store, missing, ("initial",)).of("initial", missing)
            frames = initial_load_frames(landed, seen, limits or LoadLimits(), scratch, all_rounds=True)
            written = write_by_run(frames, missing, f"{scratch.root}/selected", "round")
            for run_id, folders in written.items():
                rounds = sorted({int(name.removeprefix("round=")) for path in folders.values() for name in list_folders(spark, path)})
                write_marker(spark, f"{selections[run_id]}/_selected", json.dumps({"folders": folders, "rounds": rounds}))
        for run_id in runs:
            selected = json.loads(read_marker(spark, f"{selections[run_id]}/_selected"))
            for r in selected["rounds"]:
                load_id = f"{run_id}-backfill-{r}"
                store.publish_folders(load_id, {e: f"{path}/round={r}" for e, path in selected["folders"].items()}, on_publish)
                published[load_id] = "initial"
    return published


def missing_commits(spark: SparkSession, landing: str, store: RawStore) -> DataFrame:
    """Landed commits that a stored repo lacks: repo_id, sha, stored_elsewhere and the place of one record for each.

    All ok pages of the repo's listings count, whatever run or stage they come from.
    """
    work = owner_repos(store.read("users"), store.read("repos")).select("login", "repo_name", "repo_id").distinct()
    place = [*PLACE, "_position"]
    listed = (located_fields(spark, landing, {"sha": "$.sha"}, ["commits"]).where("sha IS NOT NULL").join(work, ["login", "repo_name"])
              .groupBy("repo_id", "sha").agg(F.min(F.struct("fetched_at", *place)).alias("first"))
              .select("repo_id", "sha", "first.*").drop("fetched_at"))
    held = store.read("commits").select("repo_id", "sha")
    missing = listed.join(held, ["repo_id", "sha"], "left_anti")
    elsewhere = held.select("sha").distinct().withColumn("stored_elsewhere", F.lit(True))
    return missing.join(elsewhere, "sha", "left").select(
        "repo_id", "sha", F.coalesce("stored_elsewhere", F.lit(False)).alias("stored_elsewhere"), *place)


def backfill_repo_commits(spark: SparkSession, landing: str, store: RawStore, load_id: str = "repo-history") -> DataFrame:
    """Append every landed commit that a stored repo lacks, so that forks also get the history they share.

    Returns what was appended: repo_id, sha and stored_elsewhere. Bodies of failed responses go to the store's rejects. A
    restart with the same `load_id` appends nothing twice; a later run under another one appends only what is missing then.
    """
    root = f"{store.root}/_scratch/{load_id}"
    if not marker_exists(spark, f"{root}/_chosen"):
        Scratch(spark, root)(missing_commits(spark, landing, store), "missing")
        write_marker(spark, f"{root}/_chosen", load_id)
    missing = spark.read.parquet(f"{root}/missing")

    def build() -> dict[str, DataFrame]:
        store.write_rejects(f"responses/load={load_id}", rejects(read_responses(spark, landing, resources=["commits"])))
        records = located_records(spark, landing, missing.drop("sha", "stored_elsewhere"), ["commits"])
        return {"commits": _raw(records.withColumn("rec", F.from_json("record", PAYLOADS["commits"])), "commits", repo_id="repo_id")}

    store.stage_and_publish(load_id, build)
    return missing.select("repo_id", "sha", "stored_elsewhere")


def bulk_load_frames(landed: Landed, raw_repos: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Every landed record, caps lifted, each key once (earliest fetched, then smallest ordinal).

    Keys: user_id, repo_id, (repo_id, sha), issue_id. Commits and issues are stamped with the repo whose
    full_name is `login/repo_name` among landed repo records and stored repos; records with no such repo are
    returned as rejects. Returns (entity -> raw rows, rejects).
    """
    order = ["fetched_at", "ordinal", "run_id", "stage", "login", "repo_name", "page"]
    frames = {}
    users = landed.ok("user", "users")
    frames["users"] = first_per_key(users.withColumn("user_id", F.col("rec.id")), ["user_id"], order,
                                    ["rec"]).select(*flat_columns("users", "rec"))
    repos = landed.ok("repos", "repos")
    frames["repos"] = first_per_key(repos.withColumn("repo_id", F.col("rec.id")), ["repo_id"], order,
                                    ["rec"]).select(*flat_columns("repos", "rec"))
    lookup = repo_lookup(raw_repos, landed_repo_ids(landed.records))
    rejects = []
    for entity, key in (("commits", F.col("rec.sha")), ("issues", F.col("rec.id"))):
        recs = with_parent_repo(landed.ok(entity, entity), lookup, "left")
        rejects.append(recs.where(F.col("repo_id").isNull()).select(
            "run_id", "stage", "resource", "login", "repo_name", "page", "ordinal"))
        keyed = recs.where(F.col("repo_id").isNotNull()).withColumn("_key", key)
        if entity == "commits":
            firsts = first_per_key(keyed, ["repo_id", "_key"], order, ["rec"])
        else:
            firsts = first_per_key(keyed, ["_key"], order + ["repo_id"], ["rec", "repo_id"])
        frames[entity] = firsts.select(*flat_columns(entity, "rec", "repo_id"))
    return frames, rejects[0].unionByName(rejects[1])


def rebuild_from_landing(spark: SparkSession, responses: DataFrame, raw_repos: DataFrame, root: str) -> RawStore:
    """Overwrite the raw tables under `root` with every landed record, caps lifted, each key once; returns their store.

    The new tables are complete in a folder of their own before `current_store` finds them, so readers see the former ones until
    then, and a stopped rebuild changes nothing.
    """
    store = RawStore(spark, f"{root}/rebuild={uuid.uuid4().hex[:12]}").create()
    landed = Landed(responses, Scratch(spark, f"{store.root}/_scratch/bulk"), lambda bad: store.write_rejects("bulk/responses", bad))
    frames, unmatched = bulk_load_frames(landed, raw_repos)
    store.write_rejects("bulk/unmatched_records", unmatched)
    store.stage_and_publish("bulk", lambda: frames)
    write_marker(spark, f"{root}/_current", store.root)
    return store


def current_store(spark: SparkSession, root: str) -> RawStore:
    """The raw tables of the latest complete rebuild under `root`."""
    return RawStore(spark, read_marker(spark, f"{root}/_current"))
