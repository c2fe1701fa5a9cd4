"""Building blocks of incremental loading: cursors, maxima, page scans, quotas and anti-joins.

The source API is crawled parent by parent (users -> repos -> commits and issues) with page sizes, page caps and
per-parent quotas. Here those rules are table operators over landed records:

* listing order is data (`ordinal`), so "first k", quotas and "first seen" rank on it, never on timestamps;
* "is it stored already?" is a null-safe left anti-join against the stored keys (a NULL key matches a NULL key,
  as set membership does), never `NOT IN`, where one stored NULL would empty the result;
* cursors and maxima are scalar subqueries, evaluated once and used as constants;
* "first occurrence" is a `min(struct(order..., payload...))` aggregation rather than a window, so a hot key
  (or the group of records without a key) is reduced map-side instead of collected into one task;
* tables that grow with the collection are joined by sorting (`large`), never by sending one of them to every executor;
* per-parent ranks are windows partitioned by parent, over at most page cap x page size rows.

Every operator keys on `run_id`, so one plan serves any number of collection runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.sources.landing import classify, field_pages, page_fields

# Page caps of the top-up listings, by resource (repos: 5 x 20, commits: 5 x 100, issues: 3 x 100).
TOP_UP_PAGE_CAPS = {"repos": 5, "commits": 5, "issues": 3}
# First-k children per parent in the initial load.
INITIAL_HEADS = {"repos": 10, "commits": 20, "issues": 20}
LISTING = ["run_id", "stage", "resource", "login", "repo_name"]


def large(df: DataFrame) -> DataFrame:
    """Have `df` joined by sorting both sides.

    Spark takes a few columns of a wide table for far smaller than they are, so without this it would collect all stored keys
    and send them to every executor.
    """
    return df.hint("merge")


def high_water_mark(raw_users: DataFrame) -> Column:
    """Largest stored user id, 0 on an empty table: the cursor of the next user listing (a scalar)."""
    return F.coalesce(raw_users.select(F.max("user_id")).scalar(), F.lit(0).cast("bigint"))


def max_children_per_repo(raw_children: DataFrame) -> DataFrame:
    """One row: the largest number of stored rows of any one repo; NULL when the table is empty."""
    return (raw_children.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n"))
            .agg(F.max("n").cast("bigint").alias("max_rows")))


def child_cap(raw_children: DataFrame, default: int = 20) -> Column:
    """Per-repo cap for the children of newly added repos: the stored maximum, or `default` if none (scalar)."""
    return F.coalesce(max_children_per_repo(raw_children).scalar(), F.lit(default).cast("bigint"))


def new_by_key(candidates: DataFrame, key: str, stored: DataFrame, stored_key: str | None = None) -> DataFrame:
    """Candidates whose `key` equals no stored key, compared null-safely (a hash or sort-merge anti-join).

    Only the key column of the stored table is read; it is not de-duplicated first, because an anti-join does
    not need distinct keys and a separate distinct would cost one more shuffle of the stored keys. Stored rows with a
    `seen_by` are known to candidates of that run only.
    """
    runs = ["seen_by"] if "seen_by" in stored.columns else []
    keys = stored.select(F.col(stored_key or key).alias("_stored_key"), *runs)
    known = candidates[key].eqNullSafe(keys["_stored_key"])
    if runs:
        known &= keys["seen_by"].isNull() | (keys["seen_by"] == candidates["run_id"])
    return candidates.join(large(keys), known, "left_anti")


def first_per_key(df: DataFrame, group: list[str], order: list[Column | str], keep: list[str]) -> DataFrame:
    """For each group, the row smallest by `order` (then by `keep`), with `n_seen`, via one aggregation."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], *[F.col(k) for k in keep])
    agg = df.groupBy(*group).agg(F.min(packed).alias("_first"), F.count(F.lit(1)).alias("n_seen"))
    return agg.select(*group, *[F.col("_first").getField(k).alias(k) for k in keep], "n_seen")


def bounded_pages(responses: DataFrame, caps: dict[str, int] | None = None) -> DataFrame:
    """Pages a top-up reads per listing: ok pages up to the first empty, failed or missing page, within the cap.

    A listing is (run_id, stage, resource, login, repo_name). Page p is read when p <= cap, p is ok and pages
    1..p-1 all exist and are ok. `responses` may be raw (then classified here) or already classified; the read
    pages keep their columns, `n_records` included. The window per listing holds at most `cap` pages.
    """
    caps = caps or TOP_UP_PAGE_CAPS
    cap = F.element_at(F.create_map(*[x for k, v in caps.items() for x in (F.lit(k), F.lit(v))]),
                       F.col("resource"))
    pages = responses if "outcome" in responses.columns else classify(responses)
    pages = pages.where(F.col("resource").isin(list(caps)) & (F.col("page") <= cap))
    listing = Window.partitionBy(*LISTING)
    stop = F.min(F.when(F.col("outcome") != "ok", F.col("page"))).over(listing)
    ok = pages.withColumn("_stop", stop).where(F.col("outcome") == "ok")
    ok = ok.withColumn("_ok_rank", F.dense_rank().over(listing.orderBy("page")))
    return (ok.where((F.col("_ok_rank") == F.col("page"))
                     & (F.col("_stop").isNull() | (F.col("page") < F.col("_stop"))))
            .drop("_ok_rank", "_stop"))


def page_cap_parents(responses: DataFrame, stored: DataFrame, key: str, json_path: str, num: int,
                     parent: list[str], caps: dict[str, int] | None = None) -> DataFrame:
    """Parents of a top-up that may have more new records beyond the last page it is allowed to read.

    A parent is reported when its last allowed page was read (ok and not empty) and fewer than `num` distinct
    new records (key absent from `stored`) appear on its earlier pages, even if that last page filled the
    quota. `responses` holds one top-up's listings of a single resource; exact copies count once.
    """
    caps = caps or TOP_UP_PAGE_CAPS
    pages = bounded_pages(field_pages(responses, {key: json_path}), caps)
    cap = F.element_at(F.create_map(*[x for k, v in caps.items() for x in (F.lit(k), F.lit(v))]),
                       F.col("resource"))
    at_cap = pages.where(F.col("page") == cap).select(*parent).distinct()
    recs = page_fields(pages.where(F.col("page") < cap)).withColumn(key, F.col(key).cast("bigint"))
    counts = new_by_key(recs, key, stored).groupBy(*parent).agg(F.count_distinct(key).alias("_n"))
    cond = [at_cap[c].eqNullSafe(counts[c]) for c in parent]
    return (at_cap.join(counts, cond, "left").where(F.coalesce(counts["_n"], F.lit(0)) < num)
            .select(*[at_cap[c] for c in parent]))


def commit_listings_beyond_cap(pages: DataFrame, work: DataFrame, taken: DataFrame, num: int) -> DataFrame:
    """Commit listings whose last allowed page was read while the pages before it gave fewer than `num` commits.

    More new commits may lie beyond that page. `pages` holds the top-up's commit pages, `work` its repos (see `work_list`)
    and `taken` the run_id, repo_id and ordinal of the commits it took. Returns run_id, login and repo_name.
    """
    cap = TOP_UP_PAGE_CAPS["commits"]
    listing = ["run_id", "login", "repo_name", "repo_id", "earlier"]
    at_cap = (bounded_pages(pages).where(F.col("page") == cap).join(large(work), ["login", "repo_name"])
              .select(*listing[:-1], ((cap - 1) * F.col("per_page")).alias("earlier")).distinct())
    counts = (at_cap.join(large(taken.select("run_id", "repo_id", "ordinal")), ["run_id", "repo_id"], "left").groupBy(*listing)
              .agg(F.count_if(F.col("ordinal") <= F.col("earlier")).alias("n_taken")))
    return counts.where(F.col("n_taken") < num).select("run_id", "login", "repo_name").distinct()


def quota_rank(candidates: DataFrame, parent: list[str], num: int) -> DataFrame:
    """The first `num` candidates per parent by ordinal, with `rank` (1..num); `num <= 0` keeps nothing."""
    if num <= 0:
        return candidates.limit(0).withColumn("rank", F.lit(None).cast("int"))
    w = Window.partitionBy(*parent).orderBy("ordinal")
    return candidates.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= num)


def repo_lookup(raw_repos: DataFrame, landed_repos: DataFrame | None = None) -> DataFrame:
    """full_name -> repo_id (the smallest id if several), from stored repos and landed repo records."""
    stored = raw_repos.select("full_name", "repo_id")
    if landed_repos is not None:
        stored = stored.unionByName(landed_repos.select("full_name", "repo_id"))
    return (stored.where(F.col("full_name").isNotNull() & F.col("repo_id").isNotNull())
            .groupBy("full_name").agg(F.min("repo_id").alias("repo_id")))


def landed_repo_ids(records: DataFrame) -> DataFrame:
    """full_name and repo_id of every record on ok repos pages (`records` as from `scan_records`)."""
    recs = records.where(F.col("resource") == "repos")
    return recs.select(F.get_json_object("record", "$.full_name").alias("full_name"),
                       F.get_json_object("record", "$.id").cast("bigint").alias("repo_id"))


def with_parent_repo(records: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Stamp records of commits/issues pages with the repo whose full_name is `login/repo_name` (case matters)."""
    full = F.concat(F.col("login"), F.lit("/"), F.col("repo_name"))
    return records.join(lookup.withColumnRenamed("full_name", "_full_name"),
                        full == F.col("_full_name"), how).drop("_full_name")


def owner_repos(raw_users: DataFrame, raw_repos: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Stored repos with their stored owner's login: distinct (login, repo_name, repo_id, has_issues).

    `within` names columns of both tables, such as a run, whose values are kept apart and come first.
    """
    users = raw_users.select(*within, F.col("user_id").alias("owner_id"), "login").where("owner_id IS NOT NULL").distinct()
    repos = raw_repos.select(*within, "owner_id", "repo_name", "repo_id", "has_issues")
    return (users.join(large(repos), [*within, "owner_id"])
            .select(*within, "login", "repo_name", "repo_id", "has_issues").distinct())


def issue_enabled_repos(raw_repos: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Distinct repo_id with at least one stored row whose has_issues is true (false and NULL excluded)."""
    return raw_repos.where(F.col("has_issues")).select(*within, "repo_id").distinct()


def work_list(raw_users: DataFrame, raw_repos: DataFrame, issues_only: bool = False, within: Sequence[str] = ()) -> DataFrame:
    """Each stored repo with a stored owner once: repo_id, login, repo_name (smallest pair if rows differ)."""
    pairs = owner_repos(raw_users, raw_repos, within)
    if issues_only:
        pairs = pairs.join(large(issue_enabled_repos(raw_repos, within)), [*within, "repo_id"], "left_semi")
    return first_per_key(pairs, [*within, "repo_id"], ["login", "repo_name"], ["login", "repo_name"]).drop("n_seen")


def _without_claims_of_equal_lists(candidates: DataFrame, num: int, key: str) -> DataFrame:
    """Candidates less those that smaller repos with the very same list are sure to hold.

    Of repos with equal lists (forks without changes of their own), each takes `num` of what the ones before it left, so
    the n-th can't have any of the first (n - 1) * num. A candidate without a key is never held by another repo; its list
    equals no other.
    """
    repo = ["run_id", "repo_id"]
    entry = F.struct("ordinal", F.coalesce(F.col(key).cast("string"), F.concat(F.lit("repo "), F.col("repo_id").cast("string"))).alias("key"))
    lists = candidates.groupBy(*repo).agg(F.sha2(F.to_json(F.sort_array(F.collect_list(entry))["key"]), 256).alias("_list"))
    before = F.row_number().over(Window.partitionBy("run_id", "_list").orderBy("repo_id")).cast("long") - 1
    places = lists.select(*repo, (before * num).alias("_held"))
    position = F.row_number().over(Window.partitionBy(*repo).orderBy("ordinal"))
    return (candidates.withColumn("_position", position).join(large(places), repo).where(F.col("_position") > F.col("_held"))
            .drop("_position", "_held"))


def claim_in_repo_order(candidates: DataFrame, num: int, checkpoint, key: str = "sha") -> DataFrame:
    """Sequential quota with a shared seen set, computed as a fixpoint of distributed rounds.

    Repos in ascending repo_id each take their first `num` candidates by ordinal that no earlier repo took.
    `candidates` has run_id, repo_id, `key` and ordinal (one row per repo and key). Each round, every repo takes its
    first `num` remaining candidates; where several repos took one key, all but the smallest repo_id lose that
    candidate. A repo's tentative picks only change by losing a key to a smaller repo, so when a round removes
    nothing the picks equal the sequential rule. Repos that share no candidate with another repo are settled
    in the first round; only repos sharing some key iterate, and each round is checkpointed to cut lineage. Forks
    with equal lists are told apart before the first round, so that a large family does not take a round for each.
    """
    if num <= 0:
        return candidates.limit(0)
    sharing = (candidates.groupBy("run_id", key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
               .select("run_id", key))
    contested_repos = candidates.join(large(sharing), ["run_id", key], "left_semi").select(
        "run_id", "repo_id").distinct()
    settled = quota_rank(candidates.join(large(contested_repos), ["run_id", "repo_id"], "left_anti"),
                         ["run_id", "repo_id"], num).drop("rank")
    if contested_repos.isEmpty():
        return settled
    contested = candidates.join(large(contested_repos), ["run_id", "repo_id"], "left_semi")
    remaining = checkpoint(_without_claims_of_equal_lists(contested, num, key), 0)
    round_no = 0
    while True:
        round_no += 1
        picks = quota_rank(remaining, ["run_id", "repo_id"], num).drop("rank")
        keeper = picks.groupBy("run_id", key).agg(F.min("repo_id").alias("_keeper"))
        losers = (picks.join(large(keeper), ["run_id", key]).where(F.col("repo_id") != F.col("_keeper"))
                  .select("run_id", "repo_id", key))
        if losers.isEmpty():
            return settled.unionByName(picks)
        remaining = checkpoint(remaining.join(large(losers), ["run_id", "repo_id", key], "left_anti"), round_no)
