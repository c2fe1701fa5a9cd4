"""Versions of users, repos and issues: the current one of every stored key, and the history of all.

Records change, and the same key is stored and landed again and again. A version is a distinct `updated_at` of a key. Which
versions count is decided on narrow rows that say where a version can be read: the place of a stored row in its file, or of a
landed record on its page. Only the chosen ones are then read whole, as raw table rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.operators.flatten import flatten
from repotide.schemas import ENTITY_KEYS, PAYLOADS, RAW_SCHEMAS
from repotide.session import run_together, written
from repotide.sources.landing import PLACE, located, located_fields, located_records
from repotide.sources.raw import read_raw

#: Landed resource that holds the records of each entity.
RESOURCES = {"users": "user", "repos": "repos", "issues": "issues"}
_PLACE = [*PLACE, "_position"]


def versions(spark: SparkSession, landing: str, raw: str, entity: str) -> DataFrame:
    """Each distinct `updated_at` of each key with one place to read it: record_id, updated_at, place.

    `landing` and `raw` are the Parquet tables of responses and of the entity's stored rows. A stored row is preferred to a
    landed record of the same instant (`place.stored`). Records without a key are left out; those without `updated_at` form a
    version with a null one.
    """
    nothing = F.lit(None).cast("string")
    stored = located(read_raw(spark, raw, entity)).select(
        F.col(ENTITY_KEYS[entity]).alias("record_id"), "updated_at", F.lit(True).alias("stored"), *PLACE,
        F.lit(0).alias("_position"), nothing.alias("login"), nothing.alias("repo_name"))
    landed = located_fields(spark, landing, {"id": "$.id", "updated_at": "$.updated_at"}, [RESOURCES[entity]]).select(
        F.col("id").try_cast("bigint").alias("record_id"), "updated_at", F.lit(False).alias("stored"), *_PLACE, "login", "repo_name")
    return (stored.unionByName(landed).where("record_id IS NOT NULL")
            .groupBy("record_id", F.col("updated_at").try_cast("timestamp").alias("updated_at"))
            .agg(F.max(F.struct("stored", *_PLACE, "login", "repo_name")).alias("place")))


def current_versions(found: DataFrame) -> DataFrame:
    """The newest version of each stored key, with the number of its dated versions (n_versions)."""
    newest = found.groupBy("record_id").agg(
        F.max(F.struct("updated_at", "place")).alias("newest"), F.count("updated_at").alias("n_versions"),
        F.bool_or("place.stored").alias("is_stored"))
    return newest.where("is_stored").select("record_id", "newest.*", "n_versions")


def periods(found: DataFrame) -> DataFrame:
    """Each dated version with its period of validity: valid_from, valid_to (null for the newest), version (from 1)."""
    of_key = Window.partitionBy("record_id").orderBy("updated_at")
    return found.where("updated_at IS NOT NULL").select(
        "record_id", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(of_key).alias("valid_to"),
        F.row_number().over(of_key).alias("version"), "place")


def whole_rows(spark: SparkSession, landing: str, raw: str, entity: str, chosen: DataFrame, repos: DataFrame,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """The raw columns of the chosen versions, after the columns `keep` of `chosen`.

    `chosen` holds places from `versions`. `repos` (full_name, repo_id) names the repo of landed issues.
    """
    names = RAW_SCHEMAS[entity].fieldNames()
    places = chosen.select(*(F.col(c).alias(f"_kept_{c}") for c in keep), "place.*")
    kept = [F.col(f"_kept_{c}").alias(c) for c in keep]
    stored = located(read_raw(spark, raw, entity)).join(places.where("stored").select(*PLACE, *(f"_kept_{c}" for c in keep)), PLACE)
    landed = places.where("NOT stored").withColumn("full_name", F.concat_ws("/", "login", "repo_name"))
    landed = landed.join(repos.withColumnRenamed("repo_id", "_repo_id"), "full_name", "left").drop("stored", "login", "repo_name")
    records = located_records(spark, landing, written(landed, "chosen-records"), [RESOURCES[entity]])
    records = flatten(records.withColumn("rec", F.from_json("record", PAYLOADS[entity])), entity, "rec", "_repo_id",
                      tuple(f"_kept_{c}" for c in keep))
    return stored.select(*kept, *names).unionByName(records.select(*kept, *names))


def refresh_stored_records(spark: SparkSession, landing: str, raw: dict[str, str], repos: DataFrame, root: str) -> DataFrame:
    """Write a current table for each entity below `root` and tell what changed.

    A current table has one row for each stored key, all values from its newest version. The raw tables stay as they are.
    Returns entity, record_key, updated_at, n_versions and refreshed (whether the current version is a landed record).
    """
    chosen = {e: written(current_versions(versions(spark, landing, raw[e], e)), f"current-{e}") for e in RESOURCES}
    run_together([lambda e=e: whole_rows(spark, landing, raw[e], e, chosen[e], repos).write.parquet(f"{root}/{e}") for e in chosen])
    reports = [df.select(F.lit(e).alias("entity"), F.col("record_id").cast("string").alias("record_key"), "updated_at", "n_versions",
                         (~F.col("place.stored")).alias("refreshed")) for e, df in chosen.items()]
    return reports[0].unionAll(reports[1]).unionAll(reports[2])


def record_history(spark: SparkSession, landing: str, raw: dict[str, str], repos: DataFrame, root: str) -> DataFrame:
    """Write a history table for each entity below `root`: the raw columns of every version and its period.

    Keys that were landed but never stored are included. Returns entity, record_key, valid_from, valid_to and version.
    """
    period = ("valid_from", "valid_to", "version")
    chosen = {e: written(periods(versions(spark, landing, raw[e], e)), f"history-{e}") for e in RESOURCES}
    run_together([lambda e=e: whole_rows(spark, landing, raw[e], e, chosen[e], repos, period).write.parquet(f"{root}/{e}")
                  for e in chosen])
    reports = [df.select(F.lit(e).alias("entity"), F.col("record_id").cast("string").alias("record_key"), *period)
               for e, df in chosen.items()]
    return reports[0].unionAll(reports[1]).unionAll(reports[2])
