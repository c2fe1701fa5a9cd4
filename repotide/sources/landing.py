"""Landed API responses: reading, classification and record scanning.

A landed response is one REST request of a collection run, with its HTTP status and raw body. Everything
downstream starts here:

* `read_responses` reads the landing with an explicit schema and removes exact copies (files delivered twice).
  Literal filters on `resource` and `stage` reach the Parquet scan, so a job that needs only commit pages never
  reads user pages.
* `classify` decides whether a response carries records (`ok`), is a normal "nothing here" (`empty`: 404, 409,
  451 or `[]`), or failed (`error`: other statuses, transport failures, bodies that do not parse or have the
  wrong shape). Errors are a rejects output, never silently dropped.
* `scan_records` turns ok bodies into one row per record, keeping the request context and the record's position
  in the API's listing (`ordinal`), because listing order is data: quotas and "first k" rules rank on it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from repotide.schemas import RESPONSE_SCHEMA
from repotide.session import written

EMPTY_STATUSES = (404, 409, 451)
CONTEXT_COLUMNS = ["run_id", "stage", "resource", "login", "repo_name", "page", "per_page", "fetched_at",
                   "landed_at"]
#: Where a row of a Parquet table lies.
PLACE = ["_file", "_row"]


def read_responses(spark: SparkSession, path: str, resources: Iterable[str] | None = None,
                   stages: Iterable[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Landed responses with exact copies removed, optionally restricted to some resources and stages.

    Copies are told by digests and named by their places in Parquet files, so no body is shuffled as long as the list of
    surplus copies is small enough for Spark to broadcast. Rows of other formats have no places; they are compared whole.
    """
    landed = landed_copies(spark, path, resources, stages, fmt)
    if fmt != "parquet":
        return landed.dropDuplicates()
    rows = located(landed)
    digests = rows.withColumn("digest", F.sha2("body", 256)).drop("body")
    copies = Window.partitionBy([c for c in digests.columns if c not in PLACE]).orderBy(*PLACE)
    surplus = digests.select(*PLACE, F.row_number().over(copies).alias("copy")).where("copy > 1").drop("copy")
    return rows.join(written(surplus, "surplus-copies"), PLACE, "left_anti").drop(*PLACE)


def located(table: DataFrame) -> DataFrame:
    """Rows of a Parquet table with their places: the file (`_file`) and the row in it (`_row`)."""
    return table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def landed_copies(spark: SparkSession, path: str, resources: Iterable[str] | None = None,
                  stages: Iterable[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Landed responses as they lie there, exact copies included."""
    df = spark.read.schema(RESPONSE_SCHEMA).format(fmt).load(path)
    if resources is not None:
        df = df.where(F.col("resource").isin(list(resources)))
    if stages is not None:
        df = df.where(F.col("stage").isin(list(stages)))
    return df


def _is_user(resource: Column) -> Column:
    return resource == F.lit("user")


def classify(responses: DataFrame) -> DataFrame:
    """Add `outcome` (ok, empty, error) and `n_records` (array length; 1 for a user object; 0 empty; NULL error)."""
    status, body, resource = F.col("status"), F.col("body"), F.col("resource")
    array_len = F.json_array_length(body)
    is_object = F.json_object_keys(body).isNotNull()
    ok = (status == 200) & F.when(_is_user(resource), is_object).otherwise(array_len > 0)
    outcome = (F.when(status.isin(*EMPTY_STATUSES), F.lit("empty"))
               .when((status == 200) & (array_len == 0), F.lit("empty"))
               .when(F.coalesce(ok, F.lit(False)), F.lit("ok"))
               .otherwise(F.lit("error")))
    return (responses.withColumn("outcome", outcome)
            .withColumn("n_records", F.when(F.col("outcome") == "ok",
                                            F.when(_is_user(resource), F.lit(1)).otherwise(array_len))
                        .when(F.col("outcome") == "empty", F.lit(0)).cast("int")))


def ok_pages(responses: DataFrame) -> DataFrame:
    """Responses classified ok, with `n_records`."""
    return classify(responses).where(F.col("outcome") == "ok")


def rejects(responses: DataFrame) -> DataFrame:
    """Responses classified as errors, the rejects output of every load."""
    return classify(responses).where(F.col("outcome") == "error")


def _ordinal(pos: Column) -> Column:
    return ((F.col("page") - 1) * F.col("per_page") + pos + 1).cast("int")


def scan_records(pages: DataFrame, payload: StructType | None = None) -> DataFrame:
    """One row per record of ok pages: the request context, `ordinal` and the record.

    With no `payload` schema the record is its JSON text (`record`). With one, the body is parsed once straight
    into typed structs (`rec`), which is what the flatteners use. A user detail is one object with ordinal 1.
    """
    user = _is_user(F.col("resource"))
    if payload is None:
        elements = F.from_json("body", "array<string>")
        single = F.array(F.col("body"))
        out = "record"
    else:
        elements = F.from_json("body", ArrayType(payload))
        single = F.array(F.from_json("body", payload))
        out = "rec"
    exploded = pages.select(*CONTEXT_COLUMNS, F.posexplode(F.when(user, single).otherwise(elements))
                            .alias("pos", out))
    return exploded.select(*CONTEXT_COLUMNS,
                           F.when(user, F.lit(1)).otherwise(_ordinal(F.col("pos"))).alias("ordinal"), out)


def read_page_outcomes(spark: SparkSession, path: str, resources: Iterable[str] | None = None,
                       stages: Iterable[str] | None = None) -> DataFrame:
    """Classified responses without their bodies, exact copies removed; digests tell copies, so no body is shuffled."""
    pages = classify(landed_copies(spark, path, resources, stages)).withColumn("digest", F.sha2("body", 256)).drop("body")
    return pages.dropDuplicates().drop("digest")


def field_pages(responses: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Classified responses with some fields (name -> JSON path, as text) of each record in `found` instead of the body.

    Exact copies are removed after that; digests tell them, so no body is shuffled.
    """
    return (classify(responses).select(*CONTEXT_COLUMNS, "outcome", "n_records", F.sha2("body", 256).alias("digest"),
                                       _found(fields).alias("found")).dropDuplicates().drop("digest"))


def _record_texts() -> Column:
    return F.when(_is_user(F.col("resource")), F.array("body")).otherwise(F.from_json("body", "array<string>"))


def _found(fields: dict[str, str]) -> Column:
    return F.transform(_record_texts(),
                       lambda r: F.struct(*[F.get_json_object(r, p).alias(name) for name, p in fields.items()]))


def page_fields(pages: DataFrame) -> DataFrame:
    """One row per record of ok pages from `field_pages`: the request context, `ordinal` and the fields."""
    return pages.select(*CONTEXT_COLUMNS, F.posexplode("found").alias("pos", "fields")).select(
        *CONTEXT_COLUMNS, F.when(_is_user(F.col("resource")), 1).otherwise(_ordinal(F.col("pos"))).alias("ordinal"), "fields.*")


def read_record_fields(spark: SparkSession, path: str, fields: dict[str, str], resources: Iterable[str] | None = None,
                       stages: Iterable[str] | None = None) -> DataFrame:
    """Request context, `ordinal` and some fields (name -> JSON path, as text) of every record of ok pages."""
    return page_fields(field_pages(landed_copies(spark, path, resources, stages), fields).where(F.col("outcome") == "ok"))


def located_fields(spark: SparkSession, path: str, fields: dict[str, str], resources: Iterable[str]) -> DataFrame:
    """Some fields (name -> JSON path, as text) of every record of ok pages, copies included, and where the record lies.

    Its place is that of its page and its position there (`_position`). With `located_records`, a job can choose records by
    these narrow rows and read only the chosen ones whole.
    """
    pages = classify(located(landed_copies(spark, path, resources))).where(F.col("outcome") == "ok")
    return pages.select(*CONTEXT_COLUMNS, *PLACE, F.posexplode(_found(fields)).alias("_position", "fields")).select(
        *CONTEXT_COLUMNS, *PLACE, "_position", "fields.*")


def located_records(spark: SparkSession, path: str, chosen: DataFrame, resources: Iterable[str]) -> DataFrame:
    """The JSON text (`record`) of the records whose places `chosen` lists, with its further columns."""
    pages = located(landed_copies(spark, path, resources))
    records = pages.select(*PLACE, F.posexplode(_record_texts()).alias("_position", "record"))
    return records.join(chosen, [*PLACE, "_position"])
