"""Exact de-duplication by sorting documents on their content.

The normalised texts are range-partitioned by sampled splitters and sorted outside memory, which places equal texts next
to each other; neighbours are then compared in full and each run of equal texts is reduced to its smallest id and its size.

Splitters are taken from a short sort key (the first characters and a hash of the text) so that long texts are not sampled
to the driver. The key ends in one of `PIECES` numbers drawn from the id. It keeps equal texts next to each other, but lets
a splitter fall inside a group of very many copies; the pieces of such a group meet again by their digest, one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.llm.tables import stored

PIECES = 256
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: str) -> Column:
    """The text with every run of white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Which document stays of each group of equal texts.

    Takes `doc_id` and `text`; other columns are ignored. Returns one row per input row: doc_id, keep_id (the smallest id
    of the group), group_size, kept and text_sha256 (of the normalised text in UTF-8). Null texts count as empty and form
    one group with the empty texts. Rows that repeat an id and a text share their verdict. A null doc_id never stays if
    the group has another.
    """
    docs = docs.select("doc_id", normalised("text").alias("content"))
    digest = F.sha2("content", 256).alias("text_sha256")
    sort_key = ["head", "hash", "piece"]
    run = Window.partitionBy(*sort_key, "content")
    runs = (docs.select("doc_id", "content", F.substring("content", 1, 16).alias("head"), F.xxhash64("content").alias("hash"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(PIECES)).alias("piece"))
            .repartitionByRange(*sort_key)
            .select(digest, F.min("doc_id").over(run).alias("first_id"), F.count("*").over(run).alias("copies"),
                    F.row_number().over(run.orderBy("doc_id")).alias("place"))
            .where("place = 1"))
    # Kept as a table so that the join deals out both of its sides, and Spark can split a group of very many copies.
    groups = stored(runs.groupBy("text_sha256").agg(F.min("first_id").alias("keep_id"), F.sum("copies").alias("group_size")),
                    "equal-texts")
    return docs.select("doc_id", digest).join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
