"""Turn a table of documents into a sharded training corpus.

Each stage takes what the one before it kept, is written as Parquet and read again, so a run that loses executors repeats
the current stage at most. All stages but the last return the columns of `documents`. Every stage takes nulls in any column,
repeated rows and empty tables; what it does with them is said below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotide.llm.decontaminate import without_benchmark
from repotide.llm.hash_tree import sharded
from repotide.llm.jaccard_join import one_of_each_group
from repotide.llm.language_id import with_known_language
from repotide.llm.mixing import mixed_documents
from repotide.llm.tables import corpus_session, read_table, stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language, as those with null or empty texts are, and fill in missing labels."""
    corpus_session(spark)
    return with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Rows without a doc_id stay; those that repeat one share its fate."""
    corpus_session(spark)
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark; if it has no texts, all stay."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights. Null is a source of its own."""
    corpus_session(spark)
    return mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and its slot there. Rows that repeat an id share a shard and have slots of their own."""
    corpus_session(spark)
    return sharded(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in `data_dir`: one row per document of the corpus, with its shard."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
