"""Each corpus operator applied to its whole table: functions of (spark, data_dir) that return a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotide.llm import (decontaminate, exact_dedup, hash_tree, jaccard_join, language_id, license_scan, main_text, mixing,
                          quality, url_filter, warc)
from repotide.llm.tables import read_table

#: Sites that are allowed or blocked whatever their addresses say.
SITE_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
              ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.main_texts(read_table(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.license_notices(read_table(spark, data_dir, "documents"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of each group of equal documents stays."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix takes from every document."""
    return mixing.mixture(read_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and list what they hold."""
    return warc.archived_pages(read_table(spark, data_dir, "pages"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return decontaminate.benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document."""
    return language_id.languages(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return hash_tree.sharded(read_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document."""
    return quality.document_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which web pages to keep by their address."""
    return url_filter.judged_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
