"""The corpus pipeline on tables without rows, and on rows with nulls and repetitions that are made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, `a.b` string"
WORDS = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
ODD = [(1, WORDS, "en", "a", "x"), (2, WORDS, None, "a", None), (3, None, "en", None, "x"), (4, "", None, None, None),
       (5, "123 456", "en", "b", "x"), (6, WORDS[::-1], None, None, None), (6, WORDS[::-1], None, None, None),
       (None, None, None, None, None)]


@pytest.mark.parametrize(("rows", "kept"), [([], set()), (ODD, {1, 6})])
def test_stages_take_nulls_repeated_rows_and_empty_tables(spark, tmp_path, rows, kept):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    corpus = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in corpus} <= kept
    assert bool(corpus) == bool(rows)
