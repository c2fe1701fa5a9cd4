"""Groups of equal documents match the reference SQL beside the operator."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from repotide.llm import exact_dedup


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_match_reference_sql(spark, data_root, scale):
    path = data_root / scale / "documents.parquet"
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    expected = connection.execute(Path(exact_dedup.__file__).with_suffix(".sql").read_text()).fetchall()
    found = exact_dedup.exact_groups(spark.read.parquet(str(path)))
    found = found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
