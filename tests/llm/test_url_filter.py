"""Verdicts on web addresses: site rules, strict and soft terms, word boundaries and odd rows. All addresses are made up."""

from __future__ import annotations

import pytest

from repotide.llm.url_filter import SOFT, STRICT, judged_urls

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/")]
CASES = [
    ("https://www.Example.ORG/es/1?a=b", "www.example.org", "/es/1", "example.org/es/", "block"),
    ("https://example.org/fr/casino", "example.org", "/fr/casino", "org/", "allow"),
    ("https://example.org", "example.org", "", None, "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://big-casino.example.net/", "big-casino.example.net", "/", None, "block"),
    ("http://casinos24.example.net/", "casinos24.example.net", "/", None, "block"),
    ("http://occasino.example.net/", "occasino.example.net", "/", None, "allow"),
    ("http://essex.example.net/adultery", "essex.example.net", "/adultery", None, "allow"),
    ("http://example.net/free/Pills", "example.net", "/free/Pills", None, "block"),
    ("http://example.net/free/free", "example.net", "/free/free", None, "allow"),
    ("http://example.net/a%20casino%20b", "example.net", "/a%20casino%20b", None, "block"),
    ("http://example.net/?q=casino#casino", "example.net", "/", None, "allow"),
    ("http://example.net?u=http://casino/", "example.net", "", None, "allow"),
    ("example.com/de/", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ("http://example.net/" + "a/" * 500_000 + "casino", "example.net", "/" + "a/" * 500_000 + "casino", None, "block"),
]


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, case[0], "x", "y") for i, case in enumerate(CASES)],
                                  "page_id long, url string, host string, verdict string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged_urls(pages, RULES).collect()}
    assert found == {i: case[1:] for i, case in enumerate(CASES)}


def test_one_strict_term_or_two_soft_ones(spark):
    addresses = [f"http://example.net/{term}" for term in [*STRICT, *SOFT]] + [f"http://{a}-{b}.net" for a, b in zip(SOFT, SOFT[1:])]
    pages = spark.createDataFrame(list(enumerate(addresses)) * 2 + [(None, addresses[0])], "page_id long, url string")
    blocked = [r["page_id"] for r in judged_urls(pages).where("verdict = 'block'").collect()]
    expected = [*range(len(STRICT)), *range(len(STRICT) + len(SOFT), len(addresses))]
    assert sorted(i for i in blocked if i is not None) == sorted(expected * 2) and None in blocked


@pytest.mark.parametrize("vocabulary", [{}, {"Pear": 2}])
def test_own_vocabulary_and_empty_table(spark, tmp_path, vocabulary):
    pages = spark.createDataFrame([(1, "http://pear.net"), (2, "http://casino.net")], "page_id long, url string")
    assert [r["page_id"] for r in judged_urls(pages, (), vocabulary).where("verdict = 'block'").collect()] == [1] * len(vocabulary)
    pages.limit(0).write.parquet(f"{tmp_path}/pages")
    assert judged_urls(spark.read.parquet(f"{tmp_path}/pages"), RULES, vocabulary).count() == 0
