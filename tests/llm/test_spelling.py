"""Spelling variants against a comparison of all pairs of words. The texts are random letters."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from repotide.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[start + 1:] == b[start + 1:] if len(a) == len(b) else a[start:] == b[start + 1:])


def _expected(texts):
    lower = (re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for text in texts)
    counts = Counter(word for text in lower for word in re.findall("[A-Za-zÀ-ÿ]+", text))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {a: [b for b in counts if _near(a, b)] for a in counts}
    best = {a: min(near[a], key=lambda b: (-counts[b], b), default=None) for a in counts}
    forms = {a: b if b and counts[b] >= 2 * counts[a] else None for a, b in best.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(a, forms[a], root(a), counts[a], len(near[a]), counts.get(forms[a])) for a in counts}


def _texts():
    choose = random.Random(3)
    words = ["".join(choose.choices("abÉß", [5, 3, 1, 1], k=choose.randint(4, 9))) for _ in range(250)]
    texts = [" ".join(choose.choices(words, [1 / (i + 1) for i in range(250)], k=400)) for _ in range(12)]
    return texts + texts[:2] + [None, "", "12 ,;", "AbAbA×b÷ ababa_ababa", "a" * 3_000_000, "ababab " * 200_000]


@pytest.mark.parametrize("frequent", [0, 5, 50])
def test_variants_match_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    texts = _texts()
    docs = spark.createDataFrame([(text, "x", 0) for text in texts], "text string, word string, n long")
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == _expected(texts)


def test_near_words_always_share_an_indexed_gram():
    choose = random.Random(4)
    words = ["".join(choose.choices("abc", k=choose.randint(5, 8))) for _ in range(300)]
    counts = Counter(f"^{w}$"[i:i + size] for w in words for size in (1, 2, 3, 4) for i in range(len(w) + 3 - size))
    for limit in (0, 10, 40, 10_000):
        indexed = {w: spelling.indexed_grams(w, counts, limit) for w in words}
        assert all(indexed[a] & indexed[b] for a in words for b in words if _near(a, b))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "text string").write.parquet(f"{tmp_path}/docs")
    assert spelling.spelling_variants(spark.read.parquet(f"{tmp_path}/docs")).count() == 0
