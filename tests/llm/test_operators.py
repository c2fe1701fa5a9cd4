"""Corpus operators against brute-force versions on small made-up tables with nulls, repeats, empty and long texts."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from repotide.llm import (decontaminate, exact_dedup, hash_tree, jaccard_join, language_id, license_scan, main_text, mixing,
                          quality, warc)
from repotide.llm.license_rules import LICENCE_TEXTS, LICENCES
from repotide.llm.page_tree import PageTree

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS)
DOCS = [
    (1, LONG, "en", "a"), (2, LONG.replace("w200 ", "x "), "en", "a"), (3, LONG.upper().replace(" ", " \t"), "en", None),
    (4, " ".join(WORDS[:200]), "en", "b"), (5, None, None, None), (6, "", "de", "b"), (7, "  ", None, "b"),
    (8, "one two", "en", "c"), (9, "ONE  two", "en", "c"), (10, "été à la plage " * 30, "fr", "c"),
    (11, "Licensed under the MIT License. " + LONG * 5, "en", "a"), (12, "123 456", "en", "a"),
]
COLUMNS = "doc_id long, text string, lang string, source string, kept string, root long"


@pytest.fixture(scope="module")
def docs(spark):
    """The documents, with further columns named like some that the operators return."""
    return spark.createDataFrame([(*row, "x", 0) for row in DOCS], COLUMNS)


def _by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_groups_match_all_pairs(docs):
    sets = {row[0]: _shingles(row[1]) for row in DOCS}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = _by_id(jaccard_join.similar_groups(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = {r["doc_id"] for r in jaccard_join.one_of_each_group(docs).collect()}
    assert kept == {i for i in sets if group[i] == i}


def test_similar_groups_where_many_share_a_passage(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MEETING_ROWS", 5)
    texts = []
    for n in range(30):
        own = WORDS[:200] + [f"own{n}-{k}" for k in range(150)]
        texts += [" ".join(own), " ".join(own[:-20] + [f"end{n}"])]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _by_id(jaccard_join.similar_groups(made))
    assert {i: r["component_id"] for i, r in found.items()} == {i: i - i % 2 for i in range(60)}


def _made_sets(count, own, shared):
    """Random token sets of which each two have `shared` tokens in common."""
    random_numbers = np.random.default_rng(7)
    common = random_numbers.integers(0, 1 << 63, shared, dtype=np.uint64)
    return [np.concatenate((common, random_numbers.integers(0, 1 << 63, own, dtype=np.uint64))) for _ in range(count)]


@pytest.mark.parametrize(("own", "shared"), [(3000, 0), (375, 1125), (75, 225), (5000, 15000)])
def test_trees_drop_sets_that_are_not_similar_enough(own, shared):
    bits = jaccard_join._tree_bits(own + shared)
    sets = _made_sets(300, own, shared)
    sets += [np.concatenate((sets[0][:-10], sets[1][-10:]))]
    tree = jaccard_join.SignatureTree(np.arange(301), np.array([len(s) for s in sets]), np.arange(301),
                                      np.stack([jaccard_join._bitmap(s, bits) for s in sets]))
    found = {tuple(sorted(pair)) for left, right in tree.pairs(tree) for pair in zip(left.tolist(), right.tolist(), strict=True)}
    assert (0, 300) in found and len(found) < 450


def test_sets_of_different_length_are_compared():
    tokens = _made_sets(1, 1365, 0)[0]
    assert jaccard_join._tree_bits(1365) == 4096 and jaccard_join._tree_bits(1366) == 8192
    longer = np.concatenate((tokens, _made_sets(1, 0, 300)[0]))
    folded = jaccard_join._folded(jaccard_join._bitmap(longer, 8192)[None], 64)
    assert (folded[0] == jaccard_join._bitmap(longer, 4096)).all()


def test_similar_groups_of_long_templated_pages_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MEETING_ROWS", 20)
    numbers = random.Random(3)
    template = [f"t{k}" for k in range(1100)]
    texts = []
    for n in range(90):
        own = [f"own{n // 3}-{k}" for k in range(numbers.randrange(300, 420))]
        texts.append(" ".join(template + own + [f"end{n}-{k}" for k in range(numbers.randrange(0, 300))]))
    sets = [_shingles(text) for text in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = _by_id(jaccard_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["component_id"] for i in range(len(sets))] == group and len(set(group)) > 10


def test_exact_groups(docs):
    same = {}
    for i, text, *_ in DOCS:
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    found = _by_id(exact_dedup.exact_groups(docs))
    for text, members in same.items():
        for i in members:
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (members[0], len(members), i == members[0])
            assert found[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_mixture_reaches_targets_and_repeats_rows(docs):
    rows = mixing.mixture(docs).collect()
    assert [r["size"] for r in sorted(rows, key=lambda r: r["doc_id"])] == [len((t or "").split()) for _, t, *_ in DOCS]
    assert sum({r["source_size"]: r["target"] for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"] + 1e-6 for r in rows)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mixture(docs.repartition(5)).collect()), key=str)
    taken = {}
    for r in rows:
        taken[r["source_size"], r["target"]] = taken.get((r["source_size"], r["target"]), 0) + r["taken"]
    assert all(abs(words - target) <= max(r["size"] for r in rows) / 2 for (_, target), words in taken.items())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    times = {r["doc_id"]: r["taken"] // r["size"] for r in rows if r["size"]}
    copies = [r["doc_id"] for r in mixed.collect()]
    assert all(copies.count(i) == n for i, n in times.items())


def test_short_documents_are_more_likely_in_the_mix(spark):
    made = spark.range(4000).selectExpr("id doc_id", "if(id % 2 = 0, repeat('word ', 400), repeat('word ', 4)) text",
                                        "if(id % 4 < 2, 'a', 'b') source")
    rows = [r for r in mixing.mixture(made).collect() if r["target"] < r["source_size"]]
    chosen = {size: sum(r["taken"] > 0 for r in rows if r["size"] == size) / 1000 for size in (4, 400)}
    assert chosen[4] > chosen[400] + 0.1
    assert sum(r["taken"] for r in rows) == pytest.approx(rows[0]["target"], rel=0.01)


def test_shards_are_gapless_and_growth_moves_rows_to_the_new_shard_only(spark, docs):
    rows = hash_tree.sharded(spark.range(3000).selectExpr("id doc_id", "cast(id as string) text").unionByName(
        docs.select("doc_id", "text"))).collect()
    slots = {}
    for r in rows:
        assert r["grown_shard"] in (r["shard"], 24)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 2 * min(map(len, slots.values()))
    text = next(r for r in rows if r["text_crc32"] == zlib.crc32(b"2999"))
    assert text["size"] == 12


@pytest.mark.parametrize("shards", [24, 25])
def test_one_more_shard_is_the_grown_shard(spark, shards):
    made = spark.range(500).selectExpr("id doc_id", "'x' text")
    now, later = (_by_id(hash_tree.sharded(made, n)) for n in (shards, shards + 1))
    assert all(now[i]["grown_shard"] == later[i]["shard"] in (now[i]["shard"], shards) for i in now)


def test_license_notices(spark, docs):
    found = _by_id(license_scan.license_notices(docs))
    assert (found[11]["n_base"], found[11]["first_word"], found[11]["labels"]) == (1, 1, "mit")
    assert (found[5]["n_words"], found[5]["labels"], found[5]["first_word"]) == (0, "", None)
    made = spark.createDataFrame([(1, "CC-BY/NC cc by nc; Apache License, Version 2.0"), (2, "GNU General Public License v3"),
                                  (3, "a cc by ncx licence")], "doc_id long, text string")
    found = _by_id(license_scan.license_notices(made))
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (3, 0, 6)
    assert found[1]["base_labels"] == "apache-2,cc-by-nc"
    assert (found[2]["labels"], found[2]["n_base"]) == ("gpl-3", 0)
    assert found[3]["base_labels"] == ""


def _wordings(pattern):
    """The texts that a licence's pattern stands for, with one character for each class of characters."""
    part = re.search(r"\(\?:([^()]*)\)(\??)", pattern) or re.search(r"(\\?[^()])(\?)", pattern)
    if not part:
        return {re.sub(r"\[(.)[^]]*\]", r"\1", pattern.replace(r"\w+", "atives").replace(r"\d", "2"))}
    options = part[1].split("|") + [""] * bool(part[2])
    return {text for o in options for text in _wordings(pattern[:part.start()] + o + pattern[part.end():])}


def test_every_wording_of_a_licence_is_found(spark):
    texts = [(label, text) for label, _, name, short in LICENCES
             for text in _wordings(name) | {f"SPDX-License-Identifier: {i}" for i in _wordings(short)}]
    made = spark.createDataFrame([(n, text.upper()) for n, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = _by_id(license_scan.license_notices(made))
    assert [t for n, t in enumerate(texts) if t[0] not in found[n]["labels"].split(",")] == []


NOTICES = [
    ("Licensed under Apache 2.0", "apache-2"), ("BSD 3-Clause License", "bsd-3"), ("Released under the MIT licence", "mit"),
    ("Released under MPL-2.0.", "mpl-2"), ("distributed under the terms of the ISC", "isc"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2", "gpl-2"),
    ("A permission to use the underground car park", ""), ("Apache 2.4 server", ""),
]


def test_common_notices_and_licence_texts(spark):
    texts = NOTICES + [(text, label) for label, _, pattern in LICENCE_TEXTS for text in _wordings(pattern)]
    found = _by_id(license_scan.license_notices(spark.createDataFrame([(n, t) for n, (t, _) in enumerate(texts)], "doc_id long, text string")))
    assert [t for n, t in enumerate(texts) if t[1] not in found[n]["labels"].split(",")] == []


def test_a_notice_within_a_better_one_does_not_count(spark):
    made = spark.createDataFrame([(1, "Licensed under the Apache License, Version 1.1 and the MIT License"),
                                  (2, "GNU Lesser General Public License, version 2.1")], "doc_id long, text string")
    found = _by_id(license_scan.license_notices(made))
    assert "apache-1.1" in found[1]["labels"] and "mit" in found[1]["labels"] and "lgpl-2.1" in found[2]["labels"]


def test_fixed_phrases_match_a_plain_scan(spark, data_root):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    documents = spark.read.parquet(str(data_root / "odd/documents.parquet"))
    found = {(r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"])
             for r in license_scan.license_notices(documents).collect()}
    expected = set()
    for row in documents.select("doc_id", "text").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or ""))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        expected.add((row["doc_id"], len(words), len(places), min(starts, default=None), max(starts, default=None),
                      ",".join(sorted({label for _, label in places}))))
    assert found == expected


def test_every_keyword_of_a_licence_occurs_in_a_wording():
    for label, keywords, name, short in LICENCES:
        words = {word for text in _wordings(name) | _wordings(short) for word in text.split()}
        assert set(keywords.split("|")) <= words | {"noderivs", "llama3"}, label  # of a class of characters one is tried


def test_benchmark_passages_are_found_with_replaced_words(spark, docs):
    item = WORDS[100:130]
    changed = [w if k not in (5, 17) else "other" for k, w in enumerate(item)]
    made = spark.createDataFrame([(1, "start " + " ".join(changed).upper() + " end"), (2, " ".join(WORDS[100:112])), (3, None),
                                  (4, " ".join(reversed(item)))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "w1 w2")], "item_id long, text string")
    rows = decontaminate.benchmark_overlaps(made, benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["equal_words"]) for r in rows] == [(1, 7, 28)]
    assert {r["doc_id"] for r in decontaminate.without_benchmark(made, benchmark).collect()} == {2, 3, 4}
    assert decontaminate.without_benchmark(docs, benchmark.limit(0)).count() == len(DOCS)


@pytest.mark.parametrize("size", range(1, 16))
def test_short_benchmark_texts_are_found(size):
    item = WORDS[:size]
    index = decontaminate.BenchmarkIndex(pa.array([7]), pa.array([" ".join(item)]))
    changed = [" ".join(["start", *item[:k], "other", *item[k + 1:], "end"]) for k in range(size)]
    found = index.find(pa.array([" ".join(item), f"start {' '.join(item)} end", *changed]))
    whole, inside = (0, 0, 0, size, 1), (1, 0, 1, size, 1)
    if size < 8:
        assert found == [whole]
    else:
        assert {whole, inside} < set(found) and {row[0] for row in found} == set(range(size + 2))


def _differ_little(item, text):
    """Whether a window of the item occurs in the text with few other words, by trying all places."""
    size = min(13, len(item))
    allowed = 2 if size == 13 else 1
    return size >= 8 and any(sum(a != b for a, b in zip(item[i:i + size], text[j:j + size], strict=True)) <= allowed
                             for i in range(len(item) - size + 1) for j in range(len(text) - size + 1))


@pytest.mark.parametrize("prompt", [5, 8, 11, 20])
def test_texts_with_a_shared_instruction_match_a_comparison_of_all_windows(prompt):
    numbers = random.Random(prompt)
    asked = [[*WORDS[:prompt], *numbers.choices(WORDS[100:130], k=numbers.randrange(2, 14))] for _ in range(60)]
    texts = []
    for _ in range(150):
        text = numbers.choices(WORDS[100:130], k=5) + numbers.choice(asked) + numbers.choices(WORDS[100:130], k=5)
        for place in numbers.sample(range(5, len(text) - 5), numbers.randrange(0, 4)):
            text[place] = "other"
        texts.append(text[numbers.randrange(0, 8):])
    index = decontaminate.BenchmarkIndex(pa.array(range(60)), pa.array([" ".join(a) for a in asked]))
    found = index.find(pa.array([" ".join(t) for t in texts]))
    matching = {t: {i for i, item in enumerate(asked) if _differ_little(item, text)} for t, text in enumerate(texts)}
    assert {t for t, *_ in found} == {t for t, items in matching.items() if items}
    assert all(i in matching[t] for t, i, *_ in found)


@pytest.mark.parametrize("pairs", [10, 1 << 18])
@pytest.mark.parametrize("prompt", [0, 5, 8, 11, 20])
def test_every_item_that_a_text_contains_is_linked(monkeypatch, prompt, pairs):
    monkeypatch.setattr(decontaminate, "_PAIRS", pairs)
    monkeypatch.setattr(decontaminate, "_PAIRED_WORDS", 8 * pairs)
    numbers = random.Random(prompt)
    asked = [[*WORDS[:prompt], *numbers.choices(WORDS[100:130], k=numbers.randrange(2, 24))] for _ in range(60)]
    texts = [numbers.choices(WORDS[100:130], k=5) + numbers.choice(asked) + numbers.choice(asked) for _ in range(100)]
    for text in texts:
        text[numbers.randrange(len(text))] = text[numbers.randrange(len(text))] = "other"
    texts += [[], *asked[:20]]
    index = decontaminate.BenchmarkIndex(pa.array(range(60)), pa.array([" ".join(a) for a in asked]), float("inf"))
    found = [row for rows in index.links(pa.array([" ".join(t) for t in texts])) for row in rows.T.tolist()]
    assert sorted((t, i) for t, i, *_ in found) == [(t, i) for t, text in enumerate(texts) for i, item in enumerate(asked)
                                                    if _differ_little(item, text) or (len(item) < 8 and item == text)]


def test_documents_are_linked_with_all_items_that_share_an_instruction(spark):
    asked = [(i, " ".join([*WORDS[:11], f"a{i}", f"b{i}"])) for i in range(40)]
    made = spark.createDataFrame([(1, " ".join(["x", *WORDS[:11], "y", "z"])), (2, asked[7][1])], "doc_id long, text string")
    rows = decontaminate.benchmark_overlaps(made, spark.createDataFrame(asked * 2, "item_id long, text string")).collect()
    assert sorted(map(tuple, rows)) == [(1, i, 1, 11, 80) for i in range(40)] + [
        (2, i, 0, *((13, 2) if i == 7 else (11, 78))) for i in range(40)]


def test_an_instruction_of_many_items_is_reported_once():
    asked = [" ".join([*WORDS[:11], f"a{i}", f"b{i}", *(f"c{i}x{k}" for k in range(20))]) for i in range(3000)]
    index = decontaminate.BenchmarkIndex(pa.array(range(3000)), pa.array(asked))
    found = index.find(pa.array([" ".join(["x", *WORDS[:11], "y", "z"]), asked[1234]] * 50))
    assert [row[1:] for row in sorted(found)] == [(0, 1, 11, 3000), (1234, 0, 33, 1)] * 50


def test_languages_of_held_out_documents(spark, data_root):
    documents = spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
    labels = {r["doc_id"]: r["lang"] for r in documents.select("doc_id", "lang").collect()}
    rows = [r for r in language_id.languages(documents).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == labels[r["doc_id"]] for r in rows) > 0.97 * len(rows)


def test_languages_are_told_apart_however_many_letters_there_are():
    draw = random.Random(1)
    alphabets = {f"script{k}": [chr(start + i) for i in range(25)]
                 for k, start in enumerate((0x61, 0x3B1, 0x430, 0x561, 0x5D0, 0x10D0, 0x1200, 0x0E01))}
    alphabets |= {"signs1": [chr(0x4E00 + 2 * i) for i in range(2000)], "signs2": [chr(0x4E01 + 2 * i) for i in range(2000)]}

    def text(name, size):
        return "".join(draw.choices(alphabets[name], k=size))

    parser = language_id.CrossParser({name: text(name, 16_000) for name in alphabets})
    names = [name for name in alphabets for _ in range(20)]
    assert parser.predict([text(name, 200) for name in names])[0] == names


def test_all_drawn_texts_of_a_language_give_their_part():
    size = language_id.SAMPLE_CHARACTERS
    for texts in ([c * size for c in "abcde"], [chr(0x4E00 + i) * 900 for i in range(200)], ["a" * size, "b", "c" * size]):
        sample = language_id._sample(texts)
        assert len(sample) == size and set("".join(texts)) == set(sample) - {" "}


def test_texts_without_letters_have_no_language(docs):
    found = _by_id(language_id.languages(docs))
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {5, 6, 7, 12}
    assert {r["doc_id"] for r in language_id.with_known_language(docs).collect()} == {i for i, *_ in DOCS} - {5, 6, 7, 12}


def test_missing_languages_are_filled_in(spark, docs):
    made = docs.unionByName(docs.selectExpr("doc_id + 100 doc_id", "text", "cast(null as string) lang", "source", "kept", "root"))
    found = _by_id(language_id.with_known_language(made))
    assert {i: found[i]["lang"] for i in (1, 10, 110)} == {1: "en", 10: "fr", 110: "fr"}
    unlabelled = made.where("doc_id > 100")
    assert {r["doc_id"]: r["lang"] for r in language_id.with_known_language(unlabelled).collect()} == {
        i + 100: None for i, *_ in DOCS if i not in (5, 6, 7, 12)}


def test_quality_of_labelled_documents(spark, data_root, docs):
    folder = data_root / "sf0.01"
    documents, labels = (spark.read.parquet(str(folder / f"{t}.parquet")) for t in ("documents", "labels"))
    found = _by_id(quality.document_quality(documents, labels))
    known = [r for r in labels.collect() if r["quality"] is not None]
    assert sum(found[r["doc_id"]]["kept"] == bool(r["quality"]) for r in known) > 0.95 * len(known)
    unlabelled = quality.document_quality(docs, labels.limit(0)).collect()
    assert len(unlabelled) == len(DOCS) and all(r["score"] == pytest.approx(0.5) for r in unlabelled)


def test_sections_are_shrunk_toward_their_site_and_not_by_their_own_text(spark, data_root):
    folder = data_root / "sf0.01"
    labels = spark.read.parquet(str(folder / "labels.parquet"))
    known = spark.read.parquet(str(folder / "documents.parquet")).join(labels, "doc_id").where("quality IS NOT NULL")
    # Two sites of good and of poor texts; each also has a section with a single text of the other kind.
    made = known.selectExpr("doc_id", "text", "if((quality = 1) = (doc_id % 40 != 0), 'good', 'poor') source",
                            "if(doc_id % 40 = 0, concat('s', doc_id), 'main') lang", "quality")
    rows = quality.document_quality(made, labels).join(made.select("doc_id", "source", "lang", "quality"), "doc_id").collect()
    site = {r["source"]: r["site_share"] for r in rows}
    assert site["good"] > site["poor"] + 0.3
    for r in rows:
        if r["lang"] != "main":  # alone in its section, it is held against its site
            prior = np.log(r["score"] / (1 - r["score"])) - r["evidence"] if 0 < r["score"] < 1 else None
            assert prior is None or (prior > 0) == (r["source"] == "good")


def test_main_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
    <div class="ad">Buy this now.</div><article><h1>A &amp; B</h1><p><b>First
    part.<br><p>Second part, which is a little longer.</article><section class="comments"><p>Nice one, thanks.</section>
    <footer>2020</footer><script>var p = "</p>";</script></body></html>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in main_text.main_texts(pages).collect()}
    assert found[1]["text"] == "A & B\nFirst part.\nSecond part, which is a little longer."
    assert found[1]["n_chars"] == len(found[1]["text"]) and found[2]["text"] == found[3]["text"] == ""


@pytest.mark.parametrize("start", ["<h1>A</h1><p>Text", "<b>A</b><p>Text", "A<p>Text", "<body>A<p>Text", "</head>A<p>Text"])
def test_a_head_ends_where_the_content_begins(start):
    head = "<html><head>\n<meta charset=utf-8><title>T</title>\n<noscript><img src=x>none</noscript><style>p{}</style>\n"
    assert "".join(piece for *_, piece in PageTree(head + start).pieces).split() == ["AText"]


def test_archives_round_trip(spark):
    body = "é" * 600
    pages = spark.createDataFrame([(1, "http://a b", body), (2, None, body), (3, "c", "short"), (4, "d", "short"), (5, "e", None)],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r for r in warc.archived_pages(pages).collect()}
    assert [(found[i]["record_type"], found[i]["refers_to"]) for i in range(1, 6)] == [("revisit", 2)] + [("response", None)] * 4
    assert found[1]["payload_bytes"] == 1200 and found[5]["payload_digest"] == hashlib.sha1(b"").hexdigest()
    assert found[1]["payload_digest"] == hashlib.sha1(body.encode()).hexdigest()


def test_archives_are_bounded_by_bytes_and_their_gaps_are_listed(spark, tmp_path):
    numbers = random.Random(5)
    pages = [(i, "u", numbers.randbytes(numbers.choice((10, 2000, 9000))).hex(), "x") for i in range(40)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, archive string").coalesce(1)
    warc.write_archives(table, str(tmp_path / "warc"), archive_bytes=20_000)
    files = sorted((tmp_path / "warc").rglob("part-*"))
    assert len(files) > 4 and all(f.stat().st_size <= 20_000 for f in files)
    content = bytearray(files[0].read_bytes())
    content[30:60] = bytes(30)  # deliberate damage to the first record
    damaged = tmp_path / "damaged"
    damaged.mkdir()
    for n, file in enumerate(files):
        (damaged / f"{n}.warc.gz").write_bytes(content if n == 0 else file.read_bytes())
    records, gaps = warc.archive_contents(spark, str(damaged))
    (gap,) = gaps.collect()
    assert gap["start"] == 0 and gap["file"].endswith("/0.warc.gz") and records.count() == 39


def test_no_pages_make_no_archives(spark):
    assert warc.archived_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_damaged_archives_lose_only_the_damaged_records():
    members = [warc._record(i, "u", b"payload %d" % i, 9, hashlib.sha1(b"payload %d" % i).hexdigest(), None) for i in range(5)]
    plain = [gzip.decompress(m) for m in members]
    for records in (members, plain):
        broken = bytearray(b"".join(records))
        spot = len(records[0]) + len(records[1]) // 2
        broken[spot:spot + 40] = b"\x00" * 40  # deliberate damage
        rows = list(warc.salvaged(bytes(broken[:-3])))
        assert [r["record_id"] for r in rows if "record_id" in r] == ["urn:page:0", "urn:page:2", "urn:page:3"]
        assert [(r["start"], r["end"]) for r in rows if r.get("problem")] == [
            (len(records[0]), len(records[0]) + len(records[1])), (len(broken) - len(records[4]), len(broken) - 3)]


def test_sound_records_of_a_damaged_member_are_kept():
    payloads = [random.Random(i).randbytes(3000) for i in range(5)]
    plain = b"".join(gzip.decompress(warc._record(i, "u", p, 3000, hashlib.sha1(p).hexdigest(), None))
                     for i, p in enumerate(payloads))
    spot = plain.index(payloads[2]) + 100
    altered = gzip.compress(plain[:spot] + b"damage made for this test" + plain[spot + 25:])
    packed = gzip.compress(plain)
    torn = bytearray(packed)
    torn[-8:-4] = b"\x00" * 4  # deliberate damage: a wrong checksum
    after = warc._record(9, "u", b"x", 1, hashlib.sha1(b"x").hexdigest(), None)
    for archive, kept in ((altered, [0, 1, 3, 4]), (packed[:len(packed) // 2], [0, 1]), (bytes(torn), [0, 1, 2, 3, 4])):
        rows = list(warc.salvaged(archive))
        assert [r["record_id"] for r in rows if "record_id" in r] == [f"urn:page:{i}" for i in kept]
        assert [(r["start"], r["end"]) for r in rows if r.get("problem")] == [(0, len(archive))]
        rows = list(warc.salvaged(archive + after))
        assert [r["record_id"] for r in rows if "record_id" in r][-1] == "urn:page:9"


def test_empty_tables(docs):
    none = docs.limit(0)
    for operator in (jaccard_join.similar_groups, exact_dedup.exact_groups, mixing.mixture, hash_tree.sharded,
                     license_scan.license_notices, language_id.languages, mixing.mixed_documents):
        assert operator(none).count() == 0
