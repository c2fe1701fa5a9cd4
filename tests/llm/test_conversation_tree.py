"""The tree of common beginnings against one built in plain Python. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from repotide.llm.conversation_tree import prefix_tree, subtree_totals

COLUMNS = "conv_id long, turn long, role string, text string, depth string, one long"


def _expected(conversations):
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return {(convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in convs if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, convs in members.items()}


def _conversations():
    choose = random.Random(5)
    found = {i: [(choose.choice("ua"), choose.choice(["é", "b", ""])) for _ in range(choose.randint(1, 6))] for i in range(80)}
    found |= {i: found[3] for i in range(80, 120)} | {i: [] for i in (-4, 200)}
    found[300] = [("u", "again")] * 400
    found[301] = [("u", "again")] * 250 + [("a", "long" * 400_000)]
    return found


@pytest.mark.parametrize("piece_turns", [1, 40, 20_000])
def test_tree_matches_plain_python(spark, monkeypatch, piece_turns):
    monkeypatch.setattr("repotide.llm.conversation_tree.IDS_PER_ROW", 7)
    conversations = _conversations()
    rows = [(c, i or None, role, text or None, "x", 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(6).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "u", "without a conversation", "x", 0)], COLUMNS)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 200]], "conv_id long")
    assert {tuple(r) for r in prefix_tree(turns, ids, piece_turns).collect()} == _expected(conversations)


def test_repeated_turn_numbers_have_a_fixed_order(spark):
    rows = [(c, 0, "u", text, "x", 0) for c, texts in ((1, "abc"), (2, "cba"), (3, "bac")) for text in texts]
    found = prefix_tree(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((r["depth"], r["n_convs"]) for r in found) == [(0, 3), (1, 3), (2, 3), (3, 3)]


def test_no_conversations(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/turns")
    assert prefix_tree(spark.read.parquet(f"{tmp_path}/turns")).count() == 0


def test_subtree_totals_of_a_forest():
    choose, tops, parents = random.Random(7), [0, 60, 61], []
    for i in range(200):
        top = max(t for t in tops if t <= i)
        parents.append(choose.randrange(max(top, i - 4), i) if i > top else 0)
    values = [[choose.randint(0, 9) for _ in parents], [1] * len(parents)]
    expected = [list(column) for column in values]
    for node in reversed(range(200)):
        if node not in tops:
            for column in expected:
                column[parents[node]] += column[node]
    assert subtree_totals(tops, parents, values) == expected
