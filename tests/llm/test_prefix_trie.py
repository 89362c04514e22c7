"""The trie of conversations equals one built from all prefixes in memory."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shiftpay.llm import prefix_trie

TURNS = "conv_id bigint, turn int, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, own in members.items()}


@pytest.mark.parametrize("band, piece", [(prefix_trie.BAND, prefix_trie.PIECE), (2, 3)])
def test_trie_matches_brute_force(spark, monkeypatch, band, piece):
    """Made-up conversations that share beginnings; one is much longer than the others."""
    monkeypatch.setattr(prefix_trie, "BAND", band)
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    monkeypatch.setattr(prefix_trie.math, "isqrt", lambda n: 1)
    pick = random.Random(band)
    says = [("user", "hi"), ("user", "hé"), ("", ""), ("bot", "hi"), ("u", "ser:hi")]
    conversations = {i: [pick.choice(says[:pick.randint(1, 5)]) for _ in range(pick.randint(1, 5))] for i in range(1, 120)}
    conversations |= {i: [("user", "same"), ("bot", "same")] for i in range(200, 240)} | {-7: [("user", "hi")] * 30, 500: [], 501: []}
    rows = [(c, t or None, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "nobody's", "x"))
    pick.shuffle(rows)
    others = spark.createDataFrame([(500,), (501,), (1,), (None,)], "conv_id bigint")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), others)
    got = [tuple(r) for r in found.collect()]
    want = expected(conversations)
    assert len(got) == len(want) and set(got) == want


def test_repeated_rows_and_empty_tables(spark):
    row = (1, 3, "user", "again", "x")
    turns = spark.createDataFrame([row, row, (2, 3, "user", "again", "x")], TURNS)
    found = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie.prefix_trie(turns).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 1}
    assert prefix_trie.prefix_trie(turns.filter(F.lit(False))).count() == 0
    alone = prefix_trie.prefix_trie(turns.filter(F.lit(False)), turns.select("conv_id")).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_children, r.n_leaves) for r in alone] == [(1, 0, 2, 0, 1)]
