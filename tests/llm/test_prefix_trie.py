"""The conversation trie against a plain dictionary of prefixes, in one shard and in many."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, path string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = own + sum(saved[child] for child in children[node])
    return {
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, convs in members.items()}


def ordered(rows) -> dict[int, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.turn is not None, r.turn or 0)):
        conversations[row.conv_id].append((row.role or "", row.text or ""))
    return conversations


@pytest.fixture(scope="module")
def turns(spark):
    """Made-up chat turns: shared openings, 700 equal conversations, one of 300 turns, NULLs and an early end."""
    rows = [(c, t, "user" if t % 2 == 0 else "bot", f"ä{c % 3 ** (t + 1) // (t + 1)}" * (t + 1), 0, "")
            for c in range(400) for t in range(c % 6 + 1)]
    rows += [(1000 + c, t, "user", "same", 0, "") for c in range(700) for t in range(2)]
    rows += [(5000, t, "user", "same", 0, "") for t in range(300)] + [(5001, 0, "user", "same", 0, "")]
    rows += [(6000, None, None, None, 0, ""), (6000, 0, "user", "x" * 10_000, 0, ""), (6001, 3, "", "", 0, ""), (None, 0, "user", "lost", 0, "")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("size", [400_000, 100])
def test_trie_equals_all_prefixes(turns, monkeypatch, size):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", size)
    found = prefix_trie.conversation_trie(turns)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected(ordered(turns.filter("conv_id IS NOT NULL").collect()))


def test_conversations_without_turns(turns):
    assert prefix_trie.conversation_trie(turns.limit(0)).count() == 0
    paths = prefix_trie.turn_paths(turns.filter("conv_id < 4"))
    bare = paths.withColumn("path", F.when(F.col("conv_id") < 2, F.slice("path", 1, 0)).otherwise(F.col("path")))
    root = prefix_trie.prefix_trie(bare).filter("depth = 0").first()
    assert (root.conv_id, root.n_convs, root.ends_sha256) == (0, 4, hashlib.sha256(b"0,1").hexdigest())
    lonely = prefix_trie.prefix_trie(bare.filter("conv_id < 2")).collect()
    assert [(row.n_leaves, row.n_children, row.saved_tokens) for row in lonely] == [(1, 0, 0)]
