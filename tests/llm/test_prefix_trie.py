"""The trie of conversation openings, against brute force on made-up chat turns."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from storyloom.llm import prefix_trie
from storyloom.llm.prefix_trie import Node, conversation_trie, insert

SCHEMA = "conv_id long, turn long, role string, text string, path int, parent int"


def openings(conversations: dict[int, list[tuple]]) -> set[tuple]:
    """All rows of the trie, by comparing whole openings."""
    members, ends = defaultdict(list), defaultdict(list)
    for key, turns in conversations.items():
        ends[tuple(turns)].append(key)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    rows = set()
    for path, keys in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        digest = sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        children = sum(len(p) == len(path) + 1 for p in below)
        parent = min(members[path[:-1]]) if path else None
        rows.add((min(keys), len(path), parent, len(keys), children, len(leaves), saved, digest))
    return rows


def test_trie_matches_brute_force_for_any_cut(spark, monkeypatch):
    rng = random.Random(1)
    turns = [(r, t) for r in ("user", "assistant", "") for t in ("", "hi", "größe", "x" * 300)]
    talks = {i: [rng.choice(turns[:3] if d < 3 else turns) for d in range(rng.randint(0, 7))] for i in range(150)}
    talks |= {i: talks[5] for i in range(200, 260)} | {300: turns * 20}
    rows = [(i, d or None, r or None, t or None, 1, 2) for i, talk in talks.items() for d, (r, t) in enumerate(talk)]
    rows += [(None, 1, "user", "lost", 1, 2)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in talks] + [(None,)], "conv_id long")
    want = openings(talks)
    for tree_rows, list_ids in ((50_000, 100_000), (3, 7)):
        monkeypatch.setattr(prefix_trie, "TREE_ROWS", tree_rows)
        monkeypatch.setattr(prefix_trie, "LIST_IDS", list_ids)
        got = conversation_trie(table, ids).collect()
        assert len(got) == len(want)
        assert {tuple(row) for row in got} == want


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_branches_survive_all_layouts():
    root = Node(b"")
    order = list(range(256))
    random.Random(2).shuffle(order)
    for n, byte in enumerate(order, 1):
        insert(root, bytes([byte, 1, 2]), (byte,))
        if n in (4, 16, 17, 48, 49, 256):
            assert all(root.branch(b).end == (b,) for b in order[:n])
            assert all(root.branch(b) is None for b in order[n:])
