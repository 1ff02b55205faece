"""Prefix trees against plain Python, over invented conversations with nulls, ties, copies and repeated rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from shoplens.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, size string"


def plain_nodes(paths: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)

    def below(path):
        return [p for p in members if p[:len(path)] == path]

    rows = []
    for path, ids in members.items():
        children = [p for p in below(path) if len(p) == len(path) + 1]
        leaves = [p for p in below(path) if not any(q[:len(p)] == p and q != p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below(path) if p)
        ends = ",".join(str(c) for c in sorted(ids) if paths[c] == path)
        rows.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children), len(leaves),
                     saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_prefix_nodes(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 3)
    rng = random.Random(4)
    paths = {}
    for c in range(-20, 60):
        # Texts of few kinds, so that openings are shared at every depth; one long script is copied and cut short.
        script = tuple(("user", f"line {k} é") for k in range(11))
        paths[c] = script[:rng.randint(3, 11)] if c % 3 == 0 else tuple(
            (rng.choice(("user", "")), rng.choice(("", "yes", "no"))) for _ in range(rng.randint(1, 6)))
    rows = [(c, k if k else None, role or None, text or None, "own") for c, path in paths.items()
            for k, (role, text) in enumerate(path)]
    rng.shuffle(rows)
    paths[1000] = ()
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "own")], TURNS)
    ids = spark.createDataFrame([(c,) for c in [*paths, 5, None]], "conv_id long")
    got = conversation_trie.prefix_nodes(turns, ids).collect()
    assert sorted(map(tuple, got), key=str) == plain_nodes(paths)
    del paths[1000]
    assert sorted(map(tuple, conversation_trie.prefix_nodes(turns).collect()), key=str) == plain_nodes(paths)


def test_ties_and_no_rows(spark):
    # A repeated row is a second turn; turns with one number are ordered by role, then text.
    rows = [(1, 0, "b", "x", ""), (1, 0, "a", "y", ""), (1, 0, "a", "y", ""), (2, 0, "a", "y", ""), (2, 1, "a", "y", "")]
    turns = spark.createDataFrame(rows, TURNS)
    twice = (("a", "y"), ("a", "y"))
    got = conversation_trie.prefix_nodes(turns).collect()
    assert sorted(map(tuple, got), key=str) == plain_nodes({1: (*twice, ("b", "x")), 2: twice})
    assert conversation_trie.prefix_nodes(turns.where("false")).count() == 0
