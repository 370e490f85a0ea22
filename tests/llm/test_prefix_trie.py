"""The conversation trie against a plain one, and the double array by itself."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from dockcast.llm.prefix_trie import DoubleArray, trie_digests

CHATS = "conv_id int, turns array<struct<role: string, text: string>>, depth int"


def _plain(chats):
    chats = {c: tuple((r or "", t or "") for r, t in turns or ()) for c, turns, _ in chats if c is not None}
    members = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    below = lambda node: [n for n in members if n[:len(node)] == node]
    children = lambda node: [n for n in members if n and n[:-1] == node]
    out = set()
    for node, inside in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in inside if len(chats[c]) == len(node)))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below(node) if n)
        out.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children(node)),
                 sum(not children(n) for n in below(node)), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns", [1, 30, 1_000_000])
def test_trie_equals_a_plain_one(spark, shard_turns):
    """Also when prefixes are too crowded for a shard and most nodes are merged."""
    rng = random.Random(6)
    # Made-up turns: a few short texts, so that conversations often begin alike.
    turns = [("user", "a b"), ("assistant", "c"), ("user", None), (None, "long text of five words")]
    chats = [(i, [rng.choice(turns[:2 + d % 3]) for d in range(rng.randrange(7))], 0) for i in range(60)]
    chats += [(100 + i, [turns[0]] * 9, 0) for i in range(10)] + [(200, None, 0), (-3, [turns[0]] * 8 + [turns[1]], 0), (None, [turns[0]], 0)]
    got = [tuple(r) for r in trie_digests(spark.createDataFrame(chats, CHATS), shard_turns=shard_turns).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(chats)


def test_no_conversations_make_no_nodes(spark):
    assert trie_digests(spark.createDataFrame([], CHATS)).count() == 0


def test_double_array_finds_what_was_added_and_nothing_else():
    rng = np.random.default_rng(3)
    trie, known = DoubleArray(), {}
    level = np.zeros(1, np.int64)
    for _ in range(4):
        pairs = np.unique([(node, turn) for node in level[:40] for turn in rng.choice(500, rng.integers(1, 30), replace=False)], axis=0)
        trie.add(pairs[:, 0], pairs[:, 1])
        level = trie.step(pairs[:, 0], pairs[:, 1])
        known |= {tuple(p): n for p, n in zip(pairs.tolist(), level.tolist())}
    assert len(set(known.values()) | {0, -1}) == len(known) + 2
    for node in {0, *known.values()}:
        found = trie.step(np.full(500, node), np.arange(500))
        assert {(node, t): n for t, n in enumerate(found.tolist()) if n >= 0} == {k: n for k, n in known.items() if k[0] == node}
