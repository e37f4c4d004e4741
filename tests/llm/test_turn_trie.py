"""The tree of conversation beginnings against brute force.  The turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from loglens.llm import id_digests as id_digests_module
from loglens.llm import turn_trie
from loglens.llm.queries import shared_beginnings

SCHEMA = "conv_id long, turn long, role string, text string, size int"


def conversations(n=300):
    """Made-up turns of few words, so that many conversations begin alike."""
    pick = random.Random(3)
    rows = []
    for c in range(n):
        length = pick.choice([0, 1, 2, 3, 5, 9]) if c % 3 else 4
        rows += [(c, None if i == 0 else i, "user", "same" if c % 3 == 0 else pick.choice(["a", "é", None]), 1) for i in range(length)]
    rows += [(n, i, "user", "long", 0) for i in range(700)] + [(n + 1, i, "user", "long", 0) for i in range(650)]
    return rows + [(None, 1, "user", "lost", 0)], list(range(n + 3))


def brute(rows, ids):
    said = {c: [] for c in ids}
    for c, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        said[c].append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[b] for b in below)
    result = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        result.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=repr)


@pytest.mark.parametrize("shard_turns", [40, 400, 10**6])
def test_nodes_equal_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(turn_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(id_digests_module, "PIECE_IDS", 7)
    rows, ids = conversations()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = shared_beginnings(turns, spark.createDataFrame([(c,) for c in ids], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=repr) == brute(rows, ids)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert shared_beginnings(none, none.select("conv_id")).count() == 0


def test_medians_keep_the_tree_flat():
    assert sorted(turn_trie.medians(1000)) == list(range(1000))
    tree = turn_trie.TernaryTree()
    for i in turn_trie.medians(1000):
        tree.insert([i], [1], 1, i)
    steps = {tree.below[0]: 1}
    for node in range(1, 1001):
        steps |= {below: steps[node] + 1 for below in (tree.less[node], tree.more[node]) if below}
    assert max(steps.values()) == 10
