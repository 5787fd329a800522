"""The tree of shared beginnings against one built from nested lists."""

from collections import defaultdict

import numpy as np
import pytest

from kestrel.llm import prefix_trie


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    return {(m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), leaves[node], saved[node])
            for node, m in members.items()}


def check(spark, conversations, extra=(), names=None):
    rows = [(c, i, role, text, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, *extra], "conv_id long, turn int, role string, text string, depth int")
    trie = prefix_trie.conversation_trie(turns.repartition(6), names)
    nodes = trie.nodes.collect()
    assert {tuple(r)[1:] for r in nodes} == plain_tree(conversations) and len(nodes) == len({r.node for r in nodes})
    depth = {r.node: r.depth for r in nodes}
    assert {r.conv_id: depth[r.node] for r in trie.ends.collect()} == {c: len(t) for c, t in conversations.items()}


@pytest.mark.parametrize("shard", [1, 500_000])
def test_equals_plain_tree(spark, monkeypatch, shard):
    """Made-up turns from few words, so that many conversations begin alike."""
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    rng = np.random.default_rng(4)
    conversations = {int(c): [("user" if i % 2 else "", "so it is "[:int(rng.integers(0, 9, endpoint=True))].strip())
                              for i in range(int(rng.integers(1, 7)))] for c in rng.permutation(400)}
    conversations |= {1000 + i: [("a", "the same words")] * 4 for i in range(200)}
    check(spark, conversations)


def test_conversation_longer_than_a_partition(spark):
    """A third of the rows and more belong to one conversation; others leave it on the way."""
    long = [("user", f"word {i}") for i in range(3000)]
    conversations = {5: long, 2: long[:1500] + [("user", "other")], 9: long[:700], 7: [("user", "else")]}
    check(spark, conversations)


def test_conversations_without_turns(spark):
    names = spark.createDataFrame([(1,), (2,), (3,), (None,), (2,)], "id long")
    check(spark, {1: [], 2: [("a", "b c")], 3: []}, names=names)
    check(spark, {1: [], 2: [], 3: []}, extra=[(None, 1, "a", "b", 0)], names=names)


def test_null_values(spark):
    turns = spark.createDataFrame([(1, None, None, "x"), (1, 0, "", None), (2, 0, "", "x"), (2, 0, "", ""), (None, 1, "", "")],
                                  "conv_id long, turn int, role string, text string")
    nodes = prefix_trie.conversation_trie(turns.where("conv_id = 1")).nodes.collect()
    assert sorted(r.depth for r in nodes) == [0, 1, 2]
    assert prefix_trie.conversation_trie(turns.limit(0)).nodes.count() == 0
    assert {r.n_convs for r in prefix_trie.conversation_trie(turns).nodes.where("depth = 0").collect()} == {2}


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    keys[:100, 0] = 7  # half of a key may repeat
    table = prefix_trie.SlotTable(keys)
    assert sorted(table.find(keys).tolist()) == list(range(5000))
    assert (table.find(keys + np.uint64(1)) == -1).all()
    assert len(prefix_trie.SlotTable(keys[:0]).keys) == 0
