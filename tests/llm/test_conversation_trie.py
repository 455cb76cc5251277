"""The conversation trie against one built in plain Python over small, odd rows."""

import collections
import hashlib
import random

import numpy as np
import pytest

from creditcast.llm import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, n_convs string, path int"


def made_up_turns():
    """Invented chats: copies, shared openings, ties, repeated rows, missing values and long ones."""
    draw = random.Random(7)
    rows = []
    for conv in range(300):
        opening = [("system", "Be brief."), ("user", "hi")][: draw.randrange(3)]
        rest = [("user", draw.choice(["a", "bc", "", None, "ü𝒳"])) for _ in range(draw.randrange(4))]
        long = [("assistant", str(i % 3)) for i in range(150)] if conv % 97 == 0 else []
        turns = [("user", "hi"), ("assistant", "hello")] if conv % 3 == 0 else opening + rest + long
        rows += [(conv, turn, *words, "x", 1) for turn, words in enumerate(turns)]
    rows += [(7000, None, None, None, None, None), (7000, None, "user", "hi", None, None)]
    rows += [(7001, 0, "user", "hi", None, None)] * 2 + [(None, 0, "user", "hi", None, None)]
    draw.shuffle(rows)
    return rows


def expected(rows):
    turns = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        turns[-1 if conv is None else conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(t[2:] for t in sorted(found)) for conv, found in turns.items()}
    members = collections.defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[paths[conv][:depth]].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node],
            saved[node], hashlib.sha256(",".join(str(c) for c in convs if len(paths[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


@pytest.mark.parametrize("shard_turns", [40, 1 << 19])
def test_trie_equals_brute_force(spark, shard_turns):
    rows = made_up_turns()
    conversations = conversation_trie.ordered_turns(spark.createDataFrame(rows, TURNS), "conv_id")
    got = conversation_trie.prefix_trie(conversations, shard_turns)
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_conversations_without_turns(spark):
    schema = "conv_id long, turns array<struct<role:string,text:string>>"
    lone = conversation_trie.prefix_trie(spark.createDataFrame([(4, []), (3, None), (3, [])], schema)).collect()
    ends = hashlib.sha256(b"3,3,4").hexdigest()
    assert [tuple(r) for r in lone] == [(3, 0, None, 3, 0, 1, 0, ends)]
    assert conversation_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0


def test_perfect_hash_is_minimal_and_keys_that_clash_are_drawn_anew():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    table = conversation_trie.PerfectHash(np.unique(keys))
    assert sorted(table.slots(np.unique(keys)).tolist()) == list(range(len(np.unique(keys))))
    first, second = np.array([5, 5, 6, 5], np.uint64), np.array([1, 2, 3, 1], np.uint64)
    size, slots = conversation_trie.verified_slots(first, second)
    assert size == 3 and slots[0] == slots[3] and len(set(slots.tolist())) == 3
