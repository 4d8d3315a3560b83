"""The conversation trie, against one built from whole prefixes in plain Python."""

import hashlib
import random

import numpy as np
import pytest

from feedstar.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """``conversations`` maps each id to its list of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    children = {p: [q for q in members if q and q[:-1] == p] for p in members}

    def subtree(p):
        return [p] + [r for q in children[p] for r in subtree(q)]

    rows = set()
    for p, ids in members.items():
        below = subtree(p)
        saved = sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below if q)
        ending = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(p))
        rows.add((min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), len(children[p]), sum(not children[q] for q in below), saved, hashlib.sha256(ending.encode()).hexdigest()))
    return rows


def made_up_conversations(count=60):
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "yes", "no thanks", "tell me\tmore\n"]))
    made = {}
    for conv_id in range(0, 3 * count, 3):
        start = made[rng.choice(list(made))] if made and rng.random() < 0.7 else []
        made[conv_id] = start[: rng.randint(0, 5)] + [turn() for _ in range(rng.randint(1, 4))]
    made[7] = made[3][:1] + [("user", f"long {i}") for i in range(40)]
    return made


@pytest.mark.parametrize("max_members, frequent_rows", [(100_000, 1_000_000), (4, 3)])
def test_trie_equals_a_plain_one(spark, monkeypatch, max_members, frequent_rows):
    monkeypatch.setattr(conversation_trie, "NODES_PER_SHARD", 20)
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 2)
    made = made_up_conversations()
    rows = [(c, i if i else None, role or None, text or None, "x") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    silent = spark.createDataFrame([(1,), (2,), (3,), (None,)], "conv_id long")
    table = spark.createDataFrame([*rows, (None, 1, "user", "no id", "x")], TURNS)
    got = [tuple(r) for r in conversation_trie.build_trie(table, silent, max_members, frequent_rows).collect()]
    expected = plain_trie(made | {1: [], 2: []})
    assert len(got) == len(expected) and set(got) == expected


def test_small_and_empty_tries(spark):
    table = spark.createDataFrame([(4, 0, "user", "a b", "x"), (4, 1, None, None, "x")], TURNS)
    assert {tuple(r) for r in conversation_trie.build_trie(table).collect()} == plain_trie({4: [("user", "a b"), ("", "")]})
    assert conversation_trie.build_trie(table.where("false")).count() == 0


def test_slots_are_distinct_and_foreign_digests_have_none():
    a, b = np.random.Generator(np.random.PCG64(1)).integers(0, 2**63, (2, 5_000), dtype=np.uint64)
    a[:100] = 5  # equal halves of a digest
    table = conversation_trie.SlotTable(a, b)
    assert sorted(table.find(a, b)) == list(range(5_000))
    assert set(table.find(a, b + np.uint64(1))) == {-1}
