"""The conversation tree against a plain computation, on small turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from backoffice.llm import prefix_tree as module
from backoffice.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, words int, number string"


def plain(conversations):
    """Every node by its turns: members, children, leaves, savings and ends."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    out = []
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        has_child = {p[:-1] for p in members if p}
        ends = sorted(i for i in ids if conversations[i] == prefix)
        out.append((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids),
                    sum(len(p) == len(prefix) + 1 for p in below), sum(p not in has_child for p in below),
                    sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_turns", [1, 7, 200_000])
def test_tree_equals_a_plain_computation(spark, monkeypatch, block_turns):
    monkeypatch.setattr(module, "BLOCK_TURNS", block_turns)
    rng = random.Random(block_turns)
    said = [("user", "hi there"), ("user", ""), ("", "hi there"), ("assistant", "one two  three\n"), ("assistant", "é 漢字")]
    conversations = {i: tuple(rng.choice(said[:3 + i % 3]) for _ in range(rng.randrange(5))) for i in range(60)}
    conversations |= {100 + i: (said[0], said[3]) for i in range(30)} | {7: (said[0],) * 40, 8: (said[0],) * 41}
    rows = [(c, t, role or None, text or None, 5, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(4), ids)
    assert sorted(map(tuple, got.collect()), key=str) == plain(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "a", "first"), (1, 0, "b", "then"), (1, 0, "b", "then"), (None, 0, "a", "nobody's"), (2, None, "a", "first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.depth): (r.n_convs, r.saved_tokens) for r in prefix_tree(turns).collect()}
    assert got == {(1, 0): (2, 1), (1, 1): (2, 1), (1, 2): (1, 0), (1, 3): (1, 0)}
    assert prefix_tree(turns.limit(0)).count() == 0
    only_ids = prefix_tree(turns.limit(0), spark.createDataFrame([(5,), (3,)], "conv_id long"))
    assert [tuple(r) for r in only_ids.collect()] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())]
