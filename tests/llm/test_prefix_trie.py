import hashlib
from collections import defaultdict

import numpy as np
import pytest

from atelier.llm import prefix_trie as module
from atelier.llm.prefix_trie import Slots, joined_digests, prefix_trie

# All turns here are made up for the test.


def brute_force(conversations):
    """Every node by its prefix, from dictionaries of whole prefixes."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for prefix, convs in members.items():
        under = [p for p in members if p[: len(prefix)] == prefix]
        children = lambda p: sum(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)
        out.add((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), children(prefix),
            sum(not children(p) for p in under), sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p),
        ))
    return out


def found(trie):
    return {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved) for r in trie.nodes.collect()}


@pytest.mark.parametrize("shard_nodes, segment", [(8192, 2048), (12, 3)])
def test_equals_brute_force(spark, monkeypatch, shard_nodes, segment):
    monkeypatch.setattr(module, "SHARD_NODES", shard_nodes)
    monkeypatch.setattr(module, "SEGMENT", segment)
    rng = np.random.default_rng(2)
    words = ["é", "yes", "", "long text 😀"]
    conversations = {c: [("user", words[rng.integers(4)]) for _ in range(rng.integers(1, 6))] for c in range(60)}
    conversations |= {100 + i: [("bot", "same")] * i for i in range(1, 14)} | {c: [("user", "hot"), ("bot", "copy")] for c in range(200, 230)}
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame([rows[i] for i in rng.permutation(len(rows))], "conv_id long, turn long, role string, text string")
    silent = spark.createDataFrame([(300,), (300,), (0,), (None,)], "conv_id long")
    trie = prefix_trie(turns, silent)
    assert found(trie) == brute_force(conversations | {300: []})
    ends = trie.ends.collect()
    assert sorted(r.conv_id for r in ends) == sorted([*conversations, 300])


def test_nulls_ties_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string, a string, depth string"
    rows = [(1, None, "u", None, "x", "x"), (1, 5, None, "b", "x", "x"), (2, 0, "u", "", "x", "x"), (2, 1, "", "b", "x", "x"),
            (3, 1, "u", "t", "x", "x"), (3, 1, "u", "t", "x", "x"), (None, 0, "u", "t", "x", "x")]
    trie = prefix_trie(spark.createDataFrame(rows, schema))
    same, twice = [("u", ""), ("", "b")], [("u", "t")] * 2
    assert found(trie) == brute_force({1: same, 2: same, 3: twice})
    assert prefix_trie(spark.createDataFrame([], schema)).nodes.count() == 0


def test_slots_are_minimal_and_checked():
    rng = np.random.default_rng(0)
    a, b = rng.integers(-(1 << 62), 1 << 62, (2, 5000))
    a[:2000] = a[0]
    slots = Slots(a, b)
    at = slots.find(a, b)
    assert sorted(at) == list(range(5000)) and (slots.order[at] == np.arange(5000)).all()
    assert (slots.find(a, b + 1) == -1).all() and len(Slots(a[:0], b[:0]).find(a, b)) == 5000


def test_joined_digests(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = [(i % 3, -(i % 2), i * 37 % 1000) for i in range(100)]
        got = {(r.a, r.b): r.sha256 for r in joined_digests(spark.createDataFrame(rows, "a long, b long, v long"), ["a", "b"], "v").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    groups = defaultdict(list)
    for a, b, v in rows:
        groups[a, b].append(v)
    assert got == {k: hashlib.sha256(",".join(map(str, sorted(v))).encode()).hexdigest() for k, v in groups.items()}
