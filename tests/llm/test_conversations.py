"""The trie of conversation prefixes against a plain one; all conversations are made up."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from touchline.llm import conversations
from touchline.llm.conversations import SlotTable, accumulate, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, hi string"


def _expected(turns, ids):
    said = {c: [] for c in ids}
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            said.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [x[2:] for x in sorted(own)] for c, own in said.items()}
    members, nodes = defaultdict(list), []
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members[tuple(paths[c][:d])].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    for node, own in members.items():
        ends = ",".join(str(c) for c in own if len(paths[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        nodes.append((own[0], len(node), parent, len(own), children[node], leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=str)


@pytest.fixture(scope="module")
def turns():
    draw = random.Random(1)
    rows = []
    for conv in range(60):
        for turn in range(draw.choice([1, 2, 3, 3, 6])):
            rows.append((conv, turn, ["user", "assistant"][turn % 2], draw.choice(["hello", "hello", "über", "yes"]), 7, "x"))
    rows += [(100 + i, t, "user", "copied", 7, None) for i in range(1500) for t in (0, 1)]  # one conversation many times
    rows += [(5000, None, None, "first, as it has no number", 0, ""), (5000, 0, "user", None, 0, ""), (5000, 0, "user", None, 0, ""), (None, 0, "user", "nobody's", 0, "")]
    return rows


def test_trie_equals_a_plain_one(spark, turns):
    ids = spark.createDataFrame([(7000,), (7001,), (3,), (None,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(turns, SCHEMA).repartition(5), ids)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == _expected(turns, [7000, 7001, 3])


def test_long_conversations_are_put_together_from_spans(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SPAN", 4)
    rows = [(c, t * 3, "user", f"turn {t if t < 15 else t + c}", 0, "") for c in range(3) for t in range(25)]
    assert sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=str) == _expected(rows, [])


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_are_dense_and_checked():
    rng = np.random.default_rng(2)
    hi, lo = rng.integers(-(2**62), 2**62, 5000), rng.integers(0, 3, 5000)
    table = SlotTable(hi, lo)
    assert sorted(table.slots(hi, lo)) == list(range(5000))
    with pytest.raises(ValueError):
        table.slots(hi[:1] + 1, lo[:1])


def test_sums_reach_all_ancestors():
    """A root with one child, which has two leaves; each conversation brings its whole path."""
    path = {"depth": [0, 1, 2, 0, 1, 2], "hi": [0, 5, 6, 0, 5, 7], "lo": [0] * 6, "parent_hi": [0, 0, 5, 0, 0, 5], "parent_lo": [0] * 6,
            "leaves": [0, 0, 1, 0, 0, 1], "saved": [0, 40, 0, 0, 0, 2]}
    hi, _, leaves, saved = accumulate({k: np.array(v) for k, v in path.items()})
    assert {h: (n, s) for h, n, s in zip(hi.tolist(), leaves.tolist(), saved.tolist())} == {0: (2, 42), 5: (2, 42), 6: (1, 0), 7: (1, 2)}
