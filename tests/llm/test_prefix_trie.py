"""The prefix trie against a trie built in plain Python.

All turns here are made up for the tests."""

import hashlib
import random

import pytest

from keyledger.llm.prefix_trie import list_ranks, prefix_trie
from keyledger.llm.staging import staged

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(rows, ids):
    talks = {i: [] for i in ids}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple((role, text) for _, _, role, text in sorted(t)) for c, t in talks.items()}
    nodes = {t[:d]: [] for t in talks.values() for d in range(len(t) + 1)}
    for c, t in talks.items():
        for d in range(len(t) + 1):
            nodes[t[:d]].append(c)
    out = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        parents = {n[:-1] for n in nodes if n}
        ends = sorted(c for c in members if len(talks[c]) == len(node))
        out.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
                 sum(bool(n) and n[:-1] == node for n in nodes), sum(n not in parents for n in below),
                 sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("in_one_task", [3, 1 << 16])
def test_trie_matches_brute_force(spark, in_one_task):
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["a", "bé😀", "", None]), "x")
            for c in range(-2, 30) for t in range(rng.randrange(1, 6))]
    rows += [(40, None, None, "x", "x"), (40, 1, "user", "b", "x"), (40, 1, "user", "a", "x"), (None, 1, "user", "a", "x"),
             (41, 2, "", "x", "x"), (41, 2, "", "x", "x")]
    idle = [50, 51]
    turns = staged(spark.createDataFrame(rows, SCHEMA), "test-rows")
    found = prefix_trie(turns, spark.createDataFrame([(i,) for i in [*idle, None]], "conv_id long"), in_one_task)
    rows_found = [tuple(r) for r in found.select(COLUMNS).collect()]
    expected = brute_force(rows, idle)
    assert set(rows_found) == expected and len(rows_found) == len(expected)


def test_no_conversation_has_no_node(spark):
    assert prefix_trie(staged(spark.createDataFrame([], SCHEMA), "test-rows")).count() == 0


def test_ranks_of_a_long_list(spark):
    order = list(range(500))
    random.Random(1).shuffle(order)
    rows = list(zip(order, [None, *order], [*order[1:], None]))
    ranks = list_ranks(spark.createDataFrame(rows, "id long, prev long, next long"), in_one_task=20)
    assert {r.id: r["rank"] for r in ranks.collect()} == {i: k for k, i in enumerate(order)}
