"""Resharding: flows against brute force, rows against their old table.

All texts here are made up for the tests."""

import itertools
import random
from collections import defaultdict

from keyledger.llm.resharding import min_cost_flow, reshard, transfers
from keyledger.llm.staging import run_dir


def test_flow_has_least_cost():
    rng = random.Random(2)
    for _ in range(40):
        supply, demand = [rng.randrange(3) for _ in range(3)], [rng.randrange(3) for _ in range(3)]
        cost = [[rng.randrange(4) for _ in range(3)] for _ in range(3)]
        arcs = [("s", i, n, 0) for i, n in enumerate(supply)] + [(j + 3, "t", n, 0) for j, n in enumerate(demand)]
        arcs += [(i, j + 3, 2, cost[i][j]) for i in range(3) for j in range(3)]
        flow = min_cost_flow(arcs, "s", "t")[6:]
        best = min((-sum(f), sum(n * c for n, c in zip(f, sum(cost, [])))) for f in itertools.product(range(3), repeat=9)
                   if all(sum(f[3 * i:3 * i + 3]) <= supply[i] and sum(f[i::3]) <= demand[i] for i in range(3)))
        assert (-sum(flow), sum(n * c for n, c in zip(flow, sum(cost, [])))) == best


def test_transfers_move_only_what_does_not_fit():
    for held, capacity in (([90, 10, 20], [40, 40, 40]), ([100], [25] * 4), ([30] * 6, [60] * 3), ([0, 5], [5])):
        plan = transfers(held, capacity)
        got = defaultdict(int)
        for i, to in plan.items():
            assert sum(to.values()) == held[i]
            for j, n in to.items():
                got[j] += n
        assert [got[j] for j in range(len(capacity))] == capacity
        stay = sum(to.get(i, 0) for i, to in plan.items())
        assert stay == sum(min(h, c) for h, c in zip(held, capacity))


def table(spark, rows, files):
    path = run_dir(spark, "test-table") + "/documents"
    schema = "doc_id long, text string, shard string, slot long"
    for k in range(files):
        spark.createDataFrame(rows[k::files], schema).coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def test_rows_stay_whole_and_shards_are_equal(spark):
    rng = random.Random(5)
    rows = [(k, "w" * rng.randrange(400), "old", 7) for k in range(1500)]
    rows += [(k, "the same text " * 20, "old", 7) for k in range(2000, 2900)]  # a group over many blocks
    rows += [(None, None, None, None), (None, None, None, None), (1, "", "old", 7), (5000, "long " * 5000, "old", 7)]
    for files, shards in ((1, 16), (5, 3), (3, 3)):
        docs = table(spark, rows, files)
        found = reshard(docs, shards).collect()
        assert sorted(map(str, (tuple(r.document) for r in found))) == sorted(map(str, rows))
        slots, sizes = defaultdict(list), defaultdict(int)
        for r in found:
            slots[r.shard].append(r.slot)
            sizes[r.shard] += len(r.document.text or "") + 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert sorted(slots) == list(range(shards))
        fair = sum(sizes.values()) / shards
        assert all(abs(n - fair) <= max(600, 0.02 * fair) for n in sizes.values())


def test_equal_shards_stay_as_they_are(spark):
    docs = table(spark, [(k, "text", "old", 7) for k in range(400)], 4)
    assert all(r.shard == r.old_shard for r in reshard(docs, 4).collect())


def test_nothing_to_deal(spark):
    assert reshard(table(spark, [], 1), 4).count() == 0
