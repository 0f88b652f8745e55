"""Moving a table to shards of new capacities with the fewest bytes moved.

The files of a table are its old shards.  How many bytes go from each old shard
to each new one is a minimum-cost flow over shard sizes: what stays costs
nothing, what moves costs its bytes.  The flow is met with blocks of rows, equal
texts of one file in one block, and only shards that give or take something are
written anew.

The flow needs one number per shard, so it is solved where the job starts; rows
are only ever measured and moved by Spark.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.llm.staging import run_dir, staged, unused_name


def min_cost_flow(arcs: list[tuple], source, sink) -> list[int]:
    """Flow on each arc ``(from, to, capacity, cost)`` of a largest flow of
    least cost.  Costs are not negative.

    Shortest paths give every node a price; all paths at that price are filled
    before the prices are worked out again."""
    to, free, cost, at = [], [], [], defaultdict(list)
    for u, v, capacity, price in arcs:
        for a, b, c, p in ((u, v, capacity, price), (v, u, 0, -price)):
            at[a].append(len(to))
            to.append(b)
            free.append(c)
            cost.append(p)
    price = defaultdict(int)
    while True:
        far, heap = {source: 0}, [(0, 0, source)]
        while heap:
            d, _, u = heapq.heappop(heap)
            for e in at[u] if d == far[u] else ():
                new = d + cost[e] + price[u] - price[to[e]]
                if free[e] and new < far.get(to[e], new + 1):
                    far[to[e]] = new
                    heapq.heappush(heap, (new, e, to[e]))
        if sink not in far:
            return free[1::2]
        for u in at:
            price[u] += min(far.get(u, far[sink]), far[sink])
        tried, path, u, seen = defaultdict(int), [], source, {source}
        while True:
            if u == sink:
                least = min(free[e] for e in path)
                for e in path:
                    free[e] -= least
                    free[e ^ 1] += least
                path, u, seen = [], source, {source}
            while tried[u] < len(at[u]):
                e = at[u][tried[u]]
                if free[e] and to[e] not in seen and cost[e] + price[u] == price[to[e]]:
                    break
                tried[u] += 1
            else:
                if u == source:
                    break
                u = to[path.pop() ^ 1]
                tried[u] += 1
                continue
            path.append(e)
            u = to[e]
            seen.add(u)


def transfers(held: list[int], capacities: list[int]) -> dict[int, dict[int, int]]:
    """Bytes that each old shard gives to each new one, itself included, so that
    the new shards are full and the fewest bytes change their number."""
    hub = ("hub",)
    arcs = [("from", ("old", i), size, 0) for i, size in enumerate(held)]
    arcs += [(("new", j), "to", size, 0) for j, size in enumerate(capacities)]
    stays = [(("old", i), ("new", i), held[i], 0) for i in range(min(len(held), len(capacities)))]
    leaves = [(("old", i), hub, size, 1) for i, size in enumerate(held)]
    enters = [(hub, ("new", j), size, 0) for j, size in enumerate(capacities)]
    flow = min_cost_flow([*arcs, *stays, *leaves, *enters], "from", "to")[len(arcs):]
    plan = {i: {i: flow[i]} if i < len(stays) else {} for i in range(len(held))}
    gives, takes = flow[len(stays):len(stays) + len(leaves)], flow[len(stays) + len(leaves):]
    j = 0
    for i, left in enumerate(gives):
        while left:
            part = min(left, takes[j])
            if part:
                plan[i][j] = plan[i].get(j, 0) + part
            left, takes[j] = left - part, takes[j] - part
            j += not takes[j]
    return plan


def _placed(blocks: pd.DataFrame, quota: dict[int, int]) -> np.ndarray:
    """A new shard for each block: from the largest, where most room is left."""
    shards, room = np.array([*quota]), np.array([*quota.values()], np.int64)
    size, out = blocks["bytes"].to_numpy(), np.empty(len(blocks), np.int32)
    for k in np.argsort(-size, kind="stable"):
        best = int(np.argmax(room))
        out[k] = shards[best]
        room[best] -= size[k]
    return out


def text_size(text: Column | str = "text") -> Column:
    """Bytes of a text and one for its end; a null text has only the end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def reshard(docs: DataFrame, shards: int = 16, blocks_per_shard: int = 256,
            file_bytes: int = 512 << 20) -> DataFrame:
    """Deal ``docs`` (read from files, with ``doc_id`` and ``text``) to
    ``shards`` of nearly equal size and write those that change.

    Returns ``document`` (a struct of all columns), ``shard``, ``slot`` (the
    row's place in its shard, from 0) and ``old_shard`` (number of its old file,
    the largest first), read back from the shards' files.

    The largest files keep their place as shards.  A shard misses its capacity
    by about a block (a ``blocks_per_shard``-th of it), or by a document that is
    larger.  Copies beyond two blocks are split by ``doc_id``.  Null texts and
    ids and repeated rows are ordinary rows; an empty table gives no row."""
    spark = docs.sparkSession
    file, text, ident = F.col("_metadata.file_path"), F.xxhash64("text"), F.xxhash64("doc_id", F.lit(1))
    sizes = staged(docs.select(file.alias("file"), text.alias("text"), ident.alias("id"),
                               text_size().alias("bytes")), "sizes")
    files = sorted(((r["sum(bytes)"], r.file) for r in sizes.groupBy("file").sum("bytes").collect()), reverse=True)
    held, total = [n for n, _ in files], sum(n for n, _ in files)
    plan = transfers(held, [total * (j + 1) // shards - total * j // shards for j in range(shards)])
    block = max(1, total // (shards * blocks_per_shard))
    old = F.broadcast(spark.createDataFrame(  # a row per file
        [(name, i, -(-n // block)) for i, (n, name) in enumerate(files)], "file string, old_shard int, slots long"))

    def in_slots(rows: DataFrame, text: Column) -> DataFrame:
        return rows.join(old, "file").withColumn("slot", F.pmod(text, "slots")).drop("slots")

    keys = ["old_shard", "slot"]
    sizes = in_slots(sizes, F.col("text"))
    parts = sizes.groupBy(*keys).agg(F.ceil(F.sum("bytes") / (2 * block)).alias("parts"))
    large = staged(parts.where("parts > 1"), "large-blocks")  # at most as many as blocks

    def in_blocks(rows: DataFrame, ident: Column) -> DataFrame:
        return rows.join(F.broadcast(large), keys, "left").withColumn(
            "part", F.pmod(ident, F.coalesce("parts", F.lit(1)))).drop("parts")

    def place(blocks: pd.DataFrame) -> pd.DataFrame:
        return blocks.assign(shard=_placed(blocks, plan[int(blocks["old_shard"].iloc[0])]))[[*keys, "part", "shard"]]

    blocks = in_blocks(sizes, F.col("id")).groupBy(*keys, "part").agg(F.sum("bytes").alias("bytes"))
    placed = staged(blocks.groupBy("old_shard").applyInPandas(
        place, "old_shard int, slot long, part long, shard int"), "blocks")

    changed = {k for i, to in plan.items() for j in to if i != j for k in (i, j)}
    rows = docs.select(F.struct(*docs.columns).alias("document"), file.alias("file"),
                       F.col("_metadata.row_index").alias("row"))
    moved = in_blocks(in_slots(rows, F.xxhash64("document.text")), F.xxhash64("document.doc_id", F.lit(1))).join(
        placed, [*keys, "part"])
    name, before = unused_name(docs, "shard"), unused_name(docs, "old_shard")
    folder = run_dir(spark, "shards")
    pieces = max(1, -(-total // (shards * file_bytes)))
    (moved.where(F.col("shard").isin(*changed)).select("document.*", F.col("shard").alias(name),
                                                      F.col("old_shard").alias(before))
     .withColumn("_piece", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(pieces)))
     .repartition(int(shards * pieces), name, "_piece").drop("_piece").write.partitionBy(name).parquet(folder))
    schema = docs.select("*", F.lit(0).alias(before), F.lit(0).alias(name)).schema
    written = spark.read.schema(schema).parquet(folder).select(
        F.struct(*docs.columns).alias("document"), F.col(name).alias("shard"), F.col(before).alias("old_shard"),
        file.alias("file"), F.col("_metadata.row_index").alias("row"))
    kept = rows.join(old, "file").where(~F.col("old_shard").isin(*changed)).select(
        "document", F.col("old_shard").alias("shard"), "old_shard", "file", "row")
    both = written.unionAll(kept)
    order = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = both.groupBy("shard", "file").count().select(  # a row per file
        "file", F.coalesce(F.sum("count").over(order), F.lit(0)).alias("start"))
    return both.join(F.broadcast(starts), "file").select(
        "document", "shard", (F.col("start") + F.col("row")).alias("slot"), "old_shard")
