"""The trie of conversation beginnings, with subtree sums by an Euler tour.

Conversations that start with the same turns share the nodes of those turns.  A
trainer or server that keeps the work of shared beginnings saves a node's last
text once for every further conversation that passes through it.

The trie is walked on paper, not in memory: every node has an arc that enters
it and one that leaves it, and each arc knows the next one.  The list of arcs is
ranked with one shuffle per round, which takes about a third of the arcs out of
the list; what is left in the end is ranked in one task.  Running sums in the
order of the tour then give each subtree's leaves and savings as the difference
between its two arcs.  No step holds a conversation, a node's children or its
members in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.staging import staged
from keyledger.operators.ordered import Scan, ordered_scan

#: Rows that a running sum or a family of siblings brings to one task.
BLOCK = 1 << 16
NODE = ["depth", "k1", "k2"]
NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def _sorted_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` written in ``order``, with ``at`` rising along it.  Equal rows are
    spread over several tasks."""
    mixed = df.withColumn("at", F.xxhash64(F.monotonically_increasing_id()))
    return staged(mixed.repartitionByRange(*order, "at").sortWithinPartitions(*order)
                  .withColumn("at", F.monotonically_increasing_id()), name)


def numbered_turns(turns: DataFrame, *kept: Column) -> DataFrame:
    """``conv_id``, ``position`` (from 0) and the ``kept`` expressions (by
    default ``role`` and ``text``) of every turn.

    Turns are in the order of ``turn``, nulls first, then ``role`` and ``text``,
    null ones being empty.  Turns without ``conv_id`` belong to no conversation
    and are left out."""
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = _sorted_rows(rows, order, "turns").select("conv_id", "at", *(kept or ("role", "text")))
    return ordered_scan(rows, ["conv_id"], F.floor(F.col("at") / BLOCK), [F.col("at")],
                        [Scan("position", F.lit(1).cast("long"), "sum")]).drop("at").withColumn(
                            "position", F.col("position") - 1)


def list_ranks(links: DataFrame, in_one_task: int = BLOCK) -> DataFrame:
    """``id`` and ``rank`` (from 0) of every element of one linked list
    (``id``, ``prev``, ``next``; null at the ends).

    Each round takes out the elements whose hash is below both neighbours' and
    tells these about each other.  The removed ones are put back in reverse."""
    left = staged(links.select("id", "prev", "next", F.lit(1).cast("long").alias("back")), "list")
    removed, turn = [], 0
    while left.count() > in_one_task:
        turn += 1

        def priority(c: str) -> Column:
            return F.xxhash64(c, F.lit(turn))

        out = (F.col("prev").isNotNull() & F.col("next").isNotNull()
               & (priority("id") < priority("prev")) & (priority("id") < priority("next")))
        marked = left.withColumn("out", out)
        gone = marked.where("out")
        none = F.lit(None).cast("long")
        told = (marked.where("not out").select("id", "prev", "next", "back", none.alias("p"), none.alias("n"))
                .unionAll(gone.select("prev", none, none, none, none, "next"))
                .unionAll(gone.select("next", none, none, "back", "prev", none)))
        removed.append(staged(gone.select("id", "prev", "back"), "list-removed"))
        left = staged(told.groupBy("id").agg(
            F.coalesce(F.max("p"), F.max("prev")).alias("prev"),
            F.coalesce(F.max("n"), F.max("next")).alias("next"), F.sum("back").alias("back")), "list")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = {i: (p, n, b) for batch in batches for i, p, n, b in zip(*(c.to_pylist() for c in batch.columns))}
        at = next((i for i, r in rows.items() if r[0] is None), None)
        ids, ranks, rank = [], [], -1
        while at is not None:
            rank += rows[at][2]
            ids.append(at)
            ranks.append(rank)
            at = rows[at][1]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(ranks, pa.int64())], ["id", "rank"])

    ranks = staged(left.select("id", "prev", "next", "back").coalesce(1).mapInArrow(walk, "id long, rank long"),
                   "list-ranks")
    for gone in reversed(removed):
        known = ranks.select(F.col("id").alias("prev"), "rank")
        back = gone.join(known, "prev").select("id", (F.col("rank") + F.col("back")).alias("rank"))
        ranks = staged(ranks.unionAll(back), "list-ranks")
    return ranks


def _nodes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per distinct beginning, numbered (``g``) so that siblings follow
    each other; the root is 0."""
    prefixes = ordered_scan(turns.withColumn("own1", F.col("h1")).withColumn("own2", F.col("h2")), ["conv_id"],
                            F.floor(F.col("position") / BLOCK), [F.col("position")],
                            [Scan("k1", F.col("h1"), "xor"), Scan("k2", F.col("h2"), "xor")])
    inner = prefixes.select(
        "conv_id", (F.col("position") + 1).alias("depth"), "k1", "k2", F.col("k1").bitwiseXOR(F.col("own1")).alias("p1"),
        F.col("k2").bitwiseXOR(F.col("own2")).alias("p2"), "chars")
    nothing, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    root = members.select("conv_id", zero, zero, zero, nothing, nothing, zero)
    nodes = inner.unionAll(root).groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("p1").alias("p1"),
        F.min("p2").alias("p2"), F.min("chars").alias("chars"))
    order = [F.col(c) for c in ("depth", "p1", "p2", "k1", "k2")]
    rows = _sorted_rows(nodes, order, "nodes").withColumn("task", F.shiftright("at", 33))
    # A row per task that wrote nodes: the nodes before it.
    sizes = rows.groupBy("task").count()
    before = sizes.alias("a").join(F.broadcast(sizes.alias("b")), F.col("a.task") > F.col("b.task"), "left").groupBy(
        "a.task").agg(F.coalesce(F.sum("b.count"), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(before), "task").withColumn(
        "g", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("task", "before", "at")


def _with_families(nodes: DataFrame) -> DataFrame:
    """Add each node's children (``first``, ``last``, ``n_children``) and its
    parent (``up``, ``parent_conv_id``, ``oldest`` and ``youngest`` sibling)."""
    families = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"),
                                                F.col("p2").alias("k2")).agg(
        F.min("g").alias("first"), F.max("g").alias("last"), F.count("*").alias("n_children"))
    tree = staged(nodes.join(families, NODE, "left"), "tree")
    # A parent goes to every block of its children, so a large family is split.
    blocks = F.sequence(F.floor(F.col("first") / BLOCK), F.floor(F.col("last") / BLOCK))
    parents = tree.where("first is not null").select(
        (F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"),
        F.explode(blocks).alias("block"), F.col("g").alias("up"), F.col("conv_id").alias("parent_conv_id"),
        F.col("first").alias("oldest"), F.col("last").alias("youngest"))
    return staged(tree.withColumn("block", F.floor(F.col("g") / BLOCK))
                  .join(parents, ["depth", "p1", "p2", "block"], "left").drop("block"), "tree")


def _tour(tree: DataFrame) -> DataFrame:
    """The arcs of the tour as a linked list: ``2 g`` enters node ``g``,
    ``2 g + 1`` leaves it."""
    return tree.select(F.inline(F.expr("""array(
        named_struct('id', 2 * g, 'prev', if(g = oldest, 2 * up, 2 * g - 1), 'next', coalesce(2 * first, 2 * g + 1)),
        named_struct('id', 2 * g + 1, 'prev', coalesce(2 * last + 1, 2 * g),
                     'next', if(g = youngest, 2 * up + 1, 2 * g + 2)))""")), "depth").select(
        "id", F.when(F.expr("depth > 0 or id % 2 = 1"), F.col("prev")).alias("prev"),
        F.when(F.expr("depth > 0 or id % 2 = 0"), F.col("next")).alias("next"))


def _end_hashes(members: DataFrame) -> DataFrame:
    """A hash of the ids of the conversations that end at each node.  The ids
    stream through in order, so a node's members are never held together."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            keys = [batch.column(c).to_numpy() for c in NODE]
            ids = batch.column("conv_id").to_pylist()
            new = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            for lo, hi in zip([0, *new], [*new, len(ids)]):
                if lo == hi:
                    continue
                here = tuple(int(k[lo]) for k in keys)
                text = ",".join(map(str, ids[lo:hi])).encode()
                if here == node:
                    state.update(b"," + text)
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = here, hashlib.sha256(text)
            if len(done) > BLOCK:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])
                done = []
        if node is not None:
            done.append((*node, state.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])

    return (members.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(digest, "depth long, k1 long, k2 long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                in_one_task: int = BLOCK) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``), the empty one included.

    A row is a node: ``node`` and ``parent`` (numbers), ``depth``, ``conv_id``
    (smallest conversation that starts so), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens`` of its subtree (characters
    of each node's last text, once per further conversation), and
    ``ends_sha256``, a hash of the sorted ids of the conversations that end
    there.

    ``conversations`` may name ids (``conv_id``) without turns, which end at the
    root.  Order, ties and nulls are those of ``numbered_turns``; other columns
    are ignored; with no conversation there is no row."""
    hashes = [F.xxhash64(F.lit(seed), "role", "text").alias(f"t{seed}") for seed in (1, 2)]
    turns = numbered_turns(turns, *hashes, F.char_length("text").cast("long").alias("chars"))
    turns = staged(turns.select("conv_id", "position", "chars", *(
        F.xxhash64(F.lit(seed), "position", "t1", "t2").alias(f"h{seed}") for seed in (1, 2))), "turn-hashes")
    zero = F.lit(0).cast("long")
    rows = turns.select("conv_id", F.lit(1).cast("long").alias("n"), "h1", "h2")
    if conversations is not None:
        rows = rows.unionAll(conversations.where("conv_id is not null").select("conv_id", zero, zero, zero))
    members = staged(rows.groupBy("conv_id").agg(
        F.sum("n").alias("depth"), F.bit_xor("h1").alias("k1"), F.bit_xor("h2").alias("k2")), "members")

    tree = _with_families(_nodes(turns, members))
    tour = list_ranks(_tour(tree), in_one_task).withColumn("g", F.floor(F.col("id") / 2))
    left = F.col("id") % 2 == 1
    weights = tour.join(tree.select("g", "first", "n_convs", "chars"), "g").select(
        F.lit(0).alias("all"), "g", "rank", F.when(left & F.col("first").isNull(), 1).otherwise(0).alias("leaf"),
        F.when(left, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0).alias("saved"))
    sums = ordered_scan(weights, ["all"], F.floor(F.col("rank") / BLOCK), [F.col("rank")],
                        [Scan("leaves", F.col("leaf"), "sum"), Scan("savings", F.col("saved"), "sum")])
    subtrees = sums.groupBy("g").agg((F.max("leaves") - F.min("leaves")).alias("n_leaves"),
                                     (F.max("savings") - F.min("savings")).alias("saved_tokens"))
    return tree.join(subtrees, "g").join(_end_hashes(members), NODE, "left").select(
        F.col("g").alias("node"), F.col("up").alias("parent"), "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"))
