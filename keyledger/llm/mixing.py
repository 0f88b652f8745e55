"""Mixing sources to target weights by pivotal dependent rounding.

A source's target is a multiple of its size, so every document should be taken
a fractional number of times.  The whole part is taken as it is.  The
fractions are rounded in pairs: words' worth of probability moves from one
document to the other, in a random direction, until one of the two is taken or
left for good.  The other one goes on to the next pair.  A pair keeps its
expected words.  The words that the last open document of a source still holds
go to the document left out whose size comes nearest, so a source ends much
closer to its target than one document.

Pairs are formed inside small blocks, and the blocks' survivors meet in ever
fewer blocks (a reduction tree), so a source of any size is spread over all
tasks.  Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
FAN_IN = 64

# One step of the fold over a block.  ``a`` holds the documents settled so far
# and the open one (null at the start); ``x`` is the next document.  ``up`` and
# ``down`` are the words that can move to and from the open document.
_STEP = """
(a, x) -> if(a.open is null, named_struct('done', a.done, 'open', x),
  transform(array(named_struct(
      'up', least((1 - a.open.p) * a.open.size, x.p * x.size),
      'down', least(a.open.p * a.open.size, (1 - x.p) * x.size),
      'u', (xxhash64(a.open.id, x.id, {seed}) & 9007199254740991) / 9007199254740992D)), m ->
    if(m.u * (m.up + m.down) < m.down,
       if((1 - a.open.p) * a.open.size <= x.p * x.size,
          named_struct('done', concat(a.done, array(named_struct('id', a.open.id, 'size', a.open.size, 'more', 1))),
                       'open', named_struct('id', x.id, 'size', x.size, 'p', x.p - m.up / x.size)),
          named_struct('done', concat(a.done, array(named_struct('id', x.id, 'size', x.size, 'more', 0))),
                       'open', named_struct('id', a.open.id, 'size', a.open.size,
                                            'p', a.open.p + m.up / a.open.size))),
       if(a.open.p * a.open.size <= (1 - x.p) * x.size,
          named_struct('done', concat(a.done, array(named_struct('id', a.open.id, 'size', a.open.size, 'more', 0))),
                       'open', named_struct('id', x.id, 'size', x.size, 'p', x.p + m.down / x.size)),
          named_struct('done', concat(a.done, array(named_struct('id', x.id, 'size', x.size, 'more', 1))),
                       'open', named_struct('id', a.open.id, 'size', a.open.size,
                                            'p', a.open.p - m.down / a.open.size))))
  )[0])
"""
_ITEM = "struct<id:bigint,size:double,p:double>"
_START = (f"named_struct('done', cast(array() as array<struct<id:bigint,size:double,more:int>>), "
          f"'open', cast(null as {_ITEM}))")


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0,
                   max_repeat: float = 3.0) -> DataFrame:
    """Target words per source from ``source`` and ``source_size`` (one row per
    source).

    Sources in code-point order, null last, weigh ``weights`` in turn and
    divide ``share`` of all words.  No target exceeds ``max_repeat`` times its
    source; what that frees goes to the others by weight.  The fixed point is
    found directly: in the order of size over weight, the capped sources come
    first.  The windows below hold one row per source."""
    cap = F.col("source_size") * F.lit(float(max_repeat))
    n = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (n % len(weights) + 1).cast("int"))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rated = (sizes.withColumn("weight", weight).withColumn("cap", cap)
             .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
             .withColumn("rest", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             .withColumn("capped", F.col("cap") * F.sum("weight").over(onward)
                         <= F.col("rest") * F.col("weight")))
    free = F.when(~F.col("capped"), F.col("weight"))
    used = F.when(F.col("capped"), F.col("cap")).otherwise(0.0)
    level = (F.col("total") - F.sum(used).over(everything)) / F.sum(free).over(everything)
    return rated.select("source", "source_size", F.when(F.col("capped"), F.col("cap"))
                        .otherwise(level * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0,
        max_repeat: float = 3.0, seed: int = 17) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies`` (how often the mix takes the document), one row per document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    A null text has no words.  Rows that share ``doc_id`` and ``source`` are
    one document here, taken or left together, with the sum of their sizes.
    Documents without words carry nothing to balance: each is rounded by its
    own draw.  The same rows give the same mix on every run."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    items = staged(sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "sizes")
    per_source = items.groupBy("source").agg(F.sum("size").alias("source_size"),
                                             F.count("*").alias("n"))
    per_source = staged(per_source, "source-sizes")
    targets = source_targets(per_source.drop("n"), weights, share, max_repeat)
    plan = staged(targets.join(
        per_source.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s")))
        .drop("s"), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rated = (items.join(plan.withColumnRenamed("source", "s"),
                        F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .withColumn("rate", rate)
             .withColumn("whole", F.floor(F.col("rate") + 1e-9).cast("int"))
             .withColumn("part", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0))))
    more = _rounded(rated.where("part > 1e-9 and size > 0"), seed)
    draw = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) / float(1 << 53)
    extra = F.coalesce("more", (~(F.col("size") > 0) & (draw < F.col("part"))).cast("int"))
    return (rated.join(more.withColumnsRenamed({"doc_id": "d", "source": "s"}),
                       (F.col("doc_id") == F.col("d")) & F.col("source").eqNullSafe(F.col("s")), "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") + extra).alias("copies")))


def _rounded(parts: DataFrame, seed: int) -> DataFrame:
    """``more`` (0 or 1) for every row: its ``part`` rounded by the tree."""
    most = parts.agg(F.max("n")).first()[0] or 0
    blocks = 1
    while blocks * FAN_IN // 2 < most:
        blocks *= FAN_IN // 2
    item = F.struct(F.col("doc_id").alias("id"), F.col("size").cast("double").alias("size"),
                    F.col("part").alias("p"))
    live = parts.select("source", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(blocks))
                        .alias("block"), item.alias("item"))
    settled = None
    while True:
        fold = f"aggregate(items, {_START}, {_STEP.format(seed=seed)})"
        folded = (live.groupBy("source", "block")
                  .agg(F.sort_array(F.collect_list("item")).alias("items"))
                  .select("source", "block", F.expr(fold).alias("r")))
        folded = staged(folded, "rounding")
        done = folded.select("source", F.explode("r.done").alias("d")).select(
            F.col("d.id").alias("doc_id"), "source", F.col("d.size").alias("size"),
            F.col("d.more").alias("more"))
        settled = done if settled is None else settled.unionAll(done)
        if blocks == 1:
            break
        blocks //= FAN_IN // 2
        live = folded.where("r.open is not null").select(
            "source", F.pmod("block", F.lit(blocks)).alias("block"), F.col("r.open").alias("item"))
    last = folded.where("r.open is not null").select(
        "source", F.col("r.open.id").alias("doc_id"), F.col("r.open.size").alias("size"),
        (F.col("r.open.size") * F.col("r.open.p")).alias("owed"))
    settled = settled.unionAll(last.select("doc_id", "source", "size", F.lit(0)))
    owed = last.select(F.col("source").alias("s"), "owed")
    distance = F.abs(F.col("size") - F.col("owed"))
    nearest = (settled.where("more = 0").join(owed, F.col("source").eqNullSafe(F.col("s")))
               .groupBy("s").agg(F.min(F.struct(distance.alias("d"), "doc_id")).alias("m"),
                                 F.first("owed").alias("owed"))
               .where("m.d < owed").select("s", F.col("m.doc_id").alias("extra")))
    return (settled.join(nearest, F.col("source").eqNullSafe(F.col("s")), "left")
            .select("doc_id", "source",
                    F.when(F.col("doc_id") == F.col("extra"), 1).otherwise(F.col("more")).alias("more")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    copies = mix(docs, **options).where("copies > 0").select(
        "doc_id", "source", F.sequence(F.lit(1), "copies").alias("copies"))
    rows = docs.select(F.struct(*docs.columns).alias("document"))  # apart from the names used here
    kept = rows.join(copies, (F.col("document.doc_id") == F.col("doc_id"))
                     & F.col("document.source").eqNullSafe(F.col("source")))
    return kept.select("document", F.explode("copies")).select("document.*")
