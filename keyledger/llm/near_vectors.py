"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by the order of its nearest pivots, a bounded sample of
the vectors.  Close vectors have the same pivots in front.  Each pivot has an
inverted list of the vectors that count it among their first ones; vectors that
meet in a list and share enough pivots are compared by cosine, in double
precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.llm.blocks import block_pairs, compared_here, roots
from keyledger.llm.components import connected_components
from keyledger.llm.staging import staged


def near_vectors(vectors: DataFrame, threshold: float = 0.93, pivots: int = 128, nearest: int = 6,
                 min_shared: int = 2, block_rows: int = 512) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of
    ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors link when their labels are equal and not null and their cosine
    is ``threshold`` or more.  A vector that is null or zero, or holds a null or
    a non-finite number, links with nothing, nor do vectors of different
    lengths.  ``component_id`` is the smallest vec_id reached by links.  Equal
    vectors of a label are compared once and counted each; rows that share a
    vec_id count as separate vectors.  ``pivots`` are the vectors of smallest
    hash; all vectors are indexed.  An empty table gives no rows."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & finite
                           & F.exists("embedding", lambda x: x != 0))
    usable = usable.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    distinct = staged(usable.groupBy("label", "v").agg(F.min("vec_id").alias("rep"),
                                                       F.count("*").alias("copies")), "vectors")
    chosen = [r[0] for r in distinct.orderBy(F.xxhash64("v"), "rep").limit(pivots).select("v").collect()]
    by_length = {n: _units(np.array([p for p in chosen if len(p) == n])) for n in set(map(len, chosen))}

    def describe(batches):
        for rows in batches:
            order = []
            for v in rows["v"]:
                p = by_length.get(len(v))
                near = [] if p is None else np.argsort(-(p @ _units(np.asarray(v)[None])[0]), kind="stable")
                order.append([int(k) for k in near[:nearest]] or [-1])
            yield rows.assign(order=order)

    described = distinct.mapInPandas(describe, T.StructType(
        [*distinct.schema, T.StructField("order", T.ArrayType(T.IntegerType()))]))
    lists = staged(described.withColumn("pivot", F.explode("order")).withColumn(
        "list", F.concat_ws(":", "label", F.size("v"), "pivot")), "pivot-lists")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        unit = _units(np.stack(rows["v"].to_numpy()))
        width = max(map(max, rows["order"])) + 2
        has = np.zeros((len(rows), width), np.float32)
        has[np.repeat(np.arange(len(rows)), [len(o) for o in rows["order"]]),
            np.concatenate(rows["order"].to_numpy()) + 1] = 1
        pivot = int(rows["pivot"].iloc[0]) + 1
        linked = compared_here(rows["block"].to_numpy(), int(key[1]), int(key[2]))
        linked &= has @ has.T >= min(min_shared, int(has.sum(1).min()))
        linked &= has[:, :pivot] @ has[:, :pivot].T == 0  # else they met in an earlier list
        linked &= unit @ unit.T >= threshold
        rep = rows["rep"].to_numpy()
        found = pd.DataFrame({"a": rep, "b": rep[roots(linked)],
                              "links": (linked @ rows["copies"].to_numpy()).astype(np.int64)})
        return found[found["links"] > 0]

    blocks = block_pairs(lists, "list", "rep", block_rows)
    links = staged(blocks.groupBy("list", "low", "high").applyInPandas(
        compare, "a long, b long, links long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    labels = connected_components(links.select("a", "b"))
    classes = (distinct.join(counts, "rep", "left").join(labels, F.col("rep") == F.col("id"), "left")
               .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    found = usable.join(classes, ["label", "v"]).select("vec_id", "n_links", "component_id")
    rest = vectors.where(~F.coalesce(F.col("label").isNotNull() & finite & F.exists(
        "embedding", lambda x: x != 0), F.lit(False))).select(
        "vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return found.unionAll(rest).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _units(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(1, keepdims=True)  # squares stay in range
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))
