"""Connected components of a link table, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the component's smallest id) of every node of
    ``links`` (``a``, ``b``).

    Alternates two steps that hang nodes under smaller ones: every node links
    its larger neighbours to its smallest neighbour, then its smaller ones.
    Each is an aggregate and a join, so a node with many links is no single
    task's work.  Ends when the links no longer change; each component is then
    a star around its smallest node.  Loops and repeated links do no harm, and
    no links give no rows."""
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    mark = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both, both.where("b >= a"))
        small = staged(_hang(large, large), "links")
        found = small.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == mark:
            break
        edges, mark = small, found
    nodes = small.select("a", "b").unionAll(small.select("b", "b"))
    return nodes.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))


def _hang(seen: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the ``b`` of every ``moved`` row, and ``a`` itself, to the smallest
    of ``a`` and its neighbours in ``seen``."""
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    return linked.unionAll(own).where("a >= b").distinct()
