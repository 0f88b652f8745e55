"""Comparing all members of a key with each other, in bounded blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, key: str, member: str, rows: int) -> DataFrame:
    """Deal the members of each ``key`` into blocks of about ``rows`` and send
    every block to all tasks that compare it with another one.

    Adds ``low``, ``high`` (the two blocks a group compares) and ``block`` (the
    row's own).  A group holds at most two blocks, so a key of any size is
    spread over many tasks; a pair of members meets in one group, or for two of
    one block in the group where ``low = high``."""
    sizes = members.groupBy(key).agg(F.ceil(F.count("*") / rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(member, F.lit(5)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (members.join(sizes, key).withColumn("block", own).withColumn("other", other)
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("blocks", "other"))


def compared_here(block: np.ndarray, low: int, high: int) -> np.ndarray:
    """Which pairs of a group's rows this group has to compare."""
    if low == high:
        return ~np.eye(len(block), dtype=bool)
    return block[:, None] != block[None, :]


def roots(linked: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each row of a symmetric link matrix."""
    root = np.arange(len(linked))
    while True:
        near = np.where(linked, root[None, :], len(linked)).min(1, initial=len(linked))
        new = np.minimum(root, near)
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new
