"""Ordered aggregates: lists, folds and sets per key in arrival order.

An ordered fold cannot be combined map-side in general, and collecting a hot
key's whole history into one task would not scale.  Both helpers therefore
aggregate in two levels: per (key, time bucket) the values are collected and
sorted in parallel, then the per-bucket parts of a key are stitched together
in bucket order.  Only the final row of a key holds its whole result, which
is what the result is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_list(df: DataFrame, key: str, value: str, order: list[str], bucket: Column,
                 out: str = "value_list") -> DataFrame:
    """Per key, all values in ``order`` (duplicates kept), plus ``n``."""
    item = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    lvl1 = (df.withColumn("_b", bucket).groupBy(key, "_b")
            .agg(F.sort_array(F.collect_list(item)).alias("_items"))
            .select(key, "_b", F.transform("_items", lambda x: x["_v"]).alias("_vals")))
    lvl2 = lvl1.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("_b", "_vals"))).alias("_parts"))
    vals = F.flatten(F.transform("_parts", lambda p: p["_vals"]))
    return lvl2.select(key, vals.alias(out)).withColumn("n", F.size(out).cast("long"))


def ordered_reduce_concat(df: DataFrame, key: str, value: str, order: list[str],
                          bucket: Column, sep: str = "-") -> DataFrame:
    """Per key, ``upper(w1) + sep + ... + upper(wn)`` in ``order``; a key with
    a single value keeps it unchanged (the reducer never runs on it).

    Each bucket folds its own values to a partial string; the partials are
    joined in bucket order, so only strings (not structs) reach the final row.
    """
    item = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    lvl1 = (df.withColumn("_b", bucket).groupBy(key, "_b")
            .agg(F.sort_array(F.collect_list(item)).alias("_items"))
            .select(key, "_b",
                    F.array_join(F.transform("_items", lambda x: F.upper(x["_v"])), sep)
                    .alias("_part"),
                    F.col("_items")[0]["_v"].alias("_first"),
                    F.size("_items").alias("_n")))
    lvl2 = lvl1.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("_b", "_part"))).alias("_parts"),
        F.min_by("_first", "_b").alias("_first"),
        F.sum("_n").cast("long").alias("n"))
    joined = F.array_join(F.transform("_parts", lambda p: p["_part"]), sep)
    return lvl2.select(key, F.when(F.col("n") == 1, F.col("_first")).otherwise(joined)
                       .alias("reduced"), "n")


def distinct_set(df: DataFrame, key: str, value: str, out: str = "value_set") -> DataFrame:
    """Per key, its distinct values sorted by code point, and the number of
    rows (repeats included).  ``collect_set`` merges partial sets map-side."""
    return df.groupBy(key).agg(F.sort_array(F.collect_set(value)).alias(out),
                               F.count(F.lit(1)).alias("n"))
