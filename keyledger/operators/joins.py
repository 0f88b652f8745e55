"""Joins of keyed streams and tables.

* as-of (stream-table) join: an event sees the table value of its key as it
  stood at the event's time;
* lookup join: an event looks its key up in the final table (replicated);
* table-table joins of two snapshots, and the join's changelog;
* interval (stream-stream) join: pairs of the same key at most ``d`` apart.

All are equi-joins on the key; time conditions are handled with time buckets
so that a hot key never degenerates into one task or a per-key cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.operators.ordered import Scan, ordered_scan, time_bucket


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time_ms: Column,
              right_time_ms: Column, right_value: Column, how: str = "inner",
              right_tiebreak: list[str] = ("msg_partition", "msg_offset"),
              bucket_ms: int = 60_000, value_name: str = "right_value") -> DataFrame:
    """Join each left row to the right value of its key as of the left time.

    The right side is a changelog: each row sets its key's value, a null value
    deletes it.  The value a left row sees comes from the latest right row with
    time <= the left time; among equal right times the larger ``right_tiebreak``
    wins, and right rows count before a left row of the same time.  ``inner``
    keeps left rows whose key then had a live value; ``left`` keeps all, with a
    null value.  Right updates alone emit nothing.

    Both sides are tagged and unioned, and the latest right value is carried
    forward by a bucketed ordered scan over (key, time bucket), so no task
    holds more than one bucket of one key.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be inner or left")
    lcols = left.columns
    l = left.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), left_time_ms.cast("long").alias("_t"), F.lit(1).alias("_side"),
        *[F.lit(None).cast("long").alias(f"_tb{i}") for i in range(len(right_tiebreak))],
        F.lit(None).alias("_rv"), F.struct(*[F.col(c) for c in lcols]).alias("_left"))
    r = right.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), right_time_ms.cast("long").alias("_t"), F.lit(0).alias("_side"),
        *[F.col(c).cast("long").alias(f"_tb{i}") for i, c in enumerate(right_tiebreak)],
        F.struct(right_value.alias("v")).alias("_rv"),
        F.lit(None).alias("_left"))
    l = l.withColumn("_rv", F.lit(None).cast(r.schema["_rv"].dataType))
    r = r.withColumn("_left", F.lit(None).cast(l.schema["_left"].dataType))
    both = l.unionByName(r)
    order = [F.col("_t"), F.col("_side")] + [F.col(f"_tb{i}") for i in range(len(right_tiebreak))]
    scanned = ordered_scan(both, ["_k"], time_bucket(F.col("_t"), bucket_ms), order,
                           [Scan("_asof", F.col("_rv"), "last")])
    out = scanned.where(F.col("_side") == 1)
    if how == "inner":
        out = out.where(F.col("_asof.v").isNotNull())
    return out.select(*[F.col(f"_left.{c}").alias(c) for c in lcols],
                      F.col("_asof.v").alias(value_name))


def lookup_join(events: DataFrame, table: DataFrame, event_key: Column, table_key: str,
                how: str = "inner") -> DataFrame:
    """Look each event's key up in a replicated table's current state.

    The table is small by construction (one row per live key); adaptive
    execution broadcasts it when its measured size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    t = table.withColumnRenamed(table_key, "_lookup_key")
    return events.join(t, event_key == F.col("_lookup_key"), how).drop("_lookup_key")


def table_join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Join two snapshots (one row per live key) on the key.

    ``inner``: keys live in both; ``left``: every live left key; ``outer``:
    keys live in either, key taken from whichever side has it.
    """
    if how == "outer":
        j = left.alias("l").join(right.alias("r"), F.col(f"l.{key}") == F.col(f"r.{key}"), "full")
        rest = [c for c in left.columns if c != key] + [c for c in right.columns if c != key]
        return j.select(F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key),
                        *[F.col(c) for c in rest])
    return left.join(right, key, how)


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                  within_ms: int, how: str = "inner", left_id: list[str] | None = None,
                  right_id: list[str] | None = None, bucket_ms: int | None = None) -> DataFrame:
    """Pairs of left and right rows with equal keys and times at most
    ``within_ms`` apart (both ends inclusive).

    Right rows sit in one time bucket each; a left row is copied to every
    bucket its interval ``[t - d, t + d]`` touches, and the equi-join runs on
    (key, bucket), so a hot key is split by time instead of producing its
    full cross product.  Each pair is found exactly once, in the right row's
    bucket.

    ``left``/``outer`` add each left (and right) row without any partner once,
    found by an anti join on the row identities ``left_id``/``right_id``.
    Column names of the two sides must not clash.
    """
    d = within_ms
    width = bucket_ms or max(2 * d, 1000)
    lt, rt = F.col(left_ms), F.col(right_ms)
    lb = left.withColumn("_jb", F.explode(F.sequence(
        F.floor((lt - F.lit(d)) / F.lit(width)).cast("long"),
        F.floor((lt + F.lit(d)) / F.lit(width)).cast("long")))).withColumnRenamed(key, "_lkey")
    rb = right.withColumn("_jb", F.floor(rt / F.lit(width)).cast("long")) \
              .withColumnRenamed(key, "_rkey")
    cond = ((F.col("_lkey") == F.col("_rkey")) & (lb["_jb"] == rb["_jb"])
            & (F.abs(F.col(left_ms) - F.col(right_ms)) <= F.lit(d)))
    pairs = lb.join(rb, cond, "inner").drop("_jb").withColumn(key, F.col("_lkey")) \
              .drop("_lkey", "_rkey")
    if how == "inner":
        return pairs
    out = pairs
    if how in ("left", "outer"):
        matched = pairs.select(*left_id).distinct()
        lonely = left.join(matched, left_id, "left_anti")
        out = out.unionByName(lonely, allowMissingColumns=True)
    if how == "outer":
        matched = pairs.select(*right_id).distinct()
        lonely = right.join(matched, right_id, "left_anti")
        out = out.unionByName(lonely, allowMissingColumns=True)
    return out
