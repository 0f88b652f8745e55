"""Event-time windows: tumbling, hopping and record-anchored sliding windows.

Times are epoch milliseconds (long columns) inside the operators; bounds are
epoch aligned, so a window starts at a multiple of its advance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.functions import timecols as tc


def assign_windows(df: DataFrame, time_ms: str, size_ms: int | Column, hop_ms: int | None = None,
                   start: str = "window_start_ms", end: str = "window_end_ms") -> DataFrame:
    """Add the window(s) ``[start, start + size)`` holding each row.

    Tumbling when ``hop_ms`` is None or equals ``size_ms``; otherwise hopping,
    with every multiple of ``hop_ms`` as a start, so a row lands in
    ``size/hop`` windows (one output row per window).
    """
    t = F.col(time_ms)
    if hop_ms is None or hop_ms == size_ms:
        out = df.withColumn(start, tc.floor_to(t, size_ms))
    else:
        first = tc.floor_to(t - F.lit(size_ms), hop_ms) + F.lit(hop_ms)
        last = tc.floor_to(t, hop_ms)
        out = df.withColumn(start, F.explode(F.sequence(first, last, F.lit(hop_ms).cast("long"))))
    return out.withColumn(end, F.col(start) + F.lit(size_ms))


def on_time(end_ms: Column, stream_ms: Column, grace_ms: int | Column) -> Column:
    """A row still counts in its window while stream time is before end + grace."""
    return (end_ms + F.lit(grace_ms)) > stream_ms


def window_bounds(start_ms: str = "window_start_ms", end_ms: str = "window_end_ms") -> list[Column]:
    return [tc.instant_from_millis(F.col(start_ms)).alias("window_start"),
            tc.instant_from_millis(F.col(end_ms)).alias("window_end")]


def sliding_windows(points: DataFrame, keys: list[str], time_ms: str, diff_ms: int,
                    measures: dict[str, Column], bucket_ms: int | None = None) -> DataFrame:
    """Record-anchored sliding windows with both ends inclusive.

    For every distinct time ``t`` of a key there is the window ``[t - d, t]``,
    and ``[t + 1, t + 1 + d]`` when that window holds a record; equal windows
    are reported once.  ``measures`` maps output names to per-row numeric
    columns summed over the window (use ``F.lit(1)`` for a count).

    Rows are first combined per (key, time).  Windows are then evaluated with
    range frames inside (key, time bucket) partitions; each point is copied
    into the neighbouring buckets it can reach (at most ``d + 1`` away), so no
    partition spans more than one bucket of one key, and a hot key is spread
    over all its buckets.
    """
    d = diff_ms
    width = bucket_ms or max(8 * (d + 1), 60_000)
    if width < d + 1:
        raise ValueError("bucket must be wider than the window")
    names = list(measures)
    pts = points.groupBy(*keys, time_ms).agg(*[F.sum(c).alias(n) for n, c in measures.items()])
    t = F.col(time_ms)
    home = F.floor(t / F.lit(width)).cast("long")
    reach = F.sequence(F.floor((t - F.lit(d + 1)) / F.lit(width)).cast("long"),
                       F.floor((t + F.lit(d + 1)) / F.lit(width)).cast("long"))
    pts = (pts.withColumn("_home", home)
           .withColumn("_bucket", F.explode(reach))
           .withColumn("_owner", F.col("_bucket") == F.col("_home")))
    w = Window.partitionBy(*keys, "_bucket").orderBy(t)
    ending = w.rangeBetween(-d, 0)
    after = w.rangeBetween(1, d + 1)
    anchor_next = w.rangeBetween(d + 1, d + 1)
    cols = [F.count(F.lit(1)).over(anchor_next).alias("_next_anchor")]
    for n in names:
        cols.append(F.sum(n).over(ending).alias(f"_end_{n}"))
        cols.append(F.sum(n).over(after).alias(f"_aft_{n}"))
    cols.append(F.count(F.lit(1)).over(after).alias("_aft_points"))
    ev = pts.select(*keys, time_ms, "_owner", *cols).where("_owner")
    ends = ev.select(*keys, (t - F.lit(d)).alias("window_start_ms"),
                     *[F.col(f"_end_{n}").alias(n) for n in names])
    starts = ev.where((F.col("_aft_points") > 0) & (F.col("_next_anchor") == 0)).select(
        *keys, (t + F.lit(1)).alias("window_start_ms"),
        *[F.col(f"_aft_{n}").alias(n) for n in names])
    out = ends.unionByName(starts)
    return out.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(d))
