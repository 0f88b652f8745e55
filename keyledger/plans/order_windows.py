"""Windowed order totals with late-data rules, final windows and store joins.

Stream time follows the order stream per order type: at each order it is the
greatest event time of valid orders of that type that arrived up to and
including it (arrival order: log time, partition, offset).  An order counts in
a window only while ``window_end + grace > stream time``; otherwise it is late
and dropped.  A window is final once stream time has passed ``end + grace``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.functions import timecols as tc
from keyledger.operators.joins import asof_join
from keyledger.operators.ordered import Scan, ordered_scan, time_bucket
from keyledger.operators.windows import assign_windows, on_time, sliding_windows, window_bounds
from keyledger.plans.orders import MIN_AMOUNT, is_valid_order, with_event_time
from keyledger.sources.logs import distinct_records, read_log

# Width of the arrival-time buckets of the stream-time scan.
STREAM_TIME_BUCKET_MS = 10_000
# Zone in which window bounds are shown to people.
DISPLAY_ZONE = "America/Chicago"

_ORDER_COLS = ["msg_partition", "msg_offset", "record_ts", "location_id", "final_amount",
               "order_type", "ordered_at"]


def timed_orders(orders: DataFrame, threshold: Decimal | None = MIN_AMOUNT,
                 bucket_ms: int = STREAM_TIME_BUCKET_MS) -> DataFrame:
    """Valid orders, once each, with ``event_ms`` and per-type ``stream_ms``.

    Event time is derived over all records (its fallback reads the partition),
    then invalid orders are dropped and stream time is scanned per type.
    """
    v = with_event_time(orders.select(*_ORDER_COLS), distinct=True) \
        .where(is_valid_order(threshold))
    return with_stream_time(v, bucket_ms)


def with_stream_time(valid: DataFrame, bucket_ms: int = STREAM_TIME_BUCKET_MS,
                     bucket_name: str | None = None, distinct: bool = False,
                     partitions: int | None = None) -> DataFrame:
    """Add ``stream_ms``: the greatest event time of the order's type so far.
    With ``distinct`` copies of an order are dropped."""
    return ordered_scan(
        valid, ["order_type"], time_bucket(tc.millis("record_ts"), bucket_ms),
        [F.col("record_ts"), F.col("msg_partition"), F.col("msg_offset")],
        [Scan("stream_ms", F.col("event_ms"), "max")], distinct=distinct, bucket_name=bucket_name,
        partitions=partitions)


def windowed_orders(timed: DataFrame, size_ms: int | Column, grace_ms: int | Column,
                    hop_ms: int | None = None) -> DataFrame:
    """Each (order, window) pair with an ``on_time`` flag.  Size and grace may be
    columns, for orders that stand once for each of several rules."""
    w = assign_windows(timed, "event_ms", size_ms, hop_ms)
    return w.withColumn("on_time", on_time(F.col("window_end_ms"), F.col("stream_ms"), grace_ms))


def window_totals(counted: DataFrame, with_revenue: bool = True) -> DataFrame:
    """Per type, store and window: count (and revenue), plus the greatest
    event time counted (``_max_event_ms``, used to tell which windows are
    final)."""
    aggs = [F.count(F.lit(1)).alias("order_count"),
            F.max("event_ms").alias("_max_event_ms")]
    if with_revenue:
        aggs.append(F.sum("final_amount").cast("decimal(28,2)").alias("revenue"))
    t = counted.groupBy("order_type", "location_id", "window_start_ms", "window_end_ms").agg(*aggs)
    return t


def order_window_totals(spark: SparkSession, base_dir: str, size_ms: int, grace_ms: int,
                        hop_ms: int | None = None, threshold: Decimal | None = MIN_AMOUNT,
                        with_revenue: bool = True) -> DataFrame:
    """Count (and revenue) per type, store and window of the orders counted
    under the grace rule; open windows included.  Keeps epoch-ms bounds."""
    timed = timed_orders(read_log(spark, base_dir, "order_events"), threshold)
    counted = windowed_orders(timed, size_ms, grace_ms, hop_ms).where("on_time")
    return window_totals(counted, with_revenue)


def _present(t: DataFrame, with_revenue: bool = True) -> DataFrame:
    return t.select("order_type", "location_id", *window_bounds(), "order_count",
                    *(["revenue"] if with_revenue else []))


def orders_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders above 10.00 per type, store and 15 s window, 5 s grace."""
    return _present(order_window_totals(spark, base_dir, 15_000, 5_000, with_revenue=False),
                    with_revenue=False)


def orders_window_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and revenue per type, store and 15 s window, 5 s grace."""
    return _present(order_window_totals(spark, base_dir, 15_000, 5_000))


def orders_hopping_window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and revenue per 3 s window advancing every 1 s; no grace, no threshold."""
    return _present(order_window_totals(spark, base_dir, 3_000, 0, hop_ms=1_000, threshold=None))


def late_orders(timed: DataFrame, size_ms: int, grace_ms: int) -> DataFrame:
    w = windowed_orders(timed, size_ms, grace_ms).where(~F.col("on_time"))
    return w.select("msg_partition", "msg_offset", "order_type", "location_id", "event_ts",
                    tc.instant_from_millis(F.col("window_start_ms")).alias("window_start"),
                    tc.instant_from_millis(F.col("stream_ms")).alias("stream_ts"),
                    (F.col("stream_ms") - F.col("event_ms")).cast("long").alias("lateness_ms"))


def orders_late_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid orders the 15 s revenue windows drop as late under a 5 s grace."""
    return late_orders(timed_orders(read_log(spark, base_dir, "order_events")), 15_000, 5_000)


def late_causes(timed: DataFrame, size_ms: int, grace_ms: int) -> DataFrame:
    """The orders whose event time made later orders late: with how far each was
    ahead of its log time, and the number and revenue of the orders it cost.

    The cause of a late order holds the greatest event time of its type so far;
    of several such orders it is the first to arrive."""
    arrival = ["record_ts", "msg_partition", "msg_offset"]
    first = F.struct("event_ms", (-F.unix_micros("record_ts")).alias("a"), (-F.col("msg_partition")).alias("p"),
                     (-F.col("msg_offset")).alias("o"))
    lead = ordered_scan(timed, ["order_type"], time_bucket(tc.millis("record_ts"), STREAM_TIME_BUCKET_MS),
                        [F.col(c) for c in arrival], [Scan("lead", first, "max")])
    late = windowed_orders(lead, size_ms, grace_ms).where(~F.col("on_time"))
    lost = late.groupBy((-F.col("lead.p")).alias("msg_partition"), (-F.col("lead.o")).alias("msg_offset")).agg(
        F.count("*").alias("lost_orders"), F.sum("final_amount").cast("decimal(28,2)").alias("lost_revenue"))
    return timed.join(lost, ["msg_partition", "msg_offset"]).select(
        "msg_partition", "msg_offset", "order_type", "location_id", "event_ts",
        (F.col("event_ms") - tc.millis("record_ts")).alias("ahead_ms"), "lost_orders", "lost_revenue")


def orders_late_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The orders that pushed the 15 s windows (5 s grace) past later orders."""
    return late_causes(timed_orders(read_log(spark, base_dir, "order_events")), 15_000, 5_000)


def final_windows(totals: DataFrame, grace_ms: int) -> DataFrame:
    """Keep windows closed at the end of the input: end + grace <= the type's
    greatest event time.

    The order holding its type's greatest event time is never late (its
    stream time is its own event time), so that maximum is the greatest
    ``_max_event_ms`` over the type's window totals, and the order log is not
    read a second time.  The per-type maximum has one row per order type (two
    valid types), so broadcasting it is safe."""
    closing = totals.groupBy("order_type").agg(F.max("_max_event_ms").alias("_type_max_ms"))
    return (totals.join(F.broadcast(closing), "order_type")
            .where(F.col("window_end_ms") + F.lit(grace_ms) <= F.col("_type_max_ms"))
            .drop("_type_max_ms"))


def orders_window_count_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final counts of 15 s windows (5 s grace) closed by the end of the stream."""
    timed = timed_orders(read_log(spark, base_dir, "order_events"))
    counted = windowed_orders(timed, 15_000, 5_000).where("on_time")
    t = final_windows(window_totals(counted, False), 5_000)
    return _present(t, with_revenue=False)


def orders_window_bounds_local(spark: SparkSession, base_dir: str,
                               zone: str = DISPLAY_ZONE) -> DataFrame:
    """15 s revenue windows with bounds shown as wall-clock time in ``zone``."""
    t = order_window_totals(spark, base_dir, 15_000, 5_000)
    start = tc.instant_from_millis(F.col("window_start_ms"))
    end = tc.instant_from_millis(F.col("window_end_ms"))
    return t.select("order_type", "location_id", start.alias("window_start"),
                    tc.local_wall_clock(start, zone).alias("start_local"),
                    tc.local_wall_clock(end, zone).alias("end_local"), "revenue")


def orders_sliding_window_totals(spark: SparkSession, base_dir: str,
                                 diff_ms: int = 3_000) -> DataFrame:
    """Count and revenue per type and store over record-anchored sliding
    windows of 3 s, both ends inclusive, on event time.

    Valid orders without an amount threshold; every valid order counts (the
    windows are anchored on the records themselves, so no grace applies).
    """
    o = read_log(spark, base_dir, "order_events").select(*_ORDER_COLS)
    v = with_event_time(o, distinct=True).where(is_valid_order(None))
    w = sliding_windows(v, ["order_type", "location_id"], "event_ms", diff_ms,
                        {"order_count": F.lit(1).cast("long"), "revenue": F.col("final_amount")})
    return w.select("order_type", "location_id", *window_bounds(),
                    F.col("order_count").cast("long").alias("order_count"),
                    F.col("revenue").cast("decimal(28,2)").alias("revenue"))


def _store_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, "store_updates").select(
        "msg_key", "msg_partition", "msg_offset", "record_ts", "store")


def orders_window_count_with_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final 3 s window counts (no grace, no threshold) joined to each store's
    value as of the window's end."""
    timed = timed_orders(read_log(spark, base_dir, "order_events"), None)
    counted = windowed_orders(timed, 3_000, 0).where("on_time")
    final = final_windows(window_totals(counted, False), 0)
    stores = _store_changelog(spark, base_dir)
    j = asof_join(final.withColumnRenamed("location_id", "msg_key"), stores, "msg_key",
                  F.col("window_end_ms"), tc.millis("record_ts"), F.col("store"),
                  how="inner", value_name="store")
    return j.select("order_type", F.col("msg_key").alias("location_id"), *window_bounds(),
                    "order_count", "store")


def orders_window_revenue_with_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every update of the 15 s window revenue (5 s grace), each joined to the
    store's value as of the order's event time."""
    timed = timed_orders(read_log(spark, base_dir, "order_events"))
    counted = windowed_orders(timed, 15_000, 5_000).where("on_time")
    # A window holds at most 15 s of one store's orders: a bounded partition.
    w = (Window.partitionBy("order_type", "location_id", "window_start_ms")
         .orderBy("record_ts", "msg_partition", "msg_offset")
         .rowsBetween(Window.unboundedPreceding, 0))
    running = counted.select(
        "msg_partition", "msg_offset", "order_type", "location_id", "window_start_ms",
        "window_end_ms", "event_ms",
        F.count(F.lit(1)).over(w).alias("order_count"),
        F.sum("final_amount").over(w).cast("decimal(28,2)").alias("revenue"))
    stores = _store_changelog(spark, base_dir)
    j = asof_join(running.withColumnRenamed("location_id", "msg_key"), stores, "msg_key",
                  F.col("event_ms"), tc.millis("record_ts"), F.col("store"), how="inner",
                  value_name="store")
    return j.select("msg_partition", "msg_offset", "order_type",
                    F.col("msg_key").alias("location_id"), *window_bounds(), "order_count",
                    "revenue", "store")
