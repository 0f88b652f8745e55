"""Order stream: validity, routing, all-time totals, stores and event time.

An order counts when its type is exactly ``GENERAL`` or ``RESTAURANT`` (case
and spaces matter), it names a store and carries an amount; most jobs also
require the amount to exceed 10.00.  Repeated order ids all count: the record,
identified by ``(msg_partition, msg_offset)``, is the unit.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.functions import timecols as tc
from keyledger.operators.ordered import Scan, offset_bucket, ordered_scan, time_bucket
from keyledger.operators.tables import latest_values
from keyledger.sources.logs import distinct_records, read_log
from keyledger.sources.schemas import ORDER_TYPES, STORE

# Orders must exceed this amount in the thresholded jobs.
MIN_AMOUNT = Decimal("10.00")
# Order times are local wall-clock times at this fixed offset from UTC (hours).
ORDER_TIME_OFFSET_HOURS = -6
# Offsets per bucket when scanning a partition in offset order.
OFFSET_BUCKET = 100_000

BRANCHES = (("general", "GENERAL"), ("restaurant", "RESTAURANT"))
ROUTES = (("general_orders", "GENERAL"), ("restaurant_orders", "RESTAURANT"))


def above(amount: Column, threshold: Decimal = MIN_AMOUNT) -> Column:
    """Strict decimal comparison.  A null amount gives null, which filters,
    ``when`` and ``count_if`` treat as false; kept as a plain comparison so
    the parquet scan can skip row groups with it."""
    return amount > F.lit(threshold).cast("decimal(18,2)")


def is_valid_order(threshold: Decimal | None = MIN_AMOUNT) -> Column:
    cond = (F.col("order_type").isin(*ORDER_TYPES) & F.col("location_id").isNotNull()
            & F.col("final_amount").isNotNull())
    if threshold is not None:
        cond = cond & above(F.col("final_amount"), threshold)
    return cond


TOTALS_COLS = ("msg_partition", "msg_offset", "record_ts", "order_type", "location_id",
               "final_amount")


def valid_orders(orders: DataFrame, threshold: Decimal | None = MIN_AMOUNT,
                 columns: tuple[str, ...] = TOTALS_COLS) -> DataFrame:
    """Each valid order record once, projected to ``columns``.  Filter and
    projection run before de-duplication (copies agree), so only the
    surviving rows' needed columns are shuffled."""
    kept = orders.where(is_valid_order(threshold)).select(*columns)
    return distinct_records(kept, "order_events")


def order_totals(valid: DataFrame) -> DataFrame:
    """All-time count and exact decimal revenue per order type and store."""
    return (valid.groupBy("order_type", "location_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("final_amount").cast("decimal(28,2)").alias("revenue")))


def store_table(stores: DataFrame) -> DataFrame:
    """Live stores: the latest value per key; tombstones delete, null keys skip."""
    snap = latest_values(stores, "msg_key", ["store"])
    return snap.select(F.col("msg_key").alias("location_id"), F.col("store").cast(STORE),
                       F.col("record_ts").alias("updated_ts"))


def total_revenue_struct() -> Column:
    return F.struct(F.col("location_id"),
                    F.col("order_count").alias("running_order_count"),
                    F.col("revenue").alias("running_revenue"))


# ---------------------------------------------------------------- queries

def orders_over_ten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose final amount is strictly above 10.00, each record once."""
    o = read_log(spark, base_dir, "order_events").where(above(F.col("final_amount")))
    return distinct_records(o.select("msg_partition", "msg_offset", "order_id", "location_id",
                                     "final_amount", "order_type"), "order_events")


def branch_column() -> Column:
    """First matching branch wins; no default branch, so others get null."""
    c = None
    for name, t in BRANCHES:
        c = F.when(F.col("order_type") == t, F.lit(name)) if c is None else \
            c.when(F.col("order_type") == t, F.lit(name))
    return c


def orders_branch_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders above 10.00 routed to the general or restaurant branch."""
    o = read_log(spark, base_dir, "order_events").where(above(F.col("final_amount")))
    o = o.withColumn("branch", branch_column()).where(F.col("branch").isNotNull())
    return distinct_records(o.select("msg_partition", "msg_offset", "order_id", "location_id",
                                     "final_amount", "branch"), "order_events")


def revenue_routes(orders: DataFrame) -> DataFrame:
    route = None
    for name, t in ROUTES:
        route = F.when(F.col("order_type") == t, F.lit(name)) if route is None else \
            route.when(F.col("order_type") == t, F.lit(name))
    o = orders.where(above(F.col("final_amount"))).withColumn("route", route)
    return distinct_records(o.where(F.col("route").isNotNull()).select(
        "msg_partition", "msg_offset", "route", "msg_key", "location_id", "final_amount"),
        "order_events")


def orders_revenue_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue records (store, amount) of orders above 10.00, routed by type."""
    return revenue_routes(read_log(spark, base_dir, "order_events"))


def write_revenue_routes(routes: DataFrame, out_dir: str) -> None:
    """One output folder per route (``route=general_orders`` ...) under a new
    ``out_dir``."""
    routes.write.mode("errorifexists").partitionBy("route").parquet(out_dir)


def orders_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid orders above 10.00 per type and store, over all time."""
    t = order_totals(valid_orders(read_log(spark, base_dir, "order_events")))
    return t.select("order_type", "location_id", "order_count")


def orders_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and exact revenue of valid orders above 10.00 per type and store."""
    return order_totals(valid_orders(read_log(spark, base_dir, "order_events")))


def store_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest live value per store from the store changelog."""
    return store_table(read_log(spark, base_dir, "store_updates"))


def _with_store(totals: DataFrame, stores: DataFrame, how: str) -> DataFrame:
    s = stores.select(F.col("location_id").alias("_store_key"), "store")
    return totals.join(s, totals.location_id == s._store_key, how).drop("_store_key")


def orders_count_with_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time counts (no threshold) inner-joined to live stores."""
    t = order_totals(valid_orders(read_log(spark, base_dir, "order_events"), None))
    j = _with_store(t, store_snapshot(spark, base_dir), "inner")
    return j.select("order_type", "location_id", "order_count", "store")


def orders_revenue_with_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time revenue records (no threshold) inner-joined to live stores."""
    t = order_totals(valid_orders(read_log(spark, base_dir, "order_events"), None))
    j = _with_store(t, store_snapshot(spark, base_dir), "inner")
    return j.select("order_type", "location_id", total_revenue_struct().alias("total_revenue"),
                    "store")


def orders_revenue_with_store_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of orders above 10.00, left-joined so unknown stores keep theirs."""
    t = order_totals(valid_orders(read_log(spark, base_dir, "order_events")))
    j = _with_store(t, store_snapshot(spark, base_dir), "left")
    return j.select("order_type", "location_id", total_revenue_struct().alias("total_revenue"),
                    "store")


def revenue_changelog(valid: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Running count and revenue of each (type, store) after every valid order,
    in arrival order, computed by a bucketed ordered scan so a hot store is
    spread over many tasks."""
    rec_ms = tc.millis("record_ts")
    out = ordered_scan(
        valid, ["order_type", "location_id"], time_bucket(rec_ms, bucket_ms),
        [F.col("record_ts"), F.col("msg_partition"), F.col("msg_offset")],
        [Scan("running_order_count", F.lit(1).cast("long"), "sum"),
         Scan("running_revenue", F.col("final_amount"), "sum")])
    return out.select("msg_partition", "msg_offset", "order_type", "location_id",
                      F.col("running_order_count").cast("long").alias("running_order_count"),
                      F.col("running_revenue").cast("decimal(28,2)").alias("running_revenue"))


def orders_revenue_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count and revenue per type and store after each valid order."""
    return revenue_changelog(valid_orders(read_log(spark, base_dir, "order_events")))


def current_from_changelog(changelog: DataFrame) -> DataFrame:
    """The current value per (type, store) of a revenue changelog: its row with
    the largest running count."""
    latest = changelog.groupBy("order_type", "location_id").agg(
        F.max_by(F.struct("running_order_count", "running_revenue"),
                 F.col("running_order_count")).alias("v"))
    return latest.select("order_type", "location_id",
                         F.col("v.running_order_count").alias("order_count"),
                         F.col("v.running_revenue").alias("revenue"))


def orders_revenue_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current count and revenue per type and store, read from the
    maintained revenue changelog (its latest row per pair)."""
    return current_from_changelog(orders_revenue_changelog(spark, base_dir))


def flow_counts(orders: DataFrame) -> DataFrame:
    """Record counts at each stage of the order flow, as one row."""
    per_record = orders.groupBy("msg_partition", "msg_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("final_amount").alias("final_amount"),
        F.first("order_type").alias("order_type"))
    kept = above(F.col("final_amount"))
    t = F.col("order_type")
    return per_record.agg(
        F.sum("copies").cast("long").alias("records_read"),
        F.count(F.lit(1)).alias("records_distinct"),
        F.count_if(kept).alias("above_threshold"),
        F.count_if(kept & (t == "GENERAL")).alias("general"),
        F.count_if(kept & (t == "RESTAURANT")).alias("restaurant"),
    ).select("*", (F.col("above_threshold") - F.col("general") - F.col("restaurant"))
             .alias("unmatched")).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ("records_read", "records_distinct", "above_threshold", "general", "restaurant",
           "unmatched")])


def orders_flow_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of order records read, distinct, above 10.00, per branch, unmatched."""
    return flow_counts(read_log(spark, base_dir, "order_events"))


def observe_flow(orders: DataFrame, name: str = "orders_flow") -> tuple[DataFrame, Observation]:
    """Attach the counts of ``flow_counts`` to a pass-through of the records.

    The returned DataFrame has the input's rows, copies included.  Once an
    action (typically the write of the flow's output) runs, ``observation.get``
    holds the six counts, taken in the same pass.  Copies are told apart by a
    number within their record, so records are shuffled once by identity.
    """
    obs = Observation(name)
    copies = Window.partitionBy("msg_partition", "msg_offset").orderBy("record_ts")
    first = F.col("_copy") == 1
    kept = first & above(F.col("final_amount"))
    t = F.col("order_type")
    branch = F.coalesce(t.isin("GENERAL", "RESTAURANT"), F.lit(False))
    observed = orders.withColumn("_copy", F.row_number().over(copies)).observe(
        obs,
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(first).alias("records_distinct"),
        F.count_if(kept).alias("above_threshold"),
        F.count_if(kept & (t == "GENERAL")).alias("general"),
        F.count_if(kept & (t == "RESTAURANT")).alias("restaurant"),
        F.count_if(kept & ~branch).alias("unmatched"))
    return observed.drop("_copy"), obs


# ---------------------------------------------------------------- event time

def with_event_time(orders: DataFrame, offset_hours: float = ORDER_TIME_OFFSET_HOURS,
                    bucket: int = OFFSET_BUCKET, distinct: bool = False,
                    order: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Add ``event_ms`` / ``event_ts`` (millisecond instants) and ``is_fallback``.

    The event time is the local order time read at a fixed UTC offset (no
    daylight saving), cut to milliseconds.  Without an order time the record
    takes its partition's time: the greatest event time of the records before
    it in the same partition (by offset), or its own log time when it is the
    partition's first record.  The running maximum is an ordered scan over
    offset buckets, so one partition is never a single task.

    ``orders`` must hold all records of each partition (filter valid orders
    afterwards, not before), each once unless ``distinct`` is set, in which
    case copies are dropped on the scan's own shuffle.  ``order`` tells apart
    the rows of a partition, by offset first.
    """
    us = tc.wall_micros("ordered_at") - F.lit(int(offset_hours * 3_600_000_000))
    # A row per partition of the log, so small enough to broadcast.
    first = orders.groupBy("msg_partition").agg(F.min("msg_offset").alias("_first_offset"))
    known = (F.when(F.col("ordered_at").isNotNull(), tc.millis(tc.instant_from_micros(us)))
             .when(F.col("msg_offset") == F.col("_first_offset"), tc.millis("record_ts")))
    d = (orders.join(F.broadcast(first), "msg_partition").withColumn("_known_ms", known).drop("_first_offset")
         .withColumn("is_fallback", F.col("ordered_at").isNull()))
    d = ordered_scan(
        d, ["msg_partition"], offset_bucket(F.col("msg_offset"), bucket), [F.col(c) for c in order],
        [Scan("_prev_max", F.col("_known_ms"), "max")], inclusive=False, distinct=distinct)
    return (d.withColumn("event_ms", F.coalesce("_known_ms", "_prev_max"))
            .withColumn("event_ts", tc.instant_from_millis(F.col("event_ms")))
            .select(*orders.columns, "event_ms", "event_ts", "is_fallback"))


def orders_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's event time, with the partition-time fallback."""
    o = read_log(spark, base_dir, "order_events").select(
        "msg_partition", "msg_offset", "record_ts", "order_id", "ordered_at")
    return with_event_time(o, distinct=True).select(
        "msg_partition", "msg_offset", "order_id", "event_ts", "is_fallback")
