"""Read queries over the maintained order results.

The retail service maintains, per order type, all-time totals (count and
revenue) and two windowed tables (60 s counts with 15 s grace, 15 s revenue
with 5 s grace, open windows included).  The read functions take such a
result table and answer one request; the ``(spark, base_dir)`` forms build
the result tables from the order log first.  A type is named by its result
(``general_orders`` or ``restaurant_orders``); any other name is an error.
Window bounds are returned as UTC wall-clock times.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions import timecols as tc
from keyledger.operators.ordered import global_position, time_bucket
from keyledger.plans.order_windows import order_window_totals
from keyledger.plans.orders import order_totals, valid_orders
from keyledger.sources.logs import read_log
from keyledger.sources.schemas import TYPE_ROUTES

COUNT_WINDOW_MS, COUNT_GRACE_MS = 60_000, 15_000
REVENUE_WINDOW_MS, REVENUE_GRACE_MS = 15_000, 5_000


def order_type_of(route: str) -> str:
    try:
        return TYPE_ROUTES[route]
    except KeyError:
        raise ValueError(f"unknown order type {route!r}; use one of {sorted(TYPE_ROUTES)}") \
            from None


# ------------------------------------------------------------ maintained tables

def totals_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time totals per (order_type, location_id): order_count, revenue."""
    return order_totals(valid_orders(read_log(spark, base_dir, "order_events")))


def window_count_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """60 s window counts per type and store (15 s grace), epoch-ms bounds."""
    return order_window_totals(spark, base_dir, COUNT_WINDOW_MS, COUNT_GRACE_MS,
                               with_revenue=False)


def window_revenue_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """15 s window count and revenue per type and store (5 s grace)."""
    return order_window_totals(spark, base_dir, REVENUE_WINDOW_MS, REVENUE_GRACE_MS)


# ------------------------------------------------------------ reads

def _revenue_record():
    return F.struct(F.col("location_id"), F.col("order_count").alias("running_order_count"),
                    F.col("revenue").cast("decimal(28,2)").alias("running_revenue"))


def _bounds():
    return [tc.utc_wall_clock(tc.instant_from_millis(F.col("window_start_ms")))
            .alias("start_window"),
            tc.utc_wall_clock(tc.instant_from_millis(F.col("window_end_ms")))
            .alias("end_window")]


def count_by_type(totals: DataFrame, route: str) -> DataFrame:
    t = order_type_of(route)
    return totals.where(F.col("order_type") == t).select("location_id", "order_count")


def count_by_location(totals: DataFrame, route: str, location_id: str) -> DataFrame:
    """One row, or none when the store has no order of that type."""
    return count_by_type(totals, route).where(F.col("location_id") == F.lit(location_id))


def count_all(totals: DataFrame) -> DataFrame:
    parts = [count_by_type(totals, r).withColumn("order_type", F.lit(t))
             for r, t in TYPE_ROUTES.items()]
    return parts[0].unionByName(parts[1])


def revenue_by_type(totals: DataFrame, route: str) -> DataFrame:
    t = order_type_of(route)
    return totals.where(F.col("order_type") == t).select(
        "location_id", F.lit(t).alias("order_type"), _revenue_record().alias("total_revenue"))


def revenue_by_location(totals: DataFrame, route: str, location_id: str) -> DataFrame:
    return revenue_by_type(totals, route).where(F.col("location_id") == F.lit(location_id))


def revenue_all(totals: DataFrame) -> DataFrame:
    parts = [revenue_by_type(totals, r) for r in TYPE_ROUTES]
    return parts[0].unionByName(parts[1])


def window_count_by_type(windows: DataFrame, route: str) -> DataFrame:
    t = order_type_of(route)
    return windows.where(F.col("order_type") == t).select(
        "location_id", "order_count", F.lit(t).alias("order_type"), *_bounds())


def window_count_all(windows: DataFrame) -> DataFrame:
    parts = [window_count_by_type(windows, r) for r in TYPE_ROUTES]
    return parts[0].unionByName(parts[1])


def window_count_range(windows: DataFrame, from_time: str | None, to_time: str | None
                       ) -> DataFrame:
    """Windows whose start lies in ``[from_time, to_time]`` (ISO local times
    read as UTC); all windows when a bound is missing."""
    rows = window_count_all(windows)
    if not from_time or not to_time:
        return rows
    lo, hi = (F.lit(datetime.fromisoformat(x).isoformat()).cast("timestamp_ntz")
              for x in (from_time, to_time))
    return rows.where(F.col("start_window").between(lo, hi))


def window_revenue_by_type(windows: DataFrame, route: str) -> DataFrame:
    t = order_type_of(route)
    return windows.where(F.col("order_type") == t).select(
        "location_id", _revenue_record().alias("total_revenue"), F.lit(t).alias("order_type"),
        *_bounds())


def window_backward(windows: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """All window counts, latest window first (then store, then type, both
    descending), with their 1-based position in that order."""
    rows = window_count_all(windows.where(F.col("order_type").isin(*TYPE_ROUTES.values())))
    rows = rows.withColumn("_start_ms", (tc.wall_micros("start_window") / F.lit(1000))
                           .cast("long"))
    order = [F.col("_start_ms").desc(), F.col("location_id").desc(), F.col("order_type").desc()]
    ranked = global_position(rows, order, -time_bucket(F.col("_start_ms"), bucket_ms))
    return ranked.select("position", "location_id", "order_count", "order_type",
                         "start_window", "end_window").orderBy("position")


# ------------------------------------------------------------ (spark, base_dir) forms

def query_count_by_type(spark: SparkSession, base_dir: str, route: str = "general_orders"
                        ) -> DataFrame:
    """All-time order count per store for one order type."""
    return count_by_type(totals_table(spark, base_dir), route)


def query_count_by_location(spark: SparkSession, base_dir: str,
                            route: str = "restaurant_orders", location_id: str = "LOC-00042"
                            ) -> DataFrame:
    """All-time order count of one store for one type; no row when none."""
    return count_by_location(totals_table(spark, base_dir), route, location_id)


def query_count_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time counts per store of both types, listed one after the other."""
    return count_all(totals_table(spark, base_dir))


def query_revenue_by_type(spark: SparkSession, base_dir: str,
                          route: str = "restaurant_orders") -> DataFrame:
    """All-time revenue record per store for one type."""
    return revenue_by_type(totals_table(spark, base_dir), route)


def query_revenue_by_location(spark: SparkSession, base_dir: str,
                              route: str = "general_orders", location_id: str = "LOC-00042"
                              ) -> DataFrame:
    """All-time revenue record of one store for one type; no row when none."""
    return revenue_by_location(totals_table(spark, base_dir), route, location_id)


def query_revenue_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time revenue records of both types."""
    return revenue_all(totals_table(spark, base_dir))


def query_window_count_by_type(spark: SparkSession, base_dir: str,
                               route: str = "general_orders") -> DataFrame:
    """60 s window counts per store for one type, open windows included."""
    return window_count_by_type(window_count_table(spark, base_dir), route)


def query_window_count_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """60 s window counts of both types."""
    return window_count_all(window_count_table(spark, base_dir))


def query_window_count_range(spark: SparkSession, base_dir: str,
                             from_time: str | None = "2026-03-04T00:00:00",
                             to_time: str | None = "2026-03-04T06:00:00") -> DataFrame:
    """60 s window counts whose start lies in a UTC time range."""
    return window_count_range(window_count_table(spark, base_dir), from_time, to_time)


def query_window_revenue_by_type(spark: SparkSession, base_dir: str,
                                 route: str = "restaurant_orders") -> DataFrame:
    """15 s window revenue records per store for one type."""
    return window_revenue_by_type(window_revenue_table(spark, base_dir), route)


def query_window_backward(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 60 s window counts, latest window first, with their position."""
    return window_backward(window_count_table(spark, base_dir))
