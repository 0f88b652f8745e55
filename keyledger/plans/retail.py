"""End-to-end retail order jobs (streaming), and the queryable order service.

Three presets of one pipeline over the order stream:

* store totals: orders above 10.00; all-time count and revenue per type and
  store, left-joined to the store's current value; 15 s final window counts
  (5 s grace) and the 15 s window revenue of live stores;
* store keyed: no amount threshold; totals inner-joined to live stores; 3 s
  final window counts (no grace) and 3 s window revenue, both read for live
  stores;
* query service: maintained all-time, 60 s count (15 s grace) and 15 s
  revenue (5 s grace) tables per type, answering the read queries.

Each job runs its streaming queries to the end of the available input under
the shared work root; all sinks are restart-safe (file sink commit log, or
per-batch folders overwritten on replay), so a stopped job restarted on the
same folders gives the result of one uninterrupted run.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.plans import order_queries as oq
from keyledger.plans.orders import MIN_AMOUNT, store_snapshot
from keyledger.session import new_run_dir
from keyledger.streaming.jobs import orders_totals_table
from keyledger.streaming.order_windows import WindowTable, maintained_windows, run_order_windows
from keyledger.streaming.runner import read_stream


@dataclass
class RetailRun:
    """Folders and window tables of one retail job."""

    work: str
    counts: WindowTable
    revenue: WindowTable

    def folder(self, name: str) -> str:
        return f"{self.work}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.work}/checkpoints/{name}"


def _run_job(spark: SparkSession, base_dir: str, work: str, count_ms: tuple[int, int],
             revenue_ms: tuple[int, int], final: bool, threshold: Decimal | None) -> RetailRun:
    """Bring a job's all-time totals and its tables of window counts and window
    revenue (size and grace of each given) up to the end of the log."""
    r = RetailRun(work, WindowTable(f"{work}/windows", *count_ms, final=final),
                  WindowTable(f"{work}/windows", *revenue_ms))
    run_order_windows(read_stream(spark, base_dir, "order_events"), [r.counts, r.revenue], r.folder("window_state"),
                      r.checkpoint("windows"), threshold, totals_dir=r.folder("totals"))
    return r


def run_store_totals_job(spark: SparkSession, base_dir: str, work: str) -> RetailRun:
    return _run_job(spark, base_dir, work, (15_000, 5_000), (15_000, 5_000), final=True, threshold=MIN_AMOUNT)


def retail_store_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per type and store, all-time count and revenue of orders above 10.00,
    with the store's current value (null when unknown or closed)."""
    r = run_store_totals_job(spark, base_dir, new_run_dir(spark, "retail_store_totals_job"))
    totals = orders_totals_table(spark, r.folder("totals"))
    stores = store_snapshot(spark, base_dir).select(F.col("location_id").alias("_sk"), "store")
    return totals.join(stores, totals.location_id == stores._sk, "left").drop("_sk")


def run_store_keyed_job(spark: SparkSession, base_dir: str, work: str) -> RetailRun:
    return _run_job(spark, base_dir, work, (3_000, 0), (3_000, 0), final=True, threshold=None)


def retail_store_keyed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time count and revenue per type and store (no threshold),
    inner-joined to live stores."""
    r = run_store_keyed_job(spark, base_dir, new_run_dir(spark, "retail_store_keyed_job"))
    totals = orders_totals_table(spark, r.folder("totals"))
    stores = store_snapshot(spark, base_dir).select(F.col("location_id").alias("_sk"), "store")
    return totals.join(stores, totals.location_id == stores._sk, "inner").drop("_sk")


class RetailService:
    """Read queries answered from the maintained tables of a service run.

    The tables are registered as temporary views (``order_totals``,
    ``order_window_counts``, ``order_window_revenue``) so they are readable
    by name; the methods are the service's read API."""

    def __init__(self, spark: SparkSession, run_: RetailRun):
        self.spark = spark
        self.totals = orders_totals_table(spark, run_.folder("totals"))
        self.window_counts = self._windows(run_.counts)
        self.window_revenue = self._windows(run_.revenue)
        self.totals.createOrReplaceTempView("order_totals")
        self.window_counts.createOrReplaceTempView("order_window_counts")
        self.window_revenue.createOrReplaceTempView("order_window_revenue")

    def _windows(self, table: WindowTable) -> DataFrame:
        return maintained_windows(self.spark, table).select("order_type", "location_id",
                          F.unix_millis("window_start").alias("window_start_ms"),
                          F.unix_millis("window_end").alias("window_end_ms"),
                          "order_count", "revenue")

    def count_by_type(self, route: str) -> DataFrame:
        return oq.count_by_type(self.totals, route)

    def count_by_location(self, route: str, location_id: str) -> DataFrame:
        return oq.count_by_location(self.totals, route, location_id)

    def count_all(self) -> DataFrame:
        return oq.count_all(self.totals)

    def revenue_by_type(self, route: str) -> DataFrame:
        return oq.revenue_by_type(self.totals, route)

    def revenue_by_location(self, route: str, location_id: str) -> DataFrame:
        return oq.revenue_by_location(self.totals, route, location_id)

    def revenue_all(self) -> DataFrame:
        return oq.revenue_all(self.totals)

    def window_count_by_type(self, route: str) -> DataFrame:
        return oq.window_count_by_type(self.window_counts, route)

    def window_count_all(self) -> DataFrame:
        return oq.window_count_all(self.window_counts)

    def window_count_range(self, from_time: str | None, to_time: str | None) -> DataFrame:
        return oq.window_count_range(self.window_counts, from_time, to_time)

    def window_revenue_by_type(self, route: str) -> DataFrame:
        return oq.window_revenue_by_type(self.window_revenue, route)

    def window_backward(self) -> DataFrame:
        return oq.window_backward(self.window_counts)


def run_query_service(spark: SparkSession, base_dir: str, work: str) -> RetailRun:
    return _run_job(spark, base_dir, work, (60_000, 15_000), (15_000, 5_000), final=False, threshold=MIN_AMOUNT)


def retail_query_service_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain the service's tables from the order stream; returns the
    all-time totals per type and store as the service serves them."""
    r = run_query_service(spark, base_dir, new_run_dir(spark, "retail_query_service_job"))
    service = RetailService(spark, r)
    return service.totals.select("order_type", "location_id", "order_count", "revenue")


def retail_service_windows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both window tables that the service keeps, one below the other: 60 s
    counts (15 s grace) and 15 s revenue (5 s grace) per type and store."""
    r = run_query_service(spark, base_dir, new_run_dir(spark, "retail_service_windows_job"))
    columns = ["order_type", "location_id", "window_start", "window_end", "order_count"]
    counts = maintained_windows(spark, r.counts).select(F.lit("count").alias("measure"), *columns,
                                                       F.lit(None).cast("decimal(28,2)").alias("revenue"))
    return counts.unionAll(maintained_windows(spark, r.revenue).select(F.lit("revenue"), *columns, "revenue"))


def retail_store_window_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 s window revenue that the store totals job keeps, for live stores
    and with each store's present value."""
    r = run_store_totals_job(spark, base_dir, new_run_dir(spark, "retail_store_window_revenue"))
    return maintained_windows(spark, r.revenue, base_dir).select(
        "order_type", "location_id", "window_start", "window_end", "order_count", "revenue", "store")
