"""Plan checks: batch jobs stay JVM-side and never build all pairs."""

import re

import pytest

from tests.conftest import data
from tests.registry import QUERIES

STREAMING = {n for n in QUERIES if "stream" in n or n.startswith("retail_")}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - STREAMING))
def test_batch_plan_has_no_python_or_cross_join(spark, name):
    plan = _plan(QUERIES[name](spark, data("sf0.001")))
    assert not [f for f in FORBIDDEN if f in plan]


def test_scan_reads_only_needed_columns(spark):
    from keyledger.plans import orders as od
    plan = _plan(od.orders_count(spark, data("sf0.001")))
    assert "line_items" not in plan and "ordered_at" not in plan


def test_threshold_is_pushed_to_the_scan(spark):
    from keyledger.plans import orders as od
    plan = _plan(od.orders_over_ten(spark, data("sf0.001")))
    assert "PushedFilters" in plan and "GreaterThan(final_amount" in plan


def _shuffles_of(df, column: str) -> int:
    """How many exchanges move the values of ``column``."""
    plan = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return sum(f"{column}#" in line for line in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan))


def test_event_time_shuffles_each_order_once_and_hashes_none(spark):
    from keyledger.plans import orders as od
    from keyledger.sources.logs import read_log
    orders = read_log(spark, data("sf0.001"), "order_events").select(
        "msg_partition", "msg_offset", "record_ts", "location_id", "ordered_at")
    timed = od.with_event_time(orders, distinct=True)
    assert _shuffles_of(timed, "location_id") == 1
    assert not re.search(r"HashAggregate\(keys=\[[^]]*location_id", _plan(timed))


def test_totals_by_stream_time_slice_need_no_further_shuffle(spark):
    from keyledger.plans import order_windows as ow
    orders = spark.createDataFrame([], "order_type string, location_id string, event_ms long, record_ts timestamp, "
                                       "msg_partition int, msg_offset long")
    timed = ow.with_stream_time(orders, bucket_name="slice")
    assert _shuffles_of(timed.groupBy("order_type", "slice", "location_id").count(), "location_id") == 1


def test_scan_shuffles_no_second_copy_of_the_scanned_column(spark):
    from keyledger.operators.ordered import Scan, ordered_scan
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([], "k int, at long, v long")
    scanned = ordered_scan(rows, ["k"], F.col("at"), [F.col("at")], [Scan("most", F.col("v"), "max")], partitions=3)
    assert _shuffles_of(scanned, "v") == 1
    assert _shuffles_of(scanned, "_scan_in0") == 1  # the buckets' totals only
