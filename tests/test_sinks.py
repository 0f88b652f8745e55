"""Sinks write rows that read back unchanged; metrics observe without changing rows."""

from pyspark.sql import functions as F

from keyledger.plans import greetings as gr
from keyledger.plans import order_json as oj
from keyledger.plans import orders as od
from keyledger.plans.results import maintain_revenue_changelog
from keyledger.sources.logs import read_log
from tests.compare import bag, rows_of_spark
from tests.conftest import data

BASE = data("odd")


def test_route_folders(spark, tmp_dir):
    routes = od.orders_revenue_routes(spark, BASE)
    od.write_revenue_routes(routes, f"{tmp_dir}/routes")
    back = spark.read.parquet(f"{tmp_dir}/routes")
    assert bag(rows_of_spark(back.select(*routes.columns))) == bag(rows_of_spark(routes))
    general = spark.read.parquet(f"{tmp_dir}/routes/route=general_orders")
    assert general.count() == routes.where("route = 'general_orders'").count()


def test_trace_lines_text_folder(spark, tmp_dir):
    lines = oj.orders_trace_lines(spark, BASE)
    oj.write_trace_lines(lines, f"{tmp_dir}/trace")
    back = spark.read.text(f"{tmp_dir}/trace")
    assert sorted(r.value for r in back.collect()) == sorted(r.line for r in lines.collect())


def test_guarded_writer_skips_oversized(spark, tmp_dir):
    rows = gr.suffixed_greetings(spark, BASE)
    gr.write_guarded(rows, f"{tmp_dir}/out", f"{tmp_dir}/rejects", limit_bytes=64)
    out = spark.read.parquet(f"{tmp_dir}/out")
    rejects = spark.read.parquet(f"{tmp_dir}/rejects")
    assert out.count() + rejects.count() == rows.count()
    assert rejects.where(F.col("size_bytes") <= 64).count() == 0


def test_maintained_changelog_is_readable_by_name(spark, tmp_dir):
    log, current = maintain_revenue_changelog(od.orders_revenue_changelog(spark, BASE),
                                              f"{tmp_dir}/results")
    assert spark.table("orders_revenue_changelog").count() == log.count()
    expected = od.orders_revenue(spark, BASE)
    assert bag(rows_of_spark(spark.table("orders_revenue_current")
                             .select(*expected.columns))) == bag(rows_of_spark(expected))


def test_flow_observation_passes_rows_through(spark, tmp_dir):
    orders = read_log(spark, BASE, "order_events")
    observed, obs = od.observe_flow(orders)
    observed.write.mode("overwrite").parquet(f"{tmp_dir}/flow")
    m = obs.get
    assert m["records_read"] == orders.count()
    assert spark.read.parquet(f"{tmp_dir}/flow").count() == orders.count()
    flow = od.orders_flow_metrics(spark, BASE).collect()[0]
    assert m == flow.asDict()
