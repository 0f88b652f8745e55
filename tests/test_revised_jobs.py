"""Jobs revised by late records: files in shuffled order, with copies, a stop
and a restart must give the batch results."""

from pyspark.sql import functions as F

from keyledger.plans import abbreviations as ab
from keyledger.plans import order_json as oj
from keyledger.plans import order_windows as ow
from keyledger.plans import orders as od
from keyledger.plans import words as wd
from keyledger.sources.logs import read_log
from keyledger.streaming import jobs as sj
from keyledger.streaming import order_windows
from keyledger.streaming import revised_jobs as rj
from keyledger.streaming.runner import read_stream_dir
from tests.test_streaming import SOURCE, release, same, split_log, two_runs


def two_logs(spark, tmp_dir, tables, run):
    """Run twice over both logs, each in three shuffled files."""
    folders = [f"{tmp_dir}/{t}" for t in tables]
    names = [split_log(spark, t, f, 3, shuffle=True) for t, f in zip(tables, folders)]
    for some in (slice(0, 1), slice(1, 3)):
        for files, folder in zip(names, folders):
            release(files[some], folder)
        out = run(*(read_stream_dir(spark, f, t, 1) for t, f in zip(tables, folders)))
    return out


def test_sliding_counts(spark, tmp_dir):
    found = []
    two_runs(spark, tmp_dir, "word_msgs", lambda s: found.append(
        rj.run_sliding_counts(s, f"{tmp_dir}/work", f"{tmp_dir}/ck")), shuffle=True)
    rows = found[-1].read(spark).select("msg_key", *rj.window_bounds(), "word_count")
    same(wd.words_sliding_counts(spark, SOURCE), rows)


def test_word_aggregates(spark, tmp_dir):
    found = []
    two_runs(spark, tmp_dir, "word_msgs", lambda s: found.append(
        rj.run_word_aggregates(s, f"{tmp_dir}/work", f"{tmp_dir}/ck")), shuffle=True)
    rows = rj.word_aggregates(found[-1].read(spark))
    same(wd.words_aggregate_list(spark, SOURCE), rows.select("msg_key", "value_list", "running_count"))
    same(wd.words_aggregate_set(spark, SOURCE), rows.select("msg_key", "value_set", "running_count"))
    same(wd.words_reduce_concat(spark, SOURCE), rows.withColumnRenamed("running_count", "word_count"))


def test_outer_interval_join(spark, tmp_dir):
    result = two_logs(spark, tmp_dir, ["abbreviations", "descriptions"],
                      lambda a, d: rj.run_outer_interval_join(a, d, f"{tmp_dir}/work", f"{tmp_dir}/ck"))
    same(ab.abbrev_interval_join_outer(spark, SOURCE), rj.interval_matches(spark, result, complete=True))
    passed = rj.interval_matches(spark, result)
    assert passed.exceptAll(rj.interval_matches(spark, result, complete=True)).isEmpty()


def test_table_join(spark, tmp_dir):
    two_logs(spark, tmp_dir, ["abbreviations", "descriptions"],
             lambda a, d: rj.run_table_join(a, d, f"{tmp_dir}/table", f"{tmp_dir}/ck"))
    same(ab.abbrev_table_join_outer(spark, SOURCE), rj.joined_table(spark, f"{tmp_dir}/table"))


def test_both_order_channels(spark, tmp_dir):
    totals, dead = two_logs(spark, tmp_dir, ["order_events", "order_json"],
                            lambda o, j: rj.run_channels(o, j, f"{tmp_dir}/work", f"{tmp_dir}/ck"))
    decoded = oj.order_json_ingest_job(spark, SOURCE).where(od.is_valid_order(od.MIN_AMOUNT))
    typed = od.valid_orders(read_log(spark, SOURCE, "order_events"))
    columns = ["order_type", "location_id", "final_amount"]
    both = typed.select(F.lit(0).alias("json"), *columns).unionAll(decoded.select(F.lit(1), *columns))
    expected = both.groupBy("order_type", "location_id").agg(
        F.count("*").alias("order_count"), F.sum("json").alias("json_order_count"), F.sum("final_amount").alias("revenue"))
    same(expected, rj.channel_totals(totals.read(spark)))
    same(oj.order_json_dead_letter(spark, SOURCE), dead.read(spark).drop("chunk"))


def test_late_causes_explain_every_late_order(spark):
    causes = ow.orders_late_causes(spark, SOURCE)
    late = ow.orders_late_report(spark, SOURCE)
    same(late.groupBy("order_type").agg(F.count("*").alias("n")),
         causes.groupBy("order_type").agg(F.sum("lost_orders").alias("n")))
    revenue = od.orders_revenue(spark, SOURCE).groupBy("order_type").agg(F.sum("revenue").alias("r"))
    kept = ow.orders_window_revenue(spark, SOURCE).select("order_type", "revenue").unionAll(
        causes.select("order_type", "lost_revenue")).groupBy("order_type").agg(F.sum("revenue").alias("r"))
    same(revenue, kept)


def test_stream_drops_the_orders_that_the_rule_calls_late(spark):
    drops = sj.orders_stream_late_drops(spark, SOURCE)
    same(ow.orders_late_report(spark, SOURCE).groupBy("order_type").agg(F.count("*").alias("dropped_orders")),
         drops.where("dropped_orders > 0").select("order_type", "dropped_orders"))
    same(od.valid_orders(read_log(spark, SOURCE, "order_events")).groupBy("order_type").agg(
        F.count("*").alias("valid_orders")), drops.select("order_type", "valid_orders"))


def test_london_windows_equal_the_batch_rule(spark):
    found = sj.retail_london_windows_job(spark, SOURCE)
    orders = read_log(spark, SOURCE, "order_events").select(*order_windows.RECORD_COLUMNS)
    timed = ow.with_stream_time(od.with_event_time(orders, 1, distinct=True).where(od.is_valid_order(None)))
    final = ow.final_windows(ow.window_totals(ow.windowed_orders(timed, 3_000, 0).where("on_time")), 0)
    same(final.select("order_type", "location_id", F.timestamp_millis("window_start_ms").alias("window_start"),
                      "order_count", "revenue"), found)
    hours = F.timestamp_diff("HOUR", F.to_timestamp_ntz(F.col("window_start").cast("string")), "start_local")
    summer = (F.col("window_start") >= F.timestamp_seconds(F.lit(1774746000))).cast("int")  # from 2026-03-29 01:00 UTC
    assert not found.isEmpty() and found.where(hours != summer).isEmpty()
