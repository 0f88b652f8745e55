"""Streaming jobs: restart from a checkpoint with more input, copies of
records in later files, files out of time order; the final tables must equal
the batch results."""

import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyledger.plans import abbreviations as ab
from keyledger.plans import greetings as gr
from keyledger.plans import order_json as oj
from keyledger.plans import order_windows as ow
from keyledger.plans import orders as od
from keyledger.plans import words as wd
from keyledger.sources.logs import read_log
from keyledger.streaming import jobs as sj
from keyledger.streaming.order_windows import (
    WindowTable, final_windows_log, maintained_windows, run_order_windows,
)
from keyledger.streaming.runner import read_stream_dir
from tests.compare import bag, diff, rows_of_spark
from tests.conftest import data

SOURCE = data("odd")


def split_log(spark, table, folder, parts, shuffle=False, copies_last=True):
    """Write a log as ``parts`` files in ``folder``, in arrival order (or a
    shuffled order); the last file also repeats some records of the first."""
    df = read_log(spark, SOURCE, table).withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("record_ts", "msg_partition",
                                                    "msg_offset")) - 1)
    if shuffle:
        df = df.withColumn("_part", (F.col("_part") * 7 + 3) % parts)
    os.makedirs(folder, exist_ok=True)
    names = []
    for i in range(parts):
        rows = df.where(F.col("_part") == i).drop("_part")
        if copies_last and i == parts - 1:
            rows = rows.unionByName(df.where(F.col("_part") == 0).drop("_part").limit(20))
        tmp = folder + f"_tmp{i}"
        rows.coalesce(1).write.mode("overwrite").parquet(tmp)
        (f,) = glob.glob(f"{tmp}/*.parquet")
        name = f"{folder}_staged/part-{i:04d}.parquet"
        os.makedirs(os.path.dirname(name), exist_ok=True)
        shutil.move(f, name)
        names.append(name)
    return names


def release(names, folder):
    for n in names:
        shutil.move(n, os.path.join(folder, os.path.basename(n)))


def same(a, b):
    ra, rb = rows_of_spark(a), rows_of_spark(b.select(*a.columns))
    assert bag(ra) == bag(rb), diff(ra, rb)


def two_runs(spark, tmp_dir, table, run, shuffle=False):
    src = f"{tmp_dir}/src"
    names = split_log(spark, table, src, 4, shuffle=shuffle)
    release(names[:2], src)
    run(read_stream_dir(spark, src, table, max_files_per_trigger=1))
    release(names[2:], src)
    run(read_stream_dir(spark, src, table, max_files_per_trigger=1))


def test_greetings_stream_restart(spark, tmp_dir):
    out, ck = f"{tmp_dir}/out", f"{tmp_dir}/ck"
    two_runs(spark, tmp_dir, "greeting_msgs", lambda s: sj.run_greetings_transform(s, out, ck))
    same(gr.greetings_uppercase_job(spark, SOURCE), spark.read.parquet(out))


def test_suffix_job_restart(spark, tmp_dir):
    out, ck = f"{tmp_dir}/out", f"{tmp_dir}/ck"
    two_runs(spark, tmp_dir, "greeting_msgs",
             lambda s: sj.run_greetings_transform(s, out, ck, gr.suffix_transform))
    same(gr.suffixed_greetings(spark, SOURCE), spark.read.parquet(out))


def test_words_latest_stream_restart_out_of_order(spark, tmp_dir):
    out, ck = f"{tmp_dir}/table", f"{tmp_dir}/ck"
    two_runs(spark, tmp_dir, "word_msgs", lambda s: sj.run_words_latest(s, out, ck),
             shuffle=True)
    same(wd.words_snapshot(spark, SOURCE), sj.words_latest_table(spark, out))


def test_words_window_stream_restart_out_of_order(spark, tmp_dir):
    out, ck = f"{tmp_dir}/windows", f"{tmp_dir}/ck"
    two_runs(spark, tmp_dir, "word_msgs", lambda s: sj.run_words_window_counts(s, out, ck),
             shuffle=True)
    same(wd.words_tumbling_counts(spark, SOURCE), sj.words_window_table(spark, out))


def test_orders_totals_stream_restart(spark, tmp_dir):
    out, ck = f"{tmp_dir}/totals", f"{tmp_dir}/ck"
    two_runs(spark, tmp_dir, "order_events", lambda s: sj.run_orders_totals(s, out, ck))
    same(od.orders_revenue(spark, SOURCE), sj.orders_totals_table(spark, out))


def test_json_ingest_stream_restart(spark, tmp_dir):
    orders, dead, ck = f"{tmp_dir}/orders", f"{tmp_dir}/dead", f"{tmp_dir}/ck"
    two_runs(spark, tmp_dir, "order_json",
             lambda s: sj.run_json_ingest(s, orders, dead, ck))
    same(oj.order_json_ingest_job(spark, SOURCE), spark.read.parquet(orders).drop("batch_id"))
    same(oj.order_json_dead_letter(spark, SOURCE), spark.read.parquet(dead).drop("batch_id"))


def test_interval_join_stream_out_of_order(spark, tmp_dir):
    a_src, d_src = f"{tmp_dir}/a", f"{tmp_dir}/d"
    a_names = split_log(spark, "abbreviations", a_src, 3, shuffle=True)
    d_names = split_log(spark, "descriptions", d_src, 3, shuffle=True)
    out, ck = f"{tmp_dir}/pairs", f"{tmp_dir}/ck"
    for k in (1, 3):
        release(a_names[:k], a_src)
        release(d_names[:k], d_src)
        a_names, d_names = a_names[k:], d_names[k:]
        sj.run_interval_join(read_stream_dir(spark, a_src, "abbreviations", 1),
                             read_stream_dir(spark, d_src, "descriptions", 1), out, ck)
    same(ab.abbrev_interval_join_inner(spark, SOURCE), spark.read.parquet(out))


def test_stream_window_counts_within_allowed_error(spark):
    base = data("sf0.01")
    got = sj.orders_stream_window_counts(spark, base)
    final = ow.orders_window_count_final(spark, base)
    timed = ow.timed_orders(read_log(spark, base, "order_events"))
    upper = (timed.withColumn("window_start_ms", F.col("event_ms") - F.pmod("event_ms", 15000))
             .groupBy("order_type", "location_id", "window_start_ms")
             .agg(F.count(F.lit(1)).alias("upper")))
    g = got.withColumn("window_start_ms", F.unix_millis("window_start"))
    j = g.join(upper, ["order_type", "location_id", "window_start_ms"], "left") \
         .join(final.withColumn("window_start_ms", F.unix_millis("window_start"))
               .select("order_type", "location_id", "window_start_ms",
                       F.col("order_count").alias("lower")),
               ["order_type", "location_id", "window_start_ms"], "left")
    bad = j.where((F.col("order_count") < F.coalesce("lower", F.lit(0)))
                  | (F.col("order_count") > F.coalesce("upper", F.lit(0)))
                  | (F.col("order_count") == 0))
    assert bad.count() == 0
    assert g.groupBy("order_type", "location_id", "window_start").count() \
        .where("count > 1").count() == 0
    max_ms = timed.groupBy("order_type").agg(F.max("event_ms").alias("m"))
    need = (final.withColumn("window_start_ms", F.unix_millis("window_start"))
            .join(max_ms, "order_type")
            .where(F.col("window_start_ms") + 15000 + 3_600_000 <= F.col("m")))
    missing = need.join(g, ["order_type", "location_id", "window_start_ms"], "left_anti")
    assert missing.count() == 0


@pytest.mark.parametrize("name", ["retail_store_totals_job", "retail_store_keyed_job",
                                  "retail_query_service_job"])
def test_retail_jobs_match_batch(spark, name):
    from keyledger.plans import retail as rt
    got = getattr(rt, name)(spark, SOURCE)
    if name == "retail_store_keyed_job":
        t = od.order_totals(od.valid_orders(read_log(spark, SOURCE, "order_events"), None))
        s = od.store_snapshot(spark, SOURCE).select(F.col("location_id").alias("_k"), "store")
        expected = t.join(s, t.location_id == s._k).drop("_k")
    elif name == "retail_store_totals_job":
        t = od.orders_revenue(spark, SOURCE)
        s = od.store_snapshot(spark, SOURCE).select(F.col("location_id").alias("_k"), "store")
        expected = t.join(s, t.location_id == s._k, "left").drop("_k")
    else:
        expected = od.orders_revenue(spark, SOURCE)
    same(got, expected)


def test_processing_time_asof_join_in_arrival_order(spark, tmp_dir):
    # both topics cut at the same times, so each micro-batch holds one time slice
    a_src, d_src = f"{tmp_dir}/a", f"{tmp_dir}/d"
    os.makedirs(a_src)
    os.makedirs(d_src)
    cuts = ["2026-03-04", "2026-03-06"]
    for src, table in ((a_src, "abbreviations"), (d_src, "descriptions")):
        df = read_log(spark, SOURCE, table)
        bounds = [None] + cuts + [None]
        for i in range(3):
            part = df
            if bounds[i]:
                part = part.where(F.col("record_ts") >= F.lit(bounds[i]).cast("timestamp"))
            if bounds[i + 1]:
                part = part.where(F.col("record_ts") < F.lit(bounds[i + 1]).cast("timestamp"))
            tmp = f"{src}_tmp{i}"
            part.coalesce(1).write.mode("overwrite").parquet(tmp)
            (f,) = glob.glob(f"{tmp}/*.parquet")
            shutil.move(f, f"{src}/part-{i:04d}.parquet")
    out, table, ck = f"{tmp_dir}/pairs", f"{tmp_dir}/table", f"{tmp_dir}/ck"
    sj.run_processing_asof_join(read_stream_dir(spark, a_src, "abbreviations", 1),
                                read_stream_dir(spark, d_src, "descriptions", 1), out, table, ck)
    same(ab.abbrev_asof_join_inner(spark, SOURCE), spark.read.parquet(out).drop("batch_id"))


def test_json_ingest_stops_on_error_budget_and_resumes_without_double_count(spark, tmp_dir):
    src = f"{tmp_dir}/src"
    names = split_log(spark, "order_json", src, 4, copies_last=False)
    orders, dead, ck = f"{tmp_dir}/orders", f"{tmp_dir}/dead", f"{tmp_dir}/ck"
    bad = {r.msg_partition: r.bad_records for r in
           oj.order_json_error_budget(spark, SOURCE).collect()}
    budget = max(bad.values()) - 1          # the full log exceeds it in one partition
    release(names, src)
    with pytest.raises(Exception) as err:
        sj.run_json_ingest(read_stream_dir(spark, src, "order_json", 1), orders, dead, ck,
                           error_budget=budget)
    assert "bad records" in str(err.value)
    recorded = spark.read.parquet(dead).groupBy("msg_partition").count().collect()
    assert all(r["count"] <= budget for r in recorded)
    # a generous budget lets the restarted job finish; no record is written twice
    sj.run_json_ingest(read_stream_dir(spark, src, "order_json", 1), orders, dead, ck,
                       error_budget=max(bad.values()))
    same(oj.order_json_dead_letter(spark, SOURCE), spark.read.parquet(dead).drop("batch_id"))


@pytest.mark.parametrize("shuffle", [False, True])
def test_maintained_windows_equal_batch_windows_across_batches(spark, tmp_dir, shuffle):
    # an order of one type from the future must not close the other's windows
    src, state, ck = f"{tmp_dir}/src", f"{tmp_dir}/state", f"{tmp_dir}/ck"
    counts = WindowTable(f"{tmp_dir}/counts", 60_000, 15_000)
    revenue = WindowTable(f"{tmp_dir}/revenue", 15_000, 5_000, final=True)
    two_runs(spark, tmp_dir, "order_events",
             lambda s: run_order_windows(s, [counts, revenue], state, ck), shuffle=shuffle)
    same(ow.orders_window_revenue(spark, SOURCE), maintained_windows(spark, revenue))
    count_totals = ow._present(ow.order_window_totals(spark, SOURCE, 60_000, 15_000))
    same(count_totals, maintained_windows(spark, counts))
    closed = final_windows_log(spark, revenue)
    assert closed.groupBy("order_type", "location_id", "window_start").count().where("count > 1").isEmpty()
    if not shuffle:
        same(ow.orders_window_count_final(spark, SOURCE), closed)


def test_retail_store_totals_job_restart_equals_one_run(spark, tmp_dir):
    from keyledger.plans import retail as rt
    base = f"{tmp_dir}/logs"
    names = split_log(spark, "order_events", f"{base}/order_events.parquet", 4)
    read_log(spark, SOURCE, "store_updates").write.parquet(f"{base}/store_updates.parquet")
    work = f"{tmp_dir}/work"
    release(names[:2], f"{base}/order_events.parquet")
    rt.run_store_totals_job(spark, base, work)
    release(names[2:], f"{base}/order_events.parquet")
    r = rt.run_store_totals_job(spark, base, work)
    same(od.orders_revenue(spark, SOURCE), sj.orders_totals_table(spark, r.folder("totals")))
    # the final window counts never repeat a window across the two runs
    wc = final_windows_log(spark, r.counts)
    assert wc.groupBy("order_type", "location_id", "window_start").count() \
        .where("count > 1").count() == 0


def test_job_works_out_all_its_tables_in_one_pass_over_the_orders(spark, tmp_dir, monkeypatch):
    from keyledger.plans import retail as rt
    from keyledger.streaming import order_windows
    passes = []
    monkeypatch.setattr(order_windows.ChunkedResult, "replace", lambda table, rows, *a, f=order_windows.ChunkedResult.replace: (
        passes.append(table.folder), f(table, rows, *a))[1])
    monkeypatch.setattr(order_windows, "ORDERS_PER_TASK", 4_000)
    r = rt.run_query_service(spark, SOURCE, tmp_dir)
    assert sum(folder.endswith("/shares") for folder in passes) == 1
    same(ow.orders_window_revenue(spark, SOURCE), maintained_windows(spark, r.revenue))
    same(ow._present(ow.order_window_totals(spark, SOURCE, 60_000, 15_000)), maintained_windows(spark, r.counts))
    same(od.orders_revenue(spark, SOURCE), sj.orders_totals_table(spark, r.folder("totals")))


def _started(monkeypatch, run):
    """The run of a retail job that starts no stream, and how often it reads the log."""
    from keyledger.plans import retail as rt
    reads = []
    monkeypatch.setattr(rt, "read_stream", lambda *a: reads.append(a))
    monkeypatch.setattr(rt, "run_order_windows", lambda *a, **b: None)
    return getattr(rt, run)(None, "logs", "work"), len(reads)


def test_window_tables_of_one_rule_are_stored_once(monkeypatch):
    r, _ = _started(monkeypatch, "run_store_totals_job")
    assert r.counts.shares == r.revenue.shares


def test_service_reads_the_order_stream_once(monkeypatch):
    _, reads = _started(monkeypatch, "run_query_service")
    assert reads == 1
