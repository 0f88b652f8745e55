"""Streaming jobs.  Each ``(spark, base_dir)`` function runs its job over the
log's files available now, into a fresh folder under the shared work root,
and returns the job's final result table read back from its sink.

The ``run_*`` functions are the jobs themselves: they take the source folder,
an output folder and a checkpoint folder, so a restarted run continues from
its checkpoint without losing or repeating rows.

Redelivered copies are dropped with streaming de-duplication on the record
identity.  Its state keeps every identity, so a copy is known however late it
comes and no first delivery is lost.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from keyledger.functions import timecols as tc
from keyledger.operators.joins import asof_join
from keyledger.operators.tables import latest_values
from keyledger.plans.greetings import ID as GREETING_ID, suffix_transform, uppercase_transform
from keyledger.plans.order_json import DECODED_COLS, classify, dead_letters, decoded_orders
from keyledger.plans.order_windows import late_orders, timed_orders
from keyledger.plans.orders import is_valid_order
from keyledger.session import new_run_dir
from keyledger.sources.logs import identity_columns, read_log
from keyledger.streaming.order_windows import WindowTable, final_windows_log, late_counts, run_order_windows
from keyledger.streaming.runner import (BatchFolders, current_values, read_if_written,
                                        read_stream, run)


def _dedupe(df: DataFrame, table: str) -> DataFrame:
    return df.dropDuplicates(identity_columns(table))


# ------------------------------------------------------------------ greetings

def run_greetings_transform(source: DataFrame, out_dir: str, checkpoint: str,
                            transform: Callable[[DataFrame], DataFrame] = uppercase_transform,
                          available_now: bool = True):
    """Merge both topics, apply ``transform`` (by default: drop poison and
    keyless records, upper-case messages), and append each micro-batch to a
    parquet log.  The file sink commits each batch once, so a restart writes
    every row once."""
    rows = _dedupe(transform(source), "greeting_msgs")
    return run(rows.writeStream.format("parquet").option("path", out_dir), checkpoint,
               available_now)


def greetings_stream_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming greetings job; the output log once the input is consumed."""
    work = new_run_dir(spark, "greetings_stream_transform")
    run_greetings_transform(read_stream(spark, base_dir, "greeting_msgs"), f"{work}/out",
                            f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select(*GREETING_ID, "msg_key", "message",
                                                    "sent_at")


def greetings_suffix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged greetings without poison in any case, with '2024' appended; the
    output log once the input is consumed."""
    work = new_run_dir(spark, "greetings_suffix_job")
    run_greetings_transform(read_stream(spark, base_dir, "greeting_msgs"), f"{work}/out",
                            f"{work}/checkpoint", suffix_transform)
    return spark.read.parquet(f"{work}/out").select(*GREETING_ID, "msg_key", "message", "sent_at")


# ------------------------------------------------------------------ words

def run_words_latest(source: DataFrame, out_dir: str, checkpoint: str,
                     available_now: bool = True):
    """Maintain the latest word per key across micro-batches.

    The state holds, per key, the record latest in arrival order (log time,
    partition, offset), so a record arriving later with an older log time
    does not replace it.  Each batch's updated keys go to a changelog folder;
    ``words_latest_table`` reads the current table from it."""
    rec = F.struct("word", F.col("record_ts").alias("updated_ts"),
                   F.col("word").isNull().alias("deleted"))
    order = F.struct("record_ts", "msg_partition", "msg_offset")
    latest = (source.where(F.col("msg_key").isNotNull()).groupBy("msg_key")
              .agg(F.max_by(rec, order).alias("v"))
              .select("msg_key", "v.word", "v.updated_ts", "v.deleted"))
    return run(latest.writeStream.outputMode("update").foreachBatch(BatchFolders(out_dir)),
               checkpoint, available_now)


def words_latest_table(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(out_dir)
    cur = current_values(rows, ["msg_key"])
    return cur.where(~F.col("deleted")).select("msg_key", "word", "updated_ts")


def words_stream_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming latest-word table; the table once the input is consumed."""
    work = new_run_dir(spark, "words_stream_latest")
    run_words_latest(read_stream(spark, base_dir, "word_msgs"), f"{work}/table",
                     f"{work}/checkpoint")
    return words_latest_table(spark, f"{work}/table")


def run_words_window_counts(source: DataFrame, out_dir: str, checkpoint: str,
                            size_ms: int = 5_000, available_now: bool = True):
    """5 s tumbling counts per key; each batch writes the windows it changed.

    No watermark is set, so no record is ever dropped as late, whatever order
    the files arrive in; window state grows with the number of windows."""
    ev = _dedupe(source.where(F.col("msg_key").isNotNull() & F.col("word").isNotNull()),
                 "word_msgs")
    t = tc.millis("record_ts")
    counts = (ev.withColumn("window_start_ms", tc.floor_to(t, size_ms))
              .groupBy("msg_key", "window_start_ms").agg(F.count(F.lit(1)).alias("word_count")))
    return run(counts.writeStream.outputMode("update").foreachBatch(BatchFolders(out_dir)),
               checkpoint, available_now)


def words_window_table(spark: SparkSession, out_dir: str, size_ms: int = 5_000) -> DataFrame:
    cur = current_values(spark.read.parquet(out_dir), ["msg_key", "window_start_ms"])
    return cur.select("msg_key", tc.instant_from_millis(F.col("window_start_ms"))
                      .alias("window_start"),
                      tc.instant_from_millis(F.col("window_start_ms") + F.lit(size_ms))
                      .alias("window_end"), "word_count")


def words_stream_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming 5 s word counts per key; final counts once consumed."""
    work = new_run_dir(spark, "words_stream_window_counts")
    run_words_window_counts(read_stream(spark, base_dir, "word_msgs"), f"{work}/windows",
                            f"{work}/checkpoint")
    return words_window_table(spark, f"{work}/windows")


# ------------------------------------------------------------------ orders

def run_orders_totals(source: DataFrame, out_dir: str, checkpoint: str,
                      threshold=True, available_now: bool = True, wait: bool = True):
    """All-time count and revenue per type and store, updated each batch."""
    from keyledger.plans.orders import MIN_AMOUNT
    valid = source.where(is_valid_order(MIN_AMOUNT if threshold else None))
    valid = _dedupe(valid.select("msg_partition", "msg_offset", "record_ts", "order_type",
                                 "location_id", "final_amount"), "order_events")
    totals = valid.groupBy("order_type", "location_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("final_amount").cast("decimal(28,2)").alias("revenue"))
    sink = BatchFolders(out_dir, ("order_type",))  # one table per order type
    return run(totals.writeStream.outputMode("update").foreachBatch(sink),
               checkpoint, available_now, wait=wait)


def orders_totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_values(spark.read.parquet(out_dir), ["order_type", "location_id"]).select(
        "order_type", "location_id", "order_count", "revenue")


def orders_stream_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming per-type, per-store totals; the final table once consumed."""
    work = new_run_dir(spark, "orders_stream_totals")
    run_orders_totals(read_stream(spark, base_dir, "order_events"), f"{work}/totals",
                      f"{work}/checkpoint")
    return orders_totals_table(spark, f"{work}/totals")


def orders_stream_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming final 15 s window counts (5 s grace), each window once, after
    it has closed."""
    work = new_run_dir(spark, "orders_stream_window_counts")
    table = WindowTable(f"{work}/windows", 15_000, 5_000, final=True)
    run_order_windows(read_stream(spark, base_dir, "order_events"), [table], f"{work}/state",
                      f"{work}/checkpoint")
    return final_windows_log(spark, table).select(
        "order_type", "location_id", "window_start", "window_end", "order_count")


def orders_stream_late_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order type, the valid orders of the stream, those late by the
    per-record rule for 15 s windows (5 s grace), and those the stream has left
    out of its windows.  The stream judges each order by its place in the
    arrival order, so the last two agree."""
    work = new_run_dir(spark, "orders_stream_late_drops")
    table = WindowTable(f"{work}/windows", 15_000, 5_000)
    run_order_windows(read_stream(spark, base_dir, "order_events"), [table], f"{work}/state",
                      f"{work}/checkpoint")
    late = late_orders(timed_orders(read_log(spark, base_dir, "order_events")), 15_000, 5_000)
    by_rule = late.groupBy("order_type").agg(F.count("*").alias("late_orders"))
    dropped = late_counts(spark, table).withColumnRenamed("late_orders", "dropped_orders")
    return dropped.join(by_rule, "order_type", "left").select(
        "order_type", "valid_orders", F.coalesce("late_orders", F.lit(0)).alias("late_orders"), "dropped_orders")


def retail_london_windows_job(spark: SparkSession, base_dir: str, offset_hours: float = 1,
                              zone: str = "Europe/London") -> DataFrame:
    """Final 3 s windows (no grace, no threshold) of shops whose order times are
    at a fixed offset of UTC, each once, with bounds on the clocks of ``zone``."""
    work = new_run_dir(spark, "retail_london_windows_job")
    table = WindowTable(f"{work}/windows", 3_000, 0, final=True)
    run_order_windows(read_stream(spark, base_dir, "order_events"), [table], f"{work}/state",
                      f"{work}/checkpoint", threshold=None, offset_hours=offset_hours)
    return final_windows_log(spark, table).select(
        "order_type", "location_id", "window_start", tc.local_wall_clock("window_start", zone).alias("start_local"),
        tc.local_wall_clock("window_end", zone).alias("end_local"), "order_count", "revenue")


# ------------------------------------------------------------------ JSON ingest

class ErrorBudgetExceeded(RuntimeError):
    """A source partition met more bad records than the budget allows."""


def _check_budget(batch: DataFrame, dead_dir: str, batch_id: int, budget: int) -> None:
    """Raise before a batch is written if, counting the bad records already in
    the dead-letter table from earlier batches (not this batch's own folder,
    so a retried batch does not count twice), a partition exceeds the budget."""
    spark = batch.sparkSession
    now = batch.where(F.col("status") == "bad").groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("n"))
    written = read_if_written(spark, dead_dir)
    if written is not None:
        before = (written.where(F.col("batch_id") != batch_id)
                  .groupBy("msg_partition").agg(F.count(F.lit(1)).alias("n")))
        now = now.unionByName(before).groupBy("msg_partition").agg(F.sum("n").alias("n"))
    over = now.where(F.col("n") > budget).select("msg_partition").limit(1).collect()
    if over:
        raise ErrorBudgetExceeded(
            f"partition {over[0].msg_partition} has more than {budget} bad records; "
            f"batch {batch_id} was not written")


def run_json_ingest(source: DataFrame, orders_dir: str, dead_dir: str, checkpoint: str,
                    error_budget: int | None = None,
                    available_now: bool = True):
    """Decode raw orders each micro-batch: decoded rows to the orders table,
    bad ones (raw payload, reason, source partition) to the dead-letter
    table.  Both writes of a batch overwrite that batch's folders, so a
    replayed batch leaves each record once in either table.

    With ``error_budget`` the job stops with ``ErrorBudgetExceeded`` before
    writing a batch in which some partition's bad records, with those already
    recorded, exceed the budget.  Skipped (bad) records are logged with their
    partition and offset.  The query's progress holds each batch's number of
    bad and decoded records as the metrics of ``order_json_ingest``."""
    classified = classify(_dedupe(source, "order_json")).observe(
        "order_json_ingest", F.count_if(F.col("status") == "bad").alias("bad_records"),
        F.count_if(F.col("status") == "ok").alias("decoded"))
    orders_sink, dead_sink = BatchFolders(orders_dir), BatchFolders(dead_dir, ("msg_partition",))

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        try:
            if error_budget is not None:
                _check_budget(b, dead_dir, batch_id, error_budget)
            orders_sink(decoded_orders(b), batch_id)
            dead_sink(dead_letters(b), batch_id)
            log_skipped(b.where(F.col("status") == "bad"), batch_id)
        finally:
            b.unpersist()

    return run(classified.writeStream.foreachBatch(write), checkpoint, available_now)


def log_skipped(bad: DataFrame, batch_id: int) -> None:
    """Log every skipped record (partition, offset, reason) of a batch, in the
    tasks that hold them."""
    def write(rows: Iterator[Row]) -> None:
        log = logging.getLogger("keyledger.ingest")
        for r in rows:
            log.warning("batch %s: skipped record partition=%s offset=%s: %s", batch_id,
                        r.msg_partition, r.msg_offset, r.reason)

    bad.select("msg_partition", "msg_offset", "reason").foreachPartition(write)


def order_json_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming JSON ingest; the decoded orders table once consumed."""
    work = new_run_dir(spark, "order_json_stream_ingest")
    run_json_ingest(read_stream(spark, base_dir, "order_json"), f"{work}/orders",
                    f"{work}/dead_letters", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/orders").select(*DECODED_COLS)


def order_json_stream_dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming JSON ingest; the dead-letter table once consumed."""
    work = new_run_dir(spark, "order_json_stream_dead_letters")
    run_json_ingest(read_stream(spark, base_dir, "order_json"), f"{work}/orders",
                    f"{work}/dead_letters", f"{work}/checkpoint")
    written = read_if_written(spark, f"{work}/dead_letters")
    if written is not None:
        return written.select("msg_partition", "msg_offset", "msg_key", "payload", "reason")
    return spark.createDataFrame(
        [], "msg_partition int, msg_offset bigint, msg_key string, payload string, "
                "reason string")


# ------------------------------------------------------------------ abbreviations

def run_interval_join(abbr: DataFrame, desc: DataFrame, out_dir: str, checkpoint: str,
                      within_ms: int = 5_000, bucket_ms: int = 10_000,
                      watermark: str | None = None, available_now: bool = True):
    """Stream-stream interval join: same-key pairs at most ``within_ms`` apart.

    Both sides are de-duplicated and joined on (key, time bucket) plus the
    exact time condition; the left side is copied to the buckets its
    interval touches, so each pair is produced once.  Without ``watermark``
    the join keeps all rows (input may arrive in any time order); with it,
    state is bounded and rows later than the watermark are dropped."""
    left = abbr.where(F.col("msg_key").isNotNull() & F.col("abbreviation").isNotNull())
    right = desc.where(F.col("msg_key").isNotNull() & F.col("description").isNotNull())
    if watermark:
        left, right = (left.withWatermark("record_ts", watermark),
                       right.withWatermark("record_ts", watermark))
    left = left.dropDuplicates(["msg_partition", "msg_offset"]).select(
        F.col("msg_partition").alias("l_partition"), F.col("msg_offset").alias("l_offset"),
        F.col("msg_key").alias("l_key"), "abbreviation", F.col("record_ts").alias("l_ts"))
    right = right.dropDuplicates(["msg_partition", "msg_offset"]).select(
        F.col("msg_partition").alias("r_partition"), F.col("msg_offset").alias("r_offset"),
        F.col("msg_key").alias("r_key"), "description", F.col("record_ts").alias("r_ts"))
    lt, rt = tc.millis("l_ts"), tc.millis("r_ts")
    left = left.withColumn("l_bucket", F.explode(F.sequence(
        F.floor((lt - F.lit(within_ms)) / F.lit(bucket_ms)).cast("long"),
        F.floor((lt + F.lit(within_ms)) / F.lit(bucket_ms)).cast("long"))))
    right = right.withColumn("r_bucket", F.floor(rt / F.lit(bucket_ms)).cast("long"))
    cond = ((F.col("l_key") == F.col("r_key")) & (F.col("l_bucket") == F.col("r_bucket"))
            & (F.col("r_ts") >= F.col("l_ts") - F.expr(f"INTERVAL {within_ms} MILLISECONDS"))
            & (F.col("r_ts") <= F.col("l_ts") + F.expr(f"INTERVAL {within_ms} MILLISECONDS")))
    pairs = left.join(right, cond, "inner").select(
        "l_partition", "l_offset", "r_partition", "r_offset", F.col("l_key").alias("msg_key"),
        "abbreviation", "description")
    return run(pairs.writeStream.format("parquet").option("path", out_dir), checkpoint,
               available_now)


def abbrev_stream_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming 5 s interval join; all pairs once both logs are consumed."""
    work = new_run_dir(spark, "abbrev_stream_interval_join")
    run_interval_join(read_stream(spark, base_dir, "abbreviations"),
                      read_stream(spark, base_dir, "descriptions"), f"{work}/pairs",
                      f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/pairs")


def run_processing_asof_join(abbr: DataFrame, desc: DataFrame, out_dir: str, table_dir: str,
                             checkpoint: str, available_now: bool = True):
    """Join each abbreviation to the description table as it stands when the
    event is processed.

    Both topics are read as one stream.  Each micro-batch applies its records
    in arrival order on top of the table left by the previous batch: the
    batch's events are joined as-of against (previous table + the batch's
    updates), then the table is advanced and stored under the batch's id.  A
    replayed batch recomputes from the same previous table, so results are
    written once."""
    a = abbr.where(F.col("msg_key").isNotNull() & F.col("abbreviation").isNotNull()).select(
        F.lit(1).alias("_side"), "msg_partition", "msg_offset", "msg_key", "record_ts",
        "abbreviation", F.lit(None).cast("string").alias("description"))
    d = desc.where(F.col("msg_key").isNotNull()).select(
        F.lit(0).alias("_side"), "msg_partition", "msg_offset", "msg_key", "record_ts",
        F.lit(None).cast("string").alias("abbreviation"), "description")
    both = a.unionByName(d)
    ids = ["_side", "msg_partition", "msg_offset"]
    both = both.dropDuplicates(ids)
    pairs_sink = BatchFolders(out_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        b = batch.persist()
        try:
            # Every batch writes the table, so the one before must be there.
            prev = spark.read.parquet(f"{table_dir}/batch_id={batch_id - 1}") if batch_id else None
            updates = b.where("_side = 0").select("msg_key", "msg_partition", "msg_offset",
                                                  "record_ts", "description",
                                                  F.lit(1).alias("_gen"))
            if prev is not None:
                # The previous table's values come before anything in this batch.
                updates = prev.select("msg_key", "msg_partition", "msg_offset", "record_ts",
                                      "description", F.lit(0).alias("_gen")).unionByName(updates)
            events = b.where("_side = 1").select("msg_partition", "msg_offset", "msg_key",
                                                 "abbreviation", "record_ts")
            t_ms = tc.millis("record_ts")
            joined = asof_join(events, updates.withColumn("_rank", F.col("_gen")), "msg_key",
                               t_ms, F.when(F.col("_gen") == 0, F.lit(-(2 ** 62)))
                               .otherwise(t_ms), F.col("description"), how="inner",
                               value_name="description")
            pairs_sink(joined.select("msg_partition", "msg_offset", "msg_key", "abbreviation",
                                     "description"), batch_id)
            table = latest_values(updates, "msg_key", ["description"],
                                  order=("_gen", "record_ts", "msg_partition", "msg_offset"))
            table.drop("_gen").write.mode("overwrite").parquet(
                f"{table_dir}/batch_id={batch_id}")
        finally:
            b.unpersist()

    return run(both.writeStream.foreachBatch(step), checkpoint, available_now)


def abbrev_stream_asof_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Abbreviations joined to the description table at processing time."""
    work = new_run_dir(spark, "abbrev_stream_asof_join")
    run_processing_asof_join(read_stream(spark, base_dir, "abbreviations"),
                             read_stream(spark, base_dir, "descriptions"), f"{work}/pairs",
                             f"{work}/table", f"{work}/checkpoint")
    written = read_if_written(spark, f"{work}/pairs")
    if written is not None:
        return written.drop("batch_id")
    return spark.createDataFrame(
        [], "msg_partition int, msg_offset bigint, msg_key string, abbreviation string, "
                "description string")
