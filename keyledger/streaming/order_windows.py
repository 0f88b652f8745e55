"""Windowed order tables kept up to date from the order stream.

The tables equal the batch queries of ``plans.order_windows`` however the log is
spread over files and micro-batches, and in whatever order the files are read.

Two running maxima in arrival order decide where an order counts: the event time
its source partition has reached, which an order without a time takes, and the
stream time of its type, by which it is late or not.  Both are kept as one
maximum per hour of the log.  A batch works out again the hours that received
records and those that a maximum now enters with another value; in a log read in
order these are the last ones.  Every few seconds of the log keep their share of
each window, and a window's total is the sum of its shares.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.functions import timecols as tc
from keyledger.operators.windows import window_bounds
from keyledger.plans.order_windows import window_totals, windowed_orders, with_stream_time
from keyledger.plans.orders import (
    MIN_AMOUNT, ORDER_TIME_OFFSET_HOURS, is_valid_order, store_snapshot, with_event_time,
)
from keyledger.streaming.chunks import ChunkedLog, ChunkedResult, chunks_of, hour_of, in_chunks
from keyledger.streaming.runner import BatchFolders, current_values, run

RECORD = ("msg_partition int, msg_offset long, record_ts timestamp, location_id string, "
          "final_amount decimal(18,2), order_type string, ordered_at timestamp_ntz")
RECORD_COLUMNS = [c.split()[0] for c in RECORD.split(", ")]
ORDER_COLUMNS = ["msg_partition", "msg_offset", "record_ts", "location_id", "final_amount", "order_type", "event_ms"]
TAKEN = "msg_partition int, msg_offset long, event_ms long"
WINDOW = ["order_type", "location_id", "window_start_ms"]
SHARE = ("order_type string, location_id string, window_start_ms long, size_ms int, grace_ms int, "
         "on_time boolean, order_count long, revenue decimal(28,2)")
TOTALS = "order_type string, location_id string, order_count long, revenue decimal(28,2), batch_id int"
RESULT = ("order_type string, location_id string, window_start timestamp, window_end timestamp, "
          "order_count bigint, revenue decimal(28,2), batch_id int")
# Orders whose windows one task works out, for all tables: some 100 MB of memory.
ORDERS_PER_TASK = 200_000


@dataclass(frozen=True)
class WindowTable:
    """A maintained table of tumbling windows under ``folder``.

    ``maintained_windows`` reads its current totals.  With ``final`` each window
    is also written once to a log, when it closes (``final_windows_log``); a
    file read after that no longer changes the log.  Tables that one job keeps in
    the same folder are worked out in one pass over the orders."""

    folder: str
    size_ms: int
    grace_ms: int
    final: bool = False

    @property
    def shares(self) -> ChunkedResult:
        """The shares of all tables in the folder."""
        return ChunkedResult(f"{self.folder}/shares", SHARE)

    def own_shares(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        return self.shares.read(spark, before).where(
            (F.col("size_ms") == self.size_ms) & (F.col("grace_ms") == self.grace_ms))

    def log(self, name: str) -> str:
        return f"{self.folder}/{name}_{self.size_ms}_{self.grace_ms}"


def _sums(rows: DataFrame, keys: list[str] = WINDOW) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("order_count").alias("order_count"),
                                   F.sum("revenue").cast("decimal(28,2)").alias("revenue"))


def _shown(sums: DataFrame, table: WindowTable) -> DataFrame:
    return sums.withColumn("window_end_ms", F.col("window_start_ms") + table.size_ms).select(
        "order_type", "location_id", *window_bounds(), "order_count", "revenue")


def maintained_windows(spark: SparkSession, table: WindowTable, stores_base: str | None = None) -> DataFrame:
    """The current windows of a table, open ones included; with ``stores_base``
    those of live stores, each with its store's present value."""
    rows = _shown(_sums(table.own_shares(spark).where("on_time")), table)
    if stores_base is None:
        return rows
    return rows.join(store_snapshot(spark, stores_base).select("location_id", "store"), "location_id")


def late_counts(spark: SparkSession, table: WindowTable) -> DataFrame:
    """Per order type, the valid orders read and those left out as late."""
    return table.own_shares(spark).groupBy("order_type").agg(
        F.sum("order_count").alias("valid_orders"),
        F.sum(F.when(F.col("on_time"), 0).otherwise(F.col("order_count"))).alias("late_orders"))


def final_windows_log(spark: SparkSession, table: WindowTable) -> DataFrame:
    """The closed windows of a ``final`` table, each once."""
    return spark.read.schema(RESULT).parquet(table.log("closed"))


def _reached(marks: DataFrame) -> DataFrame:
    """For each hour of a partition, the event time reached before it."""
    earlier = Window.partitionBy("msg_partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return marks.select("chunk", "msg_partition", "first_offset", F.greatest(
        F.max("own_ms").over(earlier), F.first(F.struct("first_ms")).over(earlier)["first_ms"]).alias("carry"))


def _type_reached(marks: DataFrame) -> DataFrame:
    earlier = Window.partitionBy("order_type").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return marks.select("chunk", "order_type", F.max("type_ms").over(earlier).alias("carry"))


def _changed(before: DataFrame, after: DataFrame, key: str) -> set[int]:
    """Hours that a maximum enters with another value than before."""
    old = before.select("chunk", key, F.col("carry").alias("old"))
    return chunks_of(after.join(old, ["chunk", key], "left").where(~F.col("carry").eqNullSafe(F.col("old"))))


def run_order_windows(source: DataFrame, tables: list[WindowTable], state_dir: str, checkpoint: str,
                      threshold: Decimal | None = MIN_AMOUNT,
                      offset_hours: float = ORDER_TIME_OFFSET_HOURS,
                      available_now: bool = True, wait: bool = True, totals_dir: str | None = None):
    """Maintain ``tables`` from a stream of order records.  ``offset_hours`` is
    the UTC offset at which local order times are read.  ``totals_dir`` also gets
    the all-time totals per type and store, late orders included, as a folder per
    batch with the totals that it changed."""
    log = ChunkedLog(f"{state_dir}/records", RECORD)
    partitions = ChunkedResult(f"{state_dir}/partitions", "msg_partition int, first_offset long, own_ms long, first_ms long")
    types = ChunkedResult(f"{state_dir}/types", "order_type string, type_ms long")
    offset_us = int(offset_hours * 3_600_000_000)
    own_ms = tc.millis(tc.instant_from_micros(tc.wall_micros("ordered_at") - F.lit(offset_us)))

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        received = log.add(batch, batch_id)
        first = F.min_by(F.when(F.col("ordered_at").isNull(), tc.millis("record_ts")), "msg_offset")
        # Copies of a record change no least or greatest value.
        partitions.replace(log.deliveries(spark, batch_id, received).groupBy("chunk", "msg_partition").agg(
            F.min("msg_offset").alias("first_offset"), F.max(own_ms).alias("own_ms"), first.alias("first_ms")),
            received, batch_id)
        reached = _reached(partitions.read(spark))
        retimed = received | _changed(_reached(partitions.read(spark, batch_id)), reached, "msg_partition")

        def taken_times(chunks: set[int]) -> DataFrame:
            """The event times of records without an own one."""
            # What a partition had reached goes before each hour as a record.
            carried = reached.where(F.col("carry").isNotNull() & F.col("chunk").isin(sorted(chunks))).select(
                "msg_partition", (F.col("first_offset") - 1).alias("msg_offset"),
                tc.instant_from_millis(F.col("carry")).alias("record_ts"),
                tc.wall_from_micros(F.col("carry") * 1000 + F.lit(offset_us)).alias("ordered_at"))
            rows = log.deliveries(spark, batch_id, chunks).select(
                "msg_partition", "msg_offset", "record_ts", "ordered_at", F.lit(True).alias("is_record"))
            timed = with_event_time(rows.unionByName(carried, allowMissingColumns=True), offset_hours,
                                    distinct=True, order=("msg_offset", "is_record"))
            return timed.where("is_record and is_fallback").select("msg_partition", "msg_offset", "event_ms")

        def valid_orders(chunks: set[int], taken: DataFrame) -> DataFrame:
            """The valid orders of ``chunks``, as often as they came."""
            rows = log.deliveries(spark, batch_id, chunks).where(is_valid_order(threshold))
            own = rows.where(F.col("ordered_at").isNotNull()).withColumn("event_ms", own_ms)
            others = rows.where(F.col("ordered_at").isNull()).join(taken, ["msg_partition", "msg_offset"])
            return own.select(*ORDER_COLUMNS, "chunk").unionAll(others.select(*ORDER_COLUMNS, "chunk"))

        # Few records take their time from others, and only these times are stored.
        times = BatchFolders(f"{state_dir}/times")
        times(taken_times(retimed), batch_id)
        orders = valid_orders(retimed, spark.read.schema(TAKEN).parquet(times.path(batch_id)))
        types.replace(orders.groupBy("chunk", "order_type").agg(F.max("event_ms").alias("type_ms")), retimed, batch_id)
        type_reached = _type_reached(types.read(spark))
        judged = retimed | _changed(_type_reached(types.read(spark, batch_id)), type_reached, "order_type")
        if judged > retimed:
            orders = orders.unionAll(valid_orders(judged - retimed, taken_times(judged - retimed)))
        tasks = log.deliveries(spark, batch_id, judged).count() // ORDERS_PER_TASK + 1
        orders = (with_stream_time(orders.drop("chunk"), bucket_name="slice", distinct=True, partitions=tasks)
                  .withColumn("chunk", hour_of(tc.millis("record_ts")))
                  .join(F.broadcast(type_reached), ["chunk", "order_type"])
                  .withColumn("stream_ms", F.greatest("stream_ms", "carry")).drop("carry"))
        for folder in dict.fromkeys(t.folder for t in tables):
            kept = [t for t in tables if t.folder == folder]
            kept[0].shares.replace(_shares(orders, {(t.size_ms, t.grace_ms) for t in kept}), judged, batch_id)
        for table in tables:
            if table.final:
                close_windows(spark, table, judged, types.read(spark), batch_id)
        if totals_dir:
            add_totals(spark, tables[0], judged, totals_dir, batch_id)

    rows = source.select(*RECORD_COLUMNS).withColumn("chunk", hour_of(tc.millis("record_ts")))
    return run(rows.writeStream.foreachBatch(step), checkpoint, available_now, wait=wait)


def _shares(orders: DataFrame, rules: set[tuple[int, int]]) -> DataFrame:
    """What each slice of the log adds to the windows of each rule (size and
    grace).  The slices lie together already, so nothing is shuffled."""
    each = F.explode(F.array(*[F.struct(F.lit(size).alias("size_ms"), F.lit(grace).alias("grace_ms"))
                               for size, grace in sorted(rules)]))
    rows = windowed_orders(orders.withColumn("rule", each).select("*", "rule.*"), F.col("size_ms"), F.col("grace_ms"))
    return _sums(rows.select("*", F.lit(1).alias("order_count"), F.col("final_amount").alias("revenue")),
                 ["chunk", "slice", "size_ms", "grace_ms", "on_time", *WINDOW]).drop("slice")


def _change(spark: SparkSession, table: WindowTable, judged: set[int], batch_id: int) -> DataFrame:
    """The shares that a batch has written, and with opposite sign those that they replace."""
    new = in_chunks(table.own_shares(spark), judged)
    if not batch_id:
        return new
    return new.unionByName(in_chunks(table.own_shares(spark, batch_id), judged).withColumns(
        {c: -F.col(c) for c in ("order_count", "revenue")}))


def close_windows(spark: SparkSession, table: WindowTable, judged: set[int], types: DataFrame, batch_id: int) -> None:
    """Write the windows that a batch has closed to the table's log and carry
    the open ones, with what the batch changed in them, to the next batch."""
    rows = _change(spark, table, judged, batch_id).where("on_time").select(*WINDOW, "order_count", "revenue")
    if batch_id:
        closed = final_windows_log(spark, table).where(F.col("batch_id") < batch_id).select(
            "order_type", "location_id", F.unix_millis("window_start").alias("window_start_ms"))
        rows = rows.join(closed, WINDOW, "left_anti").unionByName(
            spark.read.parquet(f"{table.log('open')}/batch_id={batch_id - 1}"))
    latest = types.groupBy("order_type").agg(F.max("type_ms").alias("type_ms"))  # a row per valid type
    rows = rows.join(F.broadcast(latest), "order_type")
    done = F.col("window_start_ms") + table.size_ms + table.grace_ms <= F.col("type_ms")
    # Told apart before they are summed, so that each window is shuffled once.
    closed, still_open = (_sums(rows.where(part)).where("order_count > 0") for part in (done, ~done))
    BatchFolders(table.log("closed"), ("order_type",))(_shown(closed, table), batch_id)
    BatchFolders(table.log("open"))(still_open, batch_id)


def add_totals(spark: SparkSession, table: WindowTable, judged: set[int], folder: str, batch_id: int) -> None:
    """Write the all-time totals per type and store that a batch has changed.
    Each valid order has its share in one window of a table, in time or late."""
    keys = ["order_type", "location_id"]
    rows = _change(spark, table, judged, batch_id)
    if batch_id:
        before = spark.read.schema(TOTALS).parquet(folder).where(F.col("batch_id") < batch_id)
        changed = _sums(rows, keys).where("order_count != 0 or revenue != 0")
        rows = changed.unionByName(current_values(before, keys).join(changed.select(*keys), keys, "left_semi"))
    BatchFolders(folder, ("order_type",))(_sums(rows, keys), batch_id)
