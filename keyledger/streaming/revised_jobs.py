"""Streaming jobs whose results late records revise.

Each ``run_*`` function takes its source streams and folders and can be stopped
and started again on them.  Its result is the batch result over the records read
so far, whatever files and micro-batches they came in.  The ``(spark, base_dir)``
functions run a job to the end of the logs and return its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions import timecols as tc
from keyledger.operators.joins import interval_join
from keyledger.operators.windows import sliding_windows, window_bounds
from keyledger.plans.abbreviations import JOIN_WITHIN_MS, PAIR_COLS
from keyledger.plans.order_json import classify
from keyledger.plans.orders import MIN_AMOUNT, is_valid_order, store_snapshot
from keyledger.session import new_run_dir
from keyledger.streaming.chunks import ChunkedResult, hour_of, run_revised
from keyledger.streaming.runner import BatchFolders, current_values, read_stream, run

SLIDING = "msg_key string, window_start_ms long, window_end_ms long, word_count long"
WORDS = "msg_key string, words array<string>"
MATCHES = ("l_partition int, l_offset long, r_partition int, r_offset long, msg_key string, abbreviation string, "
           "description string, event_ms long")
TOTALS = "order_type string, location_id string, order_count long, json_order_count long, revenue decimal(28,2)"
DEAD = "msg_partition int, msg_offset long, msg_key string, payload string, reason string"


# ------------------------------------------------------------------ words

def _keyed_words(source: DataFrame) -> DataFrame:
    return source.where("msg_key is not null and word is not null")


def run_sliding_counts(source: DataFrame, work: str, checkpoint: str, diff_ms: int = 5_000) -> ChunkedResult:
    """Words per key in record-anchored sliding windows, both ends inclusive."""
    result = ChunkedResult(f"{work}/windows", SLIDING)

    def windows(rows: DataFrame) -> DataFrame:
        points = rows.withColumn("t", tc.millis("record_ts"))
        found = sliding_windows(points, ["msg_key"], "t", diff_ms, {"word_count": F.lit(1).cast("long")})
        return found.withColumn("chunk", hour_of(F.col("window_start_ms")))

    run_revised(_keyed_words(source), [(result, windows)], f"{work}/records", checkpoint, reach=1)
    return result


def words_stream_sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words per key in 5 s sliding windows, revised by records read late."""
    work = new_run_dir(spark, "words_stream_sliding_counts")
    result = run_sliding_counts(read_stream(spark, base_dir, "word_msgs"), work, f"{work}/checkpoint")
    return result.read(spark).select("msg_key", *window_bounds(), "word_count")


def run_word_aggregates(source: DataFrame, work: str, checkpoint: str) -> ChunkedResult:
    """Each key's words in arrival order, an hour of the log at a time."""
    result = ChunkedResult(f"{work}/words", WORDS)
    item = F.struct("record_ts", "msg_partition", "msg_offset", "word")

    def by_hour(rows: DataFrame) -> DataFrame:
        hours = rows.groupBy("chunk", "msg_key").agg(F.sort_array(F.collect_list(item)).alias("items"))
        return hours.select("chunk", "msg_key", F.col("items.word").alias("words"))

    run_revised(_keyed_words(source), [(result, by_hour)], f"{work}/records", checkpoint)
    return result


def word_aggregates(words: DataFrame) -> DataFrame:
    """Per key its list, set, joined text and count, from the words of all hours."""
    hours = F.sort_array(F.collect_list(F.struct("chunk", "words")))
    lists = words.groupBy("msg_key").agg(F.flatten(hours["words"]).alias("value_list"))
    joined = F.array_join(F.transform("value_list", F.upper), "-")
    return lists.select(
        "msg_key", "value_list", F.sort_array(F.array_distinct("value_list")).alias("value_set"),
        F.when(F.size("value_list") == 1, F.col("value_list")[0]).otherwise(joined).alias("reduced"),
        F.size("value_list").cast("long").alias("running_count"))


def words_aggregates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key's words in arrival order, distinct words, joined text and
    count, kept from the stream."""
    work = new_run_dir(spark, "words_aggregates_job")
    result = run_word_aggregates(read_stream(spark, base_dir, "word_msgs"), work, f"{work}/checkpoint")
    return word_aggregates(result.read(spark))


# ------------------------------------------------------------------ joins

def run_outer_interval_join(abbreviations: DataFrame, descriptions: DataFrame, work: str, checkpoint: str,
                            within_ms: int = JOIN_WITHIN_MS) -> ChunkedResult:
    """Pairs of one key at most ``within_ms`` apart and the records of either
    side without a partner."""
    result = ChunkedResult(f"{work}/matches", MATCHES)
    shared = ["msg_partition", "msg_offset", "record_ts", "msg_key"]
    left = abbreviations.where("msg_key is not null and abbreviation is not null").select(*shared, "abbreviation")
    right = descriptions.where("msg_key is not null and description is not null").select(*shared, "description")

    def side(rows: DataFrame, value: str, prefix: str) -> DataFrame:
        return rows.where(F.col(value).isNotNull()).select(
            F.col("msg_partition").alias(f"{prefix}_partition"), F.col("msg_offset").alias(f"{prefix}_offset"),
            "msg_key", value, tc.millis("record_ts").alias(f"_{prefix}_ms"))

    def matches(rows: DataFrame) -> DataFrame:
        found = interval_join(side(rows, "abbreviation", "l"), side(rows, "description", "r"), "msg_key", "_l_ms",
                              "_r_ms", within_ms, "outer", ["l_partition", "l_offset"], ["r_partition", "r_offset"])
        at = F.coalesce("_l_ms", "_r_ms")
        return found.select(*PAIR_COLS, at.alias("event_ms"), hour_of(at).alias("chunk"))

    run_revised(left.unionByName(right, allowMissingColumns=True), [(result, matches)], f"{work}/records", checkpoint,
                reach=1)
    return result


def interval_matches(spark: SparkSession, result: ChunkedResult, complete: bool = False,
                     within_ms: int = JOIN_WITHIN_MS) -> DataFrame:
    """The current matches.  A record without a partner shows once its join
    window has passed, by the latest record read or because the logs are
    ``complete``; a partner read later takes that row back."""
    rows = result.read(spark)
    if not complete:
        latest = rows.agg(F.max("event_ms").alias("latest"))  # one row
        paired = F.col("l_offset").isNotNull() & F.col("r_offset").isNotNull()
        rows = rows.join(F.broadcast(latest), paired | (F.col("event_ms") + within_ms < F.col("latest")))
    return rows.select(*PAIR_COLS)


def abbrev_stream_outer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming 5 s interval join that keeps records of both sides without a
    partner."""
    work = new_run_dir(spark, "abbrev_stream_outer_join")
    result = run_outer_interval_join(read_stream(spark, base_dir, "abbreviations"),
                                     read_stream(spark, base_dir, "descriptions"), work, f"{work}/checkpoint")
    return interval_matches(spark, result, complete=True)


def run_table_join(abbreviations: DataFrame, descriptions: DataFrame, out_dir: str, checkpoint: str):
    """Join two tables, kept by their streams of updates, on the key.

    The state is each key's latest record of either side, so copies and older
    records that are read later change nothing.  A batch writes its changed keys."""
    shared = ["msg_partition", "msg_offset", "record_ts", "msg_key"]
    updates = abbreviations.select(*shared, F.struct("abbreviation").alias("left")).unionByName(
        descriptions.select(*shared, F.struct("description").alias("right")), allowMissingColumns=True)
    place = F.struct("record_ts", "msg_partition", "msg_offset")
    latest = [F.max_by(side, F.when(F.col(side).isNotNull(), place)).alias(side) for side in ("left", "right")]
    joined = updates.where("msg_key is not null").groupBy("msg_key").agg(*latest).select(
        "msg_key", "left.abbreviation", "right.description")
    return run(joined.writeStream.outputMode("update").foreachBatch(BatchFolders(out_dir)), checkpoint)


def joined_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The joined table after the last batch: keys live on at least one side."""
    schema = "msg_key string, abbreviation string, description string, batch_id long"
    rows = current_values(spark.read.schema(schema).parquet(out_dir), ["msg_key"])
    return rows.where("abbreviation is not null or description is not null")


def abbrev_stream_table_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outer join of both tables, kept up to date from their streams."""
    work = new_run_dir(spark, "abbrev_stream_table_join")
    run_table_join(read_stream(spark, base_dir, "abbreviations"), read_stream(spark, base_dir, "descriptions"),
                   f"{work}/table", f"{work}/checkpoint")
    return joined_table(spark, f"{work}/table")


# ------------------------------------------------------------------ orders of both channels

def run_channels(orders: DataFrame, raw: DataFrame, work: str, checkpoint: str) -> tuple[ChunkedResult, ChunkedResult]:
    """Totals per type and store over typed orders and raw JSON orders, and the
    dead letters of the raw ones.

    A record is known by its channel and place, so equal places in the two logs
    are different records.  The number of bad records of each micro-batch is in
    the query's progress as the metric ``bad_records`` of ``order_channels``."""
    totals = ChunkedResult(f"{work}/totals", TOTALS)
    dead = ChunkedResult(f"{work}/dead_letters", DEAD)
    shared = ["msg_partition", "msg_offset", "record_ts"]
    order = ["order_type", "location_id", "final_amount"]
    typed = orders.where(is_valid_order(MIN_AMOUNT)).select(F.lit(0).alias("json"), *shared, *order)
    decoded = classify(raw.select(*shared, "msg_key", "payload"))
    bad = F.col("status") == "bad"
    decoded = decoded.where(bad | ((F.col("status") == "ok") & is_valid_order(MIN_AMOUNT))).select(
        F.lit(1).alias("json"), *shared, *order, *(F.when(bad, F.col(c)).alias(c) for c in ("msg_key", "payload", "reason")))
    both = typed.unionByName(decoded, allowMissingColumns=True).observe(
        "order_channels", F.count("reason").alias("bad_records"), F.count("*").alias("records"))

    def hourly(rows: DataFrame) -> DataFrame:
        return rows.where("reason is null").groupBy("chunk", "order_type", "location_id").agg(
            F.count("*").alias("order_count"), F.sum("json").cast("long").alias("json_order_count"),
            F.sum("final_amount").cast("decimal(28,2)").alias("revenue"))

    def letters(rows: DataFrame) -> DataFrame:
        return rows.where("reason is not null").select("msg_partition", "msg_offset", "msg_key", "payload", "reason", "chunk")

    run_revised(both, [(totals, hourly), (dead, letters)], f"{work}/records", checkpoint)
    return totals, dead


def channel_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("order_type", "location_id").agg(
        F.sum("order_count").alias("order_count"), F.sum("json_order_count").alias("json_order_count"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"))


def retail_channels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and revenue per type and store over both order channels, with the
    store's present value; readable as ``order_channel_totals``, the bad records
    as ``order_channel_dead_letters``."""
    work = new_run_dir(spark, "retail_channels_job")
    totals, dead = run_channels(read_stream(spark, base_dir, "order_events"),
                                read_stream(spark, base_dir, "order_json"), work, f"{work}/checkpoint")
    dead.read(spark).drop("chunk").createOrReplaceTempView("order_channel_dead_letters")
    stores = store_snapshot(spark, base_dir).select("location_id", "store")
    joined = channel_totals(totals.read(spark)).join(stores, "location_id", "left").select(
        "order_type", "location_id", "order_count", "json_order_count", "revenue", "store")
    joined.createOrReplaceTempView("order_channel_totals")
    return joined
