"""Word topic: table views, re-keying, counts, ordered aggregates and windows.

Words are keyed by a letter code.  Read as a stream every record is an event;
read as a table the latest record per key wins and a null word deletes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions import timecols as tc
from keyledger.operators.aggregates import distinct_set, ordered_list, ordered_reduce_concat
from keyledger.operators.ordered import Scan, ordered_scan, time_bucket
from keyledger.operators.tables import latest_values
from keyledger.operators.windows import assign_windows, sliding_windows, window_bounds
from keyledger.sources.logs import distinct_records, read_log

ARRIVAL = ["record_ts", "msg_partition", "msg_offset"]
# Arrival-time bucket of the two-level ordered aggregates and scans.
ORDER_BUCKET_MS = 60_000


def words(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, "word_msgs")


def word_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word records usable as events: key and word present, each record once."""
    w = words(spark, base_dir).where(F.col("msg_key").isNotNull() & F.col("word").isNotNull())
    return distinct_records(w, "word_msgs")


def _bucket():
    return time_bucket(tc.millis("record_ts"), ORDER_BUCKET_MS)


def word_table(w: DataFrame) -> DataFrame:
    snap = latest_values(w, "msg_key", ["word"])
    return snap.select("msg_key", "word", F.col("record_ts").alias("updated_ts"))


def words_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest word per key; a null word deletes the key."""
    return word_table(words(spark, base_dir))


def words_filter_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table of words longer than two characters: the filter applies to
    each key's latest value, so a later short word deletes an earlier long one."""
    return word_table(words(spark, base_dir)).where(F.length("word") > 2) \
        .select("msg_key", "word")


def _table_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    w = words(spark, base_dir).where(F.col("msg_key").isNotNull())
    return distinct_records(w, "word_msgs")


def words_table_upper_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every table update with its word upper-cased; deletions pass through."""
    u = _table_updates(spark, base_dir)
    return u.select("msg_partition", "msg_offset", "msg_key", "record_ts",
                    F.when(F.col("word").isNotNull(), F.upper("word")).alias("word_upper"))


def words_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changelog of the filtered, upper-cased words table: a word of two
    characters or fewer (or a tombstone) becomes a deletion of its key."""
    u = _table_updates(spark, base_dir)
    keep = F.col("word").isNotNull() & (F.length("word") > 2)
    return u.select("msg_partition", "msg_offset", "msg_key", "record_ts",
                    F.when(keep, F.upper("word")).alias("word_out"))


def words_rekey_first_letter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-key each word by its first character (case kept)."""
    w = words(spark, base_dir).where(F.col("word").isNotNull() & (F.col("word") != ""))
    return distinct_records(w, "word_msgs").select(
        "msg_partition", "msg_offset", F.substring("word", 1, 1).alias("new_key"), "word",
        "msg_key")


def words_count_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word records per key."""
    return word_events(spark, base_dir).groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("word_count"))


def words_count_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word records per word (exact text); null keys count."""
    w = distinct_records(words(spark, base_dir).where(F.col("word").isNotNull()), "word_msgs")
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def words_reduce_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, the upper-cased words joined by '-' in arrival order."""
    r = ordered_reduce_concat(word_events(spark, base_dir), "msg_key", "word", ARRIVAL,
                              _bucket())
    return r.select("msg_key", "reduced", F.col("n").alias("word_count"))


def words_aggregate_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, its words in arrival order with the running count."""
    r = ordered_list(word_events(spark, base_dir), "msg_key", "word", ARRIVAL, _bucket())
    return r.select("msg_key", "value_list", F.col("n").alias("running_count"))


def words_aggregate_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, its distinct words and the count of all its records."""
    r = distinct_set(word_events(spark, base_dir), "msg_key", "word")
    return r.select("msg_key", "value_set", F.col("n").alias("running_count"))


def words_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each word record, its key's count so far (arrival order)."""
    e = word_events(spark, base_dir).select("msg_partition", "msg_offset", "msg_key",
                                            "record_ts")
    s = ordered_scan(e, ["msg_key"], _bucket(), [F.col(c) for c in ARRIVAL],
                     [Scan("running_count", F.lit(1).cast("long"), "sum")])
    return s.select("msg_partition", "msg_offset", "msg_key",
                    F.col("running_count").cast("long").alias("running_count"))


def window_counts(events: DataFrame, size_ms: int, hop_ms: int | None = None) -> DataFrame:
    """Records per key and window of record time; nothing is late."""
    w = assign_windows(events.withColumn("_t", tc.millis("record_ts")), "_t", size_ms, hop_ms)
    c = w.groupBy("msg_key", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("word_count"))
    return c.select("msg_key", *window_bounds(), "word_count")


def words_tumbling_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word records per key in 5 s tumbling windows."""
    return window_counts(word_events(spark, base_dir), 5_000)


def words_hopping_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word records per key in 5 s windows advancing every 3 s."""
    return window_counts(word_events(spark, base_dir), 5_000, 3_000)


def words_sliding_counts(spark: SparkSession, base_dir: str, diff_ms: int = 5_000) -> DataFrame:
    """Word records per key in record-anchored 5 s sliding windows."""
    e = word_events(spark, base_dir).withColumn("_t", tc.millis("record_ts"))
    s = sliding_windows(e, ["msg_key"], "_t", diff_ms, {"word_count": F.lit(1).cast("long")})
    return s.select("msg_key", *window_bounds(),
                    F.col("word_count").cast("long").alias("word_count"))
