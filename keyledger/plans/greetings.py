"""Greeting message transforms: merge, filters, maps, flat maps and jobs.

Greetings arrive on two topics landed together; a record is identified by
(topic, msg_partition, msg_offset).  The transforms are stateless, so each
plan is a single stage after the de-duplicating shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.text import code_points, equals_ignore_case, space_pieces, utf8_bytes
from keyledger.sources.logs import distinct_records, read_log

ID = ["topic", "msg_partition", "msg_offset"]
FIELDS = ID + ["msg_key", "message", "sent_at"]
# Poison text that the transform cannot handle.
POISON = "Transient Error"
# Suffix appended to every greeting by the suffix job.
SUFFIX = "2024"
# Default largest record (key plus value, UTF-8 bytes) the sink accepts.
SINK_LIMIT_BYTES = 1_048_576


def greetings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, "greeting_msgs")


def _once(df: DataFrame) -> DataFrame:
    return distinct_records(df, "greeting_msgs")


def greetings_merge_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both greeting topics as one stream (bag union), each record once."""
    return _once(greetings(spark, base_dir).select(*FIELDS))


def greetings_min_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greetings longer than five characters (code points, spaces count)."""
    g = greetings(spark, base_dir).where(F.length("message") > 5)
    return _once(g.select(*ID, "msg_key", "message"))


def greetings_drop_saturday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop greetings that are 'Saturday' in any case; null messages stay."""
    g = greetings(spark, base_dir).where(
        ~F.coalesce(equals_ignore_case("message", "Saturday"), F.lit(False)))
    return _once(g.select(*ID, "msg_key", "message"))


def greetings_drop_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop records without a key or a message."""
    g = greetings(spark, base_dir).where(F.col("msg_key").isNotNull()
                                         & F.col("message").isNotNull())
    return _once(g.select(*FIELDS))


def greetings_key_upper_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-key by the upper-cased key and append the suffix, both from the
    original record (one projection, so neither sees the other's result)."""
    g = greetings(spark, base_dir).where(F.col("message").isNotNull())
    return _once(g.select(*ID, F.upper("msg_key").alias("new_key"),
                          F.concat("message", F.lit(SUFFIX)).alias("message"), "sent_at"))


def greetings_message_upper(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper-case each message; key and time unchanged; nulls stay null."""
    return _once(greetings(spark, base_dir).select(
        *ID, "msg_key", F.upper("message").alias("message"), "sent_at"))


def greetings_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per space-separated, lower-cased word of each message."""
    g = _once(greetings(spark, base_dir).where(F.col("message").isNotNull())
              .select(*ID, "msg_key", "message"))
    return g.select(*ID, F.posexplode(space_pieces("message")).alias("position", "word"),
                    "msg_key").select(*ID, "position", "msg_key", F.lower("word").alias("word"))


def greetings_chars_by_upper_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per character, keyed by the upper-cased record key."""
    g = _once(greetings(spark, base_dir)
              .where(F.col("msg_key").isNotNull() & F.col("message").isNotNull())
              .select(*ID, "msg_key", "message"))
    return g.select(*ID, F.posexplode(code_points("message")).alias("position", "ch"),
                    F.upper("msg_key").alias("new_key")).select(*ID, "position", "new_key", "ch")


def greetings_message_chars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One value per character with 'month' appended, key unchanged."""
    g = _once(greetings(spark, base_dir).where(F.col("message").isNotNull())
              .select(*ID, "msg_key", "message"))
    return g.select(*ID, F.posexplode(code_points("message")).alias("position", "ch"),
                    "msg_key").select(*ID, "position", "msg_key",
                                      F.concat("ch", F.lit("month")).alias("value"))


def uppercase_transform(g: DataFrame) -> DataFrame:
    """Drop keyless, empty and poison records (exact poison text), then
    upper-case the message.  Works on batch and streaming frames."""
    kept = g.where(F.col("msg_key").isNotNull() & F.col("message").isNotNull()
                   & (F.col("message") != F.lit(POISON)))
    return kept.select(*ID, "msg_key", F.upper("message").alias("message"), "sent_at")


def suffix_transform(g: DataFrame) -> DataFrame:
    """Drop poison records (any case), keep null keys, append the suffix."""
    kept = g.where(F.col("message").isNotNull()
                   & ~equals_ignore_case("message", POISON))
    return kept.select(*ID, "msg_key", F.concat("message", F.lit(SUFFIX)).alias("message"),
                       "sent_at")


def greetings_uppercase_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged, cleaned and upper-cased greetings (the job's output rows)."""
    return _once(uppercase_transform(greetings(spark, base_dir)))


def suffixed_greetings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged greetings without poison, with '2024' appended."""
    return _once(suffix_transform(greetings(spark, base_dir)))


def write_log(df: DataFrame, out_dir: str) -> None:
    """Write a result log to a new folder.  Spark commits the folder only when
    every task succeeded, so a failed run leaves no partial log, and a retried
    run writes to a fresh folder; an existing folder is an error."""
    df.write.mode("errorifexists").parquet(out_dir)


def sink_size_check(rows: DataFrame, limit_bytes: int = SINK_LIMIT_BYTES) -> DataFrame:
    """Size of each record as the sink sees it (key plus value in UTF-8) and
    whether the sink accepts it."""
    size = (F.coalesce(utf8_bytes("msg_key"), F.lit(0)) + utf8_bytes("message")).cast("long")
    return rows.withColumn("size_bytes", size).withColumn(
        "accepted", F.col("size_bytes") <= F.lit(limit_bytes))


def greetings_sink_size_guard(spark: SparkSession, base_dir: str,
                              limit_bytes: int = 16_384) -> DataFrame:
    """Which suffixed greetings the sink would accept under ``limit_bytes``."""
    checked = sink_size_check(suffixed_greetings(spark, base_dir), limit_bytes)
    return checked.select(*ID, "size_bytes", "accepted")


def greetings_sink_rejects(spark: SparkSession, base_dir: str,
                           limit_bytes: int = 16_384) -> DataFrame:
    """Suffixed greetings the sink would refuse for size, with their size:
    the report the guarded writer logs instead of failing."""
    checked = sink_size_check(suffixed_greetings(spark, base_dir), limit_bytes)
    return checked.where(~F.col("accepted")).select(*ID, "msg_key", "size_bytes")


def write_guarded(rows: DataFrame, out_dir: str, rejects_dir: str,
                  limit_bytes: int = SINK_LIMIT_BYTES) -> None:
    """Write accepted rows to the log and rejected ones (identity and size) to
    a reject log, instead of failing the job on an oversized record."""
    checked = sink_size_check(rows, limit_bytes).persist()
    try:
        checked.where("accepted").drop("size_bytes", "accepted").write.mode("errorifexists") \
            .parquet(out_dir)
        checked.where(~F.col("accepted")).select(*ID, "msg_key", "size_bytes") \
            .write.mode("errorifexists").parquet(rejects_dir)
    finally:
        checked.unpersist()
