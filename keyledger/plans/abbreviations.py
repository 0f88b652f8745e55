"""Joins of the abbreviation stream with the description stream and table.

Abbreviations are events; descriptions are either events (interval joins) or
a changelog table whose null values delete (as-of, lookup and table joins).
Keys are exact text: 'A' and 'a' differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions import timecols as tc
from keyledger.operators.joins import asof_join, interval_join, lookup_join, table_join
from keyledger.operators.ordered import Scan, ordered_scan, time_bucket
from keyledger.operators.tables import latest_values
from keyledger.sources.logs import distinct_records, read_log

# Interval-join reach and grace, in milliseconds.
JOIN_WITHIN_MS = 5_000
JOIN_GRACE_MS = 2_000
PAIR_COLS = ["l_partition", "l_offset", "r_partition", "r_offset", "msg_key", "abbreviation",
             "description"]


def abbreviation_events(spark: SparkSession, base_dir: str) -> DataFrame:
    a = read_log(spark, base_dir, "abbreviations").where(
        F.col("msg_key").isNotNull() & F.col("abbreviation").isNotNull())
    return distinct_records(a, "abbreviations")


def description_events(spark: SparkSession, base_dir: str) -> DataFrame:
    d = read_log(spark, base_dir, "descriptions").where(
        F.col("msg_key").isNotNull() & F.col("description").isNotNull())
    return distinct_records(d, "descriptions")


def description_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description updates (null description = deletion); copies are harmless
    to a latest-value view, so they are not removed."""
    return read_log(spark, base_dir, "descriptions").where(F.col("msg_key").isNotNull())


def _asof(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    left = abbreviation_events(spark, base_dir).select(
        "msg_partition", "msg_offset", "msg_key", "abbreviation", "record_ts")
    j = asof_join(left, description_changelog(spark, base_dir), "msg_key",
                  tc.millis("record_ts"), tc.millis("record_ts"), F.col("description"),
                  how=how, value_name="description")
    return j.select("msg_partition", "msg_offset", "msg_key", "abbreviation", "description")


def abbrev_asof_join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each abbreviation with its key's description as of the event's time."""
    return _asof(spark, base_dir, "inner")


def abbrev_asof_join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """As the inner as-of join, keeping events without a live description."""
    return _asof(spark, base_dir, "left")


def description_table(spark: SparkSession, base_dir: str) -> DataFrame:
    snap = latest_values(description_changelog(spark, base_dir), "msg_key", ["description"])
    return snap.select("msg_key", "description")


def abbreviation_table(spark: SparkSession, base_dir: str) -> DataFrame:
    a = read_log(spark, base_dir, "abbreviations").where(F.col("msg_key").isNotNull())
    return latest_values(a, "msg_key", ["abbreviation"]).select("msg_key", "abbreviation")


def _lookup(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    left = abbreviation_events(spark, base_dir).select("msg_partition", "msg_offset", "msg_key",
                                                       "abbreviation")
    table = description_table(spark, base_dir).withColumnRenamed("msg_key", "_dkey")
    j = lookup_join(left, table, F.col("msg_key"), "_dkey", how)
    return j.select("msg_partition", "msg_offset", "msg_key", "abbreviation", "description")


def abbrev_lookup_join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each abbreviation looked up in the final description table; hits only."""
    return _lookup(spark, base_dir, "inner")


def abbrev_lookup_join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each abbreviation looked up in the final description table; misses kept."""
    return _lookup(spark, base_dir, "left")


def _tables(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    j = table_join(abbreviation_table(spark, base_dir), description_table(spark, base_dir),
                   "msg_key", how)
    return j.select("msg_key", "abbreviation", "description")


def abbrev_table_join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys live in both final tables."""
    return _tables(spark, base_dir, "inner")


def abbrev_table_join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key live in the abbreviation table."""
    return _tables(spark, base_dir, "left")


def abbrev_table_join_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys live in either final table."""
    return _tables(spark, base_dir, "outer")


def table_join_changelog(abbr: DataFrame, desc: DataFrame,
                         bucket_ms: int = 60_000) -> DataFrame:
    """Inner join of two changelog tables after every update of either side.

    Updates of both sides are applied in one arrival order (time, side,
    partition, offset); after each, the key's latest value of each side is
    carried forward by an ordered scan, and the row shows both values when
    both are live, else a deletion (both null).
    """
    a = abbr.select(F.lit("abbreviations").alias("side"), F.lit(0).alias("_side"),
                    "msg_partition", "msg_offset", "msg_key", "record_ts",
                    F.struct(F.col("abbreviation").alias("v")).alias("_a"),
                    F.lit(None).cast("struct<v:string>").alias("_d"))
    d = desc.select(F.lit("descriptions").alias("side"), F.lit(1).alias("_side"),
                    "msg_partition", "msg_offset", "msg_key", "record_ts",
                    F.lit(None).cast("struct<v:string>").alias("_a"),
                    F.struct(F.col("description").alias("v")).alias("_d"))
    u = a.unionByName(d)
    s = ordered_scan(u, ["msg_key"], time_bucket(tc.millis("record_ts"), bucket_ms),
                     [F.col("record_ts"), F.col("_side"), F.col("msg_partition"),
                      F.col("msg_offset")],
                     [Scan("_a_now", F.col("_a"), "last"), Scan("_d_now", F.col("_d"), "last")])
    both = F.col("_a_now.v").isNotNull() & F.col("_d_now.v").isNotNull()
    return s.select("side", "msg_partition", "msg_offset", "msg_key",
                    F.when(both, F.col("_a_now.v")).alias("abbreviation"),
                    F.when(both, F.col("_d_now.v")).alias("description"))


def abbrev_table_join_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table-table inner join emitted after every update, deletions included."""
    a = distinct_records(read_log(spark, base_dir, "abbreviations")
                         .where(F.col("msg_key").isNotNull()), "abbreviations")
    d = distinct_records(read_log(spark, base_dir, "descriptions")
                         .where(F.col("msg_key").isNotNull()), "descriptions")
    return table_join_changelog(a, d)


def _interval_sides(spark: SparkSession, base_dir: str):
    left = abbreviation_events(spark, base_dir).select(
        F.col("msg_partition").alias("l_partition"), F.col("msg_offset").alias("l_offset"),
        "msg_key", "abbreviation", tc.millis("record_ts").alias("_l_ms"))
    right = description_events(spark, base_dir).select(
        F.col("msg_partition").alias("r_partition"), F.col("msg_offset").alias("r_offset"),
        "msg_key", "description", tc.millis("record_ts").alias("_r_ms"))
    return left, right


def interval_pairs(left: DataFrame, right: DataFrame, how: str,
                   within_ms: int = JOIN_WITHIN_MS) -> DataFrame:
    j = interval_join(left, right, "msg_key", "_l_ms", "_r_ms", within_ms, how,
                      left_id=["l_partition", "l_offset"], right_id=["r_partition", "r_offset"])
    return j.select(*PAIR_COLS)


def abbrev_interval_join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-key abbreviation/description pairs at most 5 s apart (inclusive)."""
    return interval_pairs(*_interval_sides(spark, base_dir), "inner")


def abbrev_interval_join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interval pairs plus each partnerless abbreviation once."""
    return interval_pairs(*_interval_sides(spark, base_dir), "left")


def abbrev_interval_join_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interval pairs plus partnerless records of both sides once each."""
    return interval_pairs(*_interval_sides(spark, base_dir), "outer")


def drop_expired(left: DataFrame, right: DataFrame, within_ms: int, grace_ms: int,
                 bucket_ms: int = 60_000):
    """Remove records that arrive after both the join window and the grace
    have passed: ``time + within + grace < stream time``, where stream time is
    the greatest record time over both sides in arrival order (time, side,
    partition, offset).  An expired record pairs with nothing."""
    u = left.select(F.lit(0).alias("_side"), F.col("l_partition").alias("_p"),
                    F.col("l_offset").alias("_o"), F.col("_l_ms").alias("_t")).unionByName(
        right.select(F.lit(1).alias("_side"), F.col("r_partition").alias("_p"),
                     F.col("r_offset").alias("_o"), F.col("_r_ms").alias("_t")))
    s = ordered_scan(u.withColumn("_all", F.lit(0)), ["_all"], time_bucket(F.col("_t"), bucket_ms),
                     [F.col("_t"), F.col("_side"), F.col("_p"), F.col("_o")],
                     [Scan("_stream", F.col("_t"), "max")])
    expired = s.where(F.col("_t") + F.lit(within_ms + grace_ms) < F.col("_stream"))
    le = expired.where("_side = 0").select(F.col("_p").alias("l_partition"),
                                           F.col("_o").alias("l_offset"))
    re = expired.where("_side = 1").select(F.col("_p").alias("r_partition"),
                                           F.col("_o").alias("r_offset"))
    return (left.join(le, ["l_partition", "l_offset"], "left_anti"),
            right.join(re, ["r_partition", "r_offset"], "left_anti"))


def abbrev_interval_join_grace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interval pairs within 5 s, waiting 2 s of grace; expired records drop."""
    left, right = _interval_sides(spark, base_dir)
    left, right = drop_expired(left, right, JOIN_WITHIN_MS, JOIN_GRACE_MS)
    return interval_pairs(left, right, "inner")
