"""Raw JSON order ingestion: decode, dead letters, error budget, export.

Every record of the raw log is classified once as tombstone, ok or bad (see
``keyledger.sources.order_json``); the plans below are views of that one
classification, so they always agree with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators.ordered import Scan, offset_bucket, ordered_scan
from keyledger.sources import order_json as codec
from keyledger.sources.logs import distinct_records, read_log

DECODED_COLS = ["msg_partition", "msg_offset", "msg_key", "order_id", "location_id",
                "final_amount", "order_type", "line_items", "ordered_at"]
# Bad records tolerated per source partition before decoding stops.
ERROR_BUDGET = 2
# Offsets per bucket in the per-partition offset scan.
OFFSET_BUCKET = 100_000


def classify(raw: DataFrame) -> DataFrame:
    """Add ``status``, ``reason`` and the decoded fields to raw records.

    Works on batch and streaming frames.  The payload is parsed once into
    staged columns; the outcome is emitted through a one-row generator, so a
    later filter on ``status`` stays above it instead of being pushed down
    and re-evaluating the parse for every reference."""
    staged = codec.with_parsed(raw, "payload").withColumn(
        "reason", codec.failure_reason("payload"))
    ok = codec.status_of("payload", "reason") == F.lit("ok")
    fields = [F.when(ok, c) for c in codec.decoded_fields()]
    names = ["order_id", "location_id", "final_amount", "order_type", "line_items", "ordered_at"]
    outcome = F.struct(F.col("reason").alias("reason"),
                       codec.status_of("payload", "reason").alias("status"),
                       *[c.alias(n) for c, n in zip(fields, names)])
    return staged.select(*raw.columns, F.inline(F.array(outcome))).select(
        *raw.columns, "status", "reason", *names)


def classified_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify(distinct_records(read_log(spark, base_dir, "order_json"), "order_json"))


def order_json_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw record once with its status and, when ok, its typed fields."""
    c = classified_records(spark, base_dir)
    return c.select("msg_partition", "msg_offset", "msg_key", "status", "order_id",
                    "location_id", "final_amount", "order_type", "line_items", "ordered_at")


def decoded_orders(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "ok").select(*DECODED_COLS)


def dead_letters(classified: DataFrame) -> DataFrame:
    """Bad records with their raw payload and a reason, keeping the source partition."""
    return classified.where(F.col("status") == "bad").select(
        "msg_partition", "msg_offset", "msg_key", "payload", "reason")


def order_json_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded orders of the raw log (tombstones and bad records excluded)."""
    return decoded_orders(classified_records(spark, base_dir))


def order_json_dead_letter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undecodable raw orders with payload and reason."""
    return dead_letters(classified_records(spark, base_dir))


def skip_summary(classified: DataFrame) -> DataFrame:
    return classified.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == "ok").alias("decoded"),
        F.count_if(F.col("status") == "bad").alias("skipped"),
        F.count_if(F.col("status") == "tombstone").alias("tombstones"))


def order_json_skip_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: records, decoded, skipped (bad) and tombstones."""
    return skip_summary(classified_records(spark, base_dir))


def budget_report(classified: DataFrame, budget: int = ERROR_BUDGET) -> DataFrame:
    """Per partition: bad records, and the offset of the (budget+1)-th bad
    record in offset order (where decoding stops), if any.

    The rank of each bad record inside its partition comes from an ordered
    scan over offset buckets, so a partition never becomes one task."""
    if budget < 0:
        raise ValueError("budget must be >= 0")
    bad = classified.where(F.col("status") == "bad").select("msg_partition", "msg_offset")
    ranked = ordered_scan(bad, ["msg_partition"], offset_bucket(F.col("msg_offset"),
                                                                OFFSET_BUCKET),
                          [F.col("msg_offset")], [Scan("_rank", F.lit(1).cast("long"), "sum")])
    per_part = ranked.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("bad_records"),
        F.min(F.when(F.col("_rank") == budget + 1, F.col("msg_offset"))).alias("failed_at_offset"))
    parts = classified.select("msg_partition").distinct()
    out = parts.join(per_part, "msg_partition", "left")
    return out.select("msg_partition",
                      F.coalesce(F.col("bad_records"), F.lit(0)).cast("long").alias("bad_records"),
                      F.col("failed_at_offset").cast("long").alias("failed_at_offset"),
                      F.when(F.col("failed_at_offset").isNotNull(), F.lit("FAIL"))
                      .otherwise(F.lit("CONTINUE")).alias("outcome"))


def order_json_error_budget(spark: SparkSession, base_dir: str,
                            budget: int = ERROR_BUDGET) -> DataFrame:
    """Where decoding would stop with a budget of ``budget`` bad records per partition."""
    return budget_report(classified_records(spark, base_dir), budget)


def order_json_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each typed order record once as compact JSON text in the message format."""
    o = distinct_records(read_log(spark, base_dir, "order_events"), "order_events")
    return o.select("msg_partition", "msg_offset", "msg_key", codec.encode().alias("json"))


def orders_trace_lines(spark: SparkSession, base_dir: str, label: str = "orders") -> DataFrame:
    """A labelled trace line per order record: ``[label]: key, json``."""
    o = distinct_records(read_log(spark, base_dir, "order_events"), "order_events")
    line = F.concat(F.lit(f"[{label}]: "), F.coalesce(F.col("msg_key"), F.lit("null")),
                    F.lit(", "), codec.encode())
    return o.select("msg_partition", "msg_offset", line.alias("line"))


def write_trace_lines(lines: DataFrame, out_dir: str) -> None:
    """Write trace lines as a new text folder, one line per record (an
    existing folder is an error, never replaced)."""
    lines.select("line").write.mode("errorifexists").text(out_dir)
