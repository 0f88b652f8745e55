"""Readers for landed message logs.

A log is a parquet folder (or file) of records with the envelope columns
``msg_partition``, ``msg_offset``, ``record_ts`` and ``msg_key``.  Brokers may
redeliver a record; the copies are identical rows, so a record is identified by
its identity columns (``(msg_partition, msg_offset)``, plus ``topic`` when two
topics are landed together).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.sources.schemas import LOGS


def log_path(base_dir: str, table: str) -> str:
    """Location of a landed log inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_log(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one landed log with its declared schema (every row, copies included)."""
    schema, _ = LOGS[table]
    return spark.read.schema(schema).parquet(log_path(base_dir, table))


def identity_columns(table: str) -> list[str]:
    return list(LOGS[table][1])


def distinct_records(df: DataFrame, table: str) -> DataFrame:
    """Keep each record once, dropping redelivered copies.

    Copies are whole-row duplicates and two rows with one identity are
    copies, so on any projection that keeps the identity columns a plain
    ``distinct`` is exact.  It runs as a hash aggregate (with map-side
    combining) over a shuffle hashed on the whole row, which spreads evenly
    whatever the key skew of the payload.  Project and filter first: both
    treat copies alike and shrink what is shuffled.
    """
    missing = [c for c in identity_columns(table) if c not in df.columns]
    if missing:
        raise ValueError(f"projection drops identity columns {missing}")
    return df.dropDuplicates()


def read_records(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read a log and keep each record once."""
    return distinct_records(read_log(spark, base_dir, table), table)


def arrival_order(*prefix: str) -> list:
    """Arrival order of records across partitions: time, then partition, then offset."""
    return [F.col(c) for c in prefix] + [F.col("record_ts"), F.col("msg_partition"),
                                         F.col("msg_offset")]
