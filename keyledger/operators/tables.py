"""Latest-value tables over changelogs.

A changelog topic read as a table keeps, per key, the value of the latest
record in arrival order; a null value (tombstone) deletes the key and records
without a key are skipped.  The snapshot is one ``max_by`` aggregate, which
Spark combines map-side, so a hot key costs no more than a cold one and
redelivered copies need no separate de-duplication (they tie and agree).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def latest_values(df: DataFrame, key: str, value_cols: list[str],
                  order: tuple[str, ...] = ("record_ts", "msg_partition", "msg_offset"),
                  keep_deleted: bool = False, deleted_when: Column | None = None) -> DataFrame:
    """Per key, the columns of its latest record.

    Returns ``key`` plus ``value_cols`` plus the ordering columns of that
    record.  Unless ``keep_deleted``, keys whose latest record is a tombstone
    (``deleted_when`` true; by default the first value column null) are
    dropped, after the latest record is chosen, never before.
    """
    tomb = deleted_when if deleted_when is not None else F.col(value_cols[0]).isNull()
    rec = F.struct(*[F.col(c) for c in value_cols + list(order)],
                   tomb.alias("_deleted"))
    latest = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(rec, _order_struct(list(order))).alias("_latest")))
    if not keep_deleted:
        latest = latest.where(~F.col("_latest._deleted"))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in value_cols + list(order)],
                         *([F.col("_latest._deleted").alias("deleted")] if keep_deleted else []))


def filter_table_changelog(df: DataFrame, value_col: str, keep: Column, out_col: str) -> DataFrame:
    """Filter a table's changelog: an update that fails ``keep`` becomes a
    deletion of its key (the value turns null) instead of vanishing, so a later
    short value still removes an earlier long one downstream."""
    return df.withColumn(out_col, F.when(F.col(value_col).isNotNull() & keep, F.col(value_col)))


def map_table_values(df: DataFrame, value_col: str, fn, out_col: str) -> DataFrame:
    """Map each table update's value; deletions (null values) pass through."""
    v = F.col(value_col)
    return df.withColumn(out_col, F.when(v.isNotNull(), fn(v)))
