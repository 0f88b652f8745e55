"""Maintained result tables: written once per run, readable by name.

A result lives in ``<root>/<name>`` as parquet (written once: an existing
folder is an error, never replaced) (optionally partitioned, for
example by order type, so a read of one type prunes the others) and is
registered as a temporary view of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyledger.plans.orders import current_from_changelog


def write_result(df: DataFrame, root: str, name: str, partition_by: tuple[str, ...] = ()
                 ) -> str:
    path = f"{root.rstrip('/')}/{name}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_result(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a result table and register it as a view called ``name``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}")
    df.createOrReplaceTempView(name)
    return df


def maintain_revenue_changelog(changelog: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the running revenue changelog (partitioned by order type) and
    return it and its current value per type and store, both registered as
    views (``orders_revenue_changelog``, ``orders_revenue_current``)."""
    spark = changelog.sparkSession
    write_result(changelog, root, "orders_revenue_changelog", ("order_type",))
    log = read_result(spark, root, "orders_revenue_changelog")
    current = current_from_changelog(log)
    current.createOrReplaceTempView("orders_revenue_current")
    return log, current
