"""Cutting lineage with tables written to the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from keyledger.session import new_run_dir


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under ``spark.checkpoint.dir``.

    A session on this machine alone may leave the setting out and gets a
    temporary folder; on a cluster a missing setting is an error, since
    executors would not see each other's files."""
    if spark.conf.get("spark.checkpoint.dir", None) is None:
        master = spark.conf.get("spark.master", "")
        if master.startswith("local") and not master.startswith("local-cluster"):
            return tempfile.mkdtemp(prefix=f"keyledger-{name}-")
    return new_run_dir(spark, f"llm/{name}")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then start from files that outlive any executor, and a step
    used twice is computed once.  The folder stays until the work folder is
    cleaned, because the returned DataFrame reads it."""
    path = run_dir(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
