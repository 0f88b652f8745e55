"""Stored records and results in chunks of time, for jobs that late files revise.

Files of a log may be read in any order.  A job that keeps what it has read in
chunks of log time can take a late record at its place: it recomputes only the
chunks whose result the record can change, and the newest version of a chunk
counts.  The chunk is an ordinary column: files of a log read in order hold few
chunks each, and reads pass over the others by their statistics.  All writes go to folders of the micro-batch, so a repeated batch
replaces its own rows only, and no state is kept besides these tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions import timecols as tc
from keyledger.streaming.runner import BatchFolders, run


HOUR_MS = 3_600_000


def hour_of(ms: Column) -> Column:
    """The chunk of a time: its hour since 1970."""
    return F.floor(ms / HOUR_MS)


def in_chunks(df: DataFrame, chunks: Iterable[int]) -> DataFrame:
    return df.where(F.col("chunk").isin(sorted(chunks)))


def chunks_of(df: DataFrame) -> set[int]:
    """The chunks present in ``df``: one number for each stretch of time."""
    return {r.chunk for r in df.select("chunk").distinct().collect()}


@dataclass(frozen=True)
class ChunkedLog:
    """All records read so far (columns ``schema``), by ``chunk``."""

    folder: str
    schema: str

    def add(self, batch: DataFrame, batch_id: int) -> set[int]:
        """Store a batch; returns its chunks."""
        sink = BatchFolders(self.folder)
        sink(batch, batch_id)
        spark = batch.sparkSession
        return chunks_of(spark.read.schema(f"{self.schema}, chunk long").parquet(sink.path(batch_id)))

    def deliveries(self, spark: SparkSession, batch_id: int, chunks: Iterable[int]) -> DataFrame:
        """The records of ``chunks`` as of a batch, as often as they came."""
        rows = spark.read.schema(f"{self.schema}, chunk long, batch_id long").parquet(self.folder)
        return in_chunks(rows.where(F.col("batch_id") <= batch_id), chunks).drop("batch_id")

    def read(self, spark: SparkSession, batch_id: int, chunks: Iterable[int]) -> DataFrame:
        """The records of ``chunks`` as of a batch, each once: copies of a
        record are equal and so share its chunk."""
        return self.deliveries(spark, batch_id, chunks).distinct()


@dataclass(frozen=True)
class ChunkedResult:
    """A result (columns ``schema``) whose chunks are replaced as a whole."""

    folder: str
    schema: str

    def replace(self, df: DataFrame, chunks: set[int], batch_id: int) -> None:
        """Make the rows of ``df`` the only ones of ``chunks``."""
        BatchFolders(f"{self.folder}/rows")(in_chunks(df, chunks), batch_id)
        numbers = F.lit(sorted(chunks)).cast("array<long>")
        versions = df.sparkSession.range(0, 1, 1, 1).select(F.explode(numbers).alias("chunk"))
        BatchFolders(f"{self.folder}/versions")(versions, batch_id)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current rows with their ``chunk``, or those before a batch."""
        if before == 0:
            return spark.createDataFrame([], f"{self.schema}, chunk long")
        rows = spark.read.schema(f"{self.schema}, chunk long, batch_id long").parquet(f"{self.folder}/rows")
        versions = spark.read.schema("chunk long, batch_id long").parquet(f"{self.folder}/versions")
        if before is not None:
            rows, versions = (d.where(F.col("batch_id") < before) for d in (rows, versions))
        newest = versions.groupBy("chunk").agg(F.max("batch_id").alias("batch_id"))  # a row per stretch of time
        return rows.join(F.broadcast(newest), ["chunk", "batch_id"]).drop("batch_id")


def run_revised(source: DataFrame, results: list[tuple[ChunkedResult, Callable[[DataFrame], DataFrame]]],
                records_dir: str, checkpoint: str, reach: int = 0, available_now: bool = True, wait: bool = True):
    """Keep each result equal to its function over all records of ``source``
    (with ``record_ts``) read so far.

    The functions take records with their ``chunk``, an hour of log time, and
    return rows with one.  A row may depend on records ``reach`` chunks away, so a
    new record renews the chunks that near."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    log = ChunkedLog(records_dir, schema)

    def near(chunks: set[int]) -> set[int]:
        return {c + k for c in chunks for k in range(-reach, reach + 1)}

    def step(batch: DataFrame, batch_id: int) -> None:
        stale = near(log.add(batch, batch_id))
        rows = log.read(batch.sparkSession, batch_id, near(stale))
        for result, compute in results:
            result.replace(compute(rows), stale, batch_id)

    rows = source.withColumn("chunk", hour_of(tc.millis("record_ts")))
    return run(rows.writeStream.foreachBatch(step), checkpoint, available_now, wait=wait)
