"""Stream sources, idempotent sinks and run helpers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyledger.sources.schemas import LOGS


def stream_source_path(base_dir: str, table: str) -> str:
    """Path a file stream can watch for a landed log.

    The file source watches folders; the glob matches the log whether it is
    a single file or a folder of files."""
    return f"{base_dir.rstrip('/')}/{table}.[p]arquet"


def read_stream(spark: SparkSession, base_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed log as a stream, with its declared schema."""
    schema, _ = LOGS[table]
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(stream_source_path(base_dir, table))


def read_stream_dir(spark: SparkSession, folder: str, table: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of files holding one log, as a stream."""
    schema, _ = LOGS[table]
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
        name: str | None = None, wait: bool = True) -> StreamingQuery:
    """Start a query with its checkpoint.  With ``available_now`` it processes
    all input present at start and stops; ``wait`` blocks until then (pass
    False to start several queries together and ``await_all`` them)."""
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if not available_now:
        return w.start()
    q = w.trigger(availableNow=True).start()
    if wait:
        await_all([q])
    return q


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow``; raise if one failed."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        exc = q.exception()
        if exc is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {exc}")


@dataclass
class BatchFolders:
    """A ``foreachBatch`` writer keeping one folder per micro-batch.

    The job creates a ``batch_id=N`` folder under its output for each batch.
    A replayed batch (after a failure between write and commit) replaces only
    that folder, which the same job wrote for the same batch, so every
    batch's rows are stored once; nothing else under the output is touched."""

    folder: str
    partition_by: tuple[str, ...] = ()

    def path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        w = df.write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(self.path(batch_id))


def read_if_written(spark: SparkSession, folder: str) -> DataFrame | None:
    """A parquet folder, or None when no batch has written it yet.  Any other
    failure to read is raised: taking damaged files for missing ones would lose
    what they hold."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def current_values(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Latest row per key of an update-mode changelog (greatest batch_id)."""
    vals = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    latest = changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*vals), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in vals])
