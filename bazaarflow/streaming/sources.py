"""Streaming sources and the per-batch state kept by ``foreachBatch`` sinks.

A table is streamed from its Parquet folder: every file that lands there is
new input.  Stateful sinks that go beyond append write one folder per
micro-batch id and a commit marker last; a replayed micro-batch finds its
marker and does nothing, which makes non-idempotent steps (such as stock
deductions) safe under Spark's at-least-once delivery to ``foreachBatch``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.sources.reader import table_path
from bazaarflow.sources.schemas import SPECS


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over table ``name`` under ``data_dir``.

    The table may be a folder of Parquet files (new files are new rows) or a
    single Parquet file, which is then picked out of its folder by name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SPECS[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class OtherStream(Exception):
    """Raised when a sink's folder belongs to a stream with another checkpoint."""


class BatchLog:
    """Commit markers of micro-batches that a sink has fully applied.

    With a ``checkpoint``, markers name its stream.  A stream whose checkpoint
    was lost numbers its batches from 0 again, and would take them for applied;
    it is refused instead.
    """

    def __init__(self, spark: SparkSession, root: str, checkpoint: str | None = None):
        self.spark = spark
        self.root = root
        self.path = f"{root}/_batches"
        self.checkpoint = checkpoint

    @cached_property
    def stream(self) -> str | None:
        """The id that Spark gave the stream when it made the checkpoint."""
        return self.spark.read.json(f"{self.checkpoint}/metadata").first()["id"] if self.checkpoint else None

    def committed(self) -> DataFrame | None:
        return read_or_none(self.spark, self.path)

    def is_committed(self, batch_id: int) -> bool:
        log = self.committed()
        if log is None:
            return False
        if not log.filter(F.col("stream") != self.stream).isEmpty():
            raise OtherStream(f"{self.root} was written by a stream with another checkpoint than {self.checkpoint}")
        return not log.filter(F.col("batch_id") == batch_id).isEmpty()

    def last(self, where=None) -> int | None:
        log = self.committed()
        if log is None:
            return None
        if where is not None:
            log = log.filter(where)
        return log.agg(F.max("batch_id")).first()[0]

    def commit(self, batch_id: int, summary: DataFrame) -> None:
        """Write this batch's summary row(s); their presence marks the commit."""
        marked = summary.withColumns({"batch_id": F.lit(batch_id).cast("long"), "stream": F.lit(self.stream)})
        marked.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


def write_batch_part(df: DataFrame, root: str, name: str, batch_id: int) -> str:
    """Write ``df`` as micro-batch ``batch_id``'s part of table ``name``."""
    path = f"{root}/{name}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_parts(spark: SparkSession, root: str, name: str, upto: int | None) -> DataFrame | None:
    """All parts of ``name`` from committed batches up to ``upto``."""
    parts = read_or_none(spark, f"{root}/{name}")
    if parts is None or upto is None:
        return None
    return parts.filter(F.col("batch") <= upto).drop("batch")
