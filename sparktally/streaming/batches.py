"""Micro-batch processing with state carried in tables.

Spark's built-in stateful operators apply one watermark per micro-batch.
The game reports need the watermark *at each message* (the largest event
time among earlier messages), which also depends on the rows before it in
the same micro-batch. A ``foreachBatch`` function sees the whole
micro-batch as a DataFrame and can compute that with the same scans as the
batch jobs; what it needs from earlier batches is kept in state tables.

Layout under ``state_dir``::

    clock/batch_id=N     one row: the largest accepted event time so far
    <name>/batch_id=N    job state after batch N
    out/<output>/batch_id=N   rows emitted by batch N

Batch N reads the state of the newest committed batch before it, writes its
outputs and state under ``batch_id=N`` (replacing what a failed attempt of
the same batch left), and commits by writing its clock row last. A batch
that Spark replays after a failure therefore produces the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.sinks.tables import read_target, write_table_batch

CLOCK_SCHEMA = T.StructType([T.StructField("clock_ms", T.LongType(), True)])


class StatefulBatches:
    """State and outputs of a ``foreachBatch`` job under ``state_dir``."""

    def __init__(self, state_dir: str, tables: dict[str, str] | None = None):
        self.state_dir = state_dir.rstrip("/")
        self.tables = tables or {}

    # -- paths ---------------------------------------------------------------
    def _dir(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def output_target(self, output: str) -> str:
        return self.tables.get(output) or self._dir(f"out/{output}")

    # -- batches -------------------------------------------------------------
    def committed_before(self, spark: SparkSession, batch_id: int) -> tuple[int | None, int | None]:
        """The newest committed batch before ``batch_id`` and its clock."""
        try:
            clocks = spark.read.parquet(self._dir("clock"))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None, None
        row = clocks.where(F.col("batch_id") < batch_id).orderBy(F.col("batch_id").desc()).limit(1).collect()
        if not row:
            return None, None
        return int(row[0]["batch_id"]), row[0]["clock_ms"]

    def read_state(self, spark: SparkSession, name: str, batch_id: int | None, schema: T.StructType) -> DataFrame:
        if batch_id is None:
            return spark.createDataFrame([], schema)
        try:
            return spark.read.schema(schema).parquet(f"{self._dir(name)}/batch_id={batch_id}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def write_state(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write and re-read ``df`` as the state of ``batch_id`` (this also
        cuts the lineage back to the written files)."""
        path = f"{self._dir(name)}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    def write_output(self, df: DataFrame, output: str, batch_id: int) -> None:
        write_table_batch(df, self.output_target(output), batch_id)

    def commit(self, spark: SparkSession, batch_id: int, clock_ms: int | None) -> None:
        spark.createDataFrame([(clock_ms,)], CLOCK_SCHEMA).write.mode("overwrite").parquet(
            f"{self._dir('clock')}/batch_id={batch_id}"
        )

    def read_output(self, spark: SparkSession, output: str) -> DataFrame:
        """All rows emitted to ``output`` so far, with their ``batch_id``."""
        return read_target(spark, self.output_target(output))


def latest_per_key(emissions: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """The emission of each key that comes last in ``order``."""
    return emissions.groupBy(*keys).agg(F.max_by(F.struct(*emissions.columns), order).alias("last")).select("last.*")


def run_batches(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
):
    """Start ``stream.writeStream.foreachBatch(fn)`` with a checkpoint.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "10 seconds"}`` or ``{"availableNow": True}``).
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(fn).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
