"""Running word counts over text files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators.words import count_words
from sparktally.streaming.batches import run_batches


def running_word_counts(lines: DataFrame, updates: str, checkpoint: str, trigger=None):
    """Keep running counts of every word in the stream ``lines`` (a ``line``
    column) in Spark's state store; each micro-batch appends the words whose
    count changed, with their new count, under ``updates/batch_id=N``."""
    counts = count_words(lines)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_word_counts(spark: SparkSession, updates: str) -> DataFrame:
    """The latest count of every word from the appended updates (counts only
    grow, so the largest is the latest)."""
    return spark.read.parquet(updates).groupBy("word").agg(F.max("count").alias("count"))
