"""Live fitness ingest: watched folders to tables and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.operators import csvload as C
from sparktally.operators.jsonconv import member_line_to_json
from sparktally.sinks.tables import write_table_batch
from sparktally.sources.files import number_lines
from sparktally.streaming.batches import run_batches

#: How often the watched folder is polled for new files.
DISCOVERY_INTERVAL = "10 seconds"


def _numbered(batch: DataFrame) -> DataFrame:
    return batch if "line_no" in batch.columns else number_lines(batch)


def append_member_activity(lines: DataFrame, target: str, quarantine: str, checkpoint: str, trigger=None, counts: str | None = None):
    """Append the typed rows of every new activity file to ``target`` and
    its rejected lines to ``quarantine``, both folders or catalog tables.

    With ``counts``, every micro-batch also appends a row there that says how
    many lines it read, loaded, rejected and skipped (headers and empty lines).

    ``lines`` is a stream of text files or line tables (``watch_text_files``
    and ``watch_line_files`` of :mod:`sparktally.sources.files`). Lines are parsed exactly as in the
    batch load. A file's rows are written in the micro-batch that reads it,
    in one write, so they become visible together.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        classified = C.classify_lines(_numbered(batch), C.MEMBER_ACTIVITY).persist()
        try:
            write_table_batch(classified.where(F.col("line_kind") == C.LOADED).select(*C.MEMBER_ACTIVITY.names), target, batch_id)
            write_table_batch(
                classified.where(F.col("line_kind") == C.REJECTED).select(
                    "path", "line_no", "line", "reason", "bad_column"
                ),
                quarantine, batch_id,
            )
            if counts:
                of = lambda kind: F.count_if(F.col("line_kind") == kind)
                write_table_batch(classified.agg(
                    F.count(F.lit(1)).alias("lines_read"), of(C.LOADED).alias("loaded"), of(C.REJECTED).alias("rejected"),
                    (F.count(F.lit(1)) - of(C.LOADED) - of(C.REJECTED)).alias("skipped")), counts, batch_id)
        finally:
            classified.unpersist()

    return run_batches(lines, each, checkpoint, trigger or {"processingTime": DISCOVERY_INTERVAL})


def publish_member_messages(lines: DataFrame, topic: str, quarantine: str, checkpoint: str, trigger=None):
    """Publish each data line of every new activity file as one compact JSON
    message (text files under ``topic``); rejected lines go to ``quarantine``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        conv = member_line_to_json(_numbered(batch)).persist()
        try:
            conv.where(F.col("value").isNotNull()).select("value").write.mode("overwrite").text(f"{topic}/batch_id={batch_id}")
            write_table_batch(conv.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason"), quarantine, batch_id)
        finally:
            conv.unpersist()

    return run_batches(lines, each, checkpoint, trigger or {"processingTime": DISCOVERY_INTERVAL})
