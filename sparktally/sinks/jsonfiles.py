"""JSON file sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.operators.jsonconv import json_object_pretty


def write_json_arrays(records: DataFrame, path: str) -> None:
    """One pretty-printed JSON array per source file.

    ``records`` has ``path, line_no, names, fields``. Each file's array is
    written as text lines into its own folder (``file=<path>``): an opening
    bracket, one pretty object per record in line order (a comma after all
    but the last), and a closing bracket. A large file's records are written by
    several tasks, whose part files follow each other in the order of their names.
    """
    last = records.groupBy("path").agg(F.max("line_no").alias("__last"))
    body = records.join(last, "path").select(
        "path",
        F.col("line_no").cast("double").alias("__pos"),
        F.concat(
            json_object_pretty(F.col("names"), F.col("fields")),
            F.when(F.col("line_no") < F.col("__last"), F.lit(",")).otherwise(F.lit("")),
        ).alias("value"),
    )
    files = last.select("path")
    opening = files.select("path", F.lit(float("-inf")).alias("__pos"), F.lit("[").alias("value"))
    closing = files.select("path", F.lit(float("inf")).alias("__pos"), F.lit("]").alias("value"))
    (
        body.unionByName(opening).unionByName(closing)
        .repartitionByRange("path", "__pos")
        .sortWithinPartitions("path", "__pos")
        .select(F.col("path").alias("file"), "value")
        .write.mode("overwrite").partitionBy("file").text(path)
    )
