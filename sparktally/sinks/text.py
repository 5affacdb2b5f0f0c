"""Text-file sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the single string column of ``df`` as sharded text files under ``path``."""
    df.write.mode(mode).text(path)


def write_text_per_window(
    df: DataFrame,
    path: str,
    label: Column,
    value: Column,
    shards: int | None = None,
    mode: str = "overwrite",
) -> None:
    """One directory of text files per window (``window=<label>``).

    With ``shards``, the rows of a window are spread by a hash of the value
    over that many numbered files (``shard=<n>`` within the window's
    directory; a number that no row falls on has none), each written by one
    task of its own; without, Spark decides. Labels should carry the date, so
    that windows of different days never share a directory.
    """
    out, folders = df.select(label.alias("window"), value.alias("value")), ["window"]
    if shards:
        folders.append("shard")
        out = out.withColumn("shard", F.pmod(F.xxhash64("value"), F.lit(shards)).cast("int")).repartition(*folders)
    out.write.mode(mode).partitionBy(*folders).text(path)
