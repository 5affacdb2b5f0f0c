"""Reading the input tables of a folder.

Raw files are kept as *line tables*: one row per line with ``path`` (the
source file), ``line_no`` (1-based position in the file) and ``line`` (text
without its line ending). Topics are kept as message tables with ``msg_id``,
``published_at``, ``payload`` and ``attributes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A line table ``path, line_no, line[, ...]``."""
    return read_table(spark, tables_dir, name)
