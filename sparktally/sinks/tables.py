"""Table sinks: overwrite, append, append by a stream's batches, and overwrite with a schema check.

A target is either a catalog table name (``db.table``) or a folder path
(anything containing ``/``), written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """The existing target has another schema than the declared one."""


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def table_exists(spark: SparkSession, target: str) -> bool:
    if _is_path(target):
        path = spark._jvm.org.apache.hadoop.fs.Path(target)
        return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return spark.catalog.tableExists(target)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target) if _is_path(target) else spark.table(target)


def write_table_overwrite(df: DataFrame, target: str) -> None:
    """Create the target if missing and replace its rows."""
    if _is_path(target):
        df.write.mode("overwrite").parquet(target)
    else:
        df.write.mode("overwrite").saveAsTable(target)


def write_table_append(df: DataFrame, target: str) -> None:
    """Create the target if missing and append the rows."""
    if _is_path(target):
        df.write.mode("append").parquet(target)
    else:
        df.write.mode("append").saveAsTable(target)


def write_table_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Append the rows of a stream's micro-batch, with its number in ``batch_id``.

    The rows replace those that an earlier attempt of the same batch left, so
    a batch that is run again after a failure has no row twice.
    """
    if _is_path(target):
        df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={int(batch_id)}")
        return
    if not table_exists(df.sparkSession, target):
        df.limit(0).withColumn("batch_id", F.lit(0).cast("bigint")).write.mode("ignore").partitionBy("batch_id").saveAsTable(target)
    columns = [c for c in df.sparkSession.table(target).columns if c != "batch_id"]
    df.sparkSession.sql(f"INSERT OVERWRITE TABLE {target} PARTITION (batch_id = {int(batch_id)}) SELECT * FROM {{rows}}", rows=df.select(columns))


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def write_table_checked(spark: SparkSession, df: DataFrame, target: str, schema: T.StructType, append: bool = False) -> None:
    """Write ``df`` (cast to ``schema``) into ``target``.

    A missing target (and, for catalog names, its namespace) is created. An
    existing target must have exactly the declared column names, order and
    types, otherwise :class:`SchemaMismatch` is raised before anything is
    written and the target is left as it was.
    """
    if not _is_path(target) and "." in target:
        namespace = target.rsplit(".", 1)[0]
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    if table_exists(spark, target):
        try:
            have = _shape(read_target(spark, target).schema)
        except Exception as e:
            raise SchemaMismatch(f"{target} exists but is no Parquet table") from e
        want = _shape(schema)
        if have != want:
            raise SchemaMismatch(f"{target} has schema {have}, expected {want}")
    out = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    (write_table_append if append else write_table_overwrite)(out, target)
