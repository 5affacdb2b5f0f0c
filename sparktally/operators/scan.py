"""Order-dependent scans (running sums and maxima) that tolerate hot keys.

A running aggregate over "all earlier rows of a key" is usually written as a
window partitioned by the key, which sends every row of the key to one task.
When one key holds a large share of the data that task becomes the job.
These helpers deal the rows to ranges of their order with about as many rows
each, whatever their keys and times. A range is scanned on its own, and what
lies before it is carried in from the totals of the earlier ranges. Only a
key that is cut by a range's end needs a carry, so there are never more of
them than ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.session import new_work_dir

_RANGE = "__range"


def in_ranges(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` with the number of each row's range of ``order`` in ``__range``.

    The rows are written once: ranges are cut by a sample of the rows, and
    must be the same for everyone who reads them.
    """
    work = new_work_dir(df.sparkSession, "ranges")
    df.repartitionByRange(*order).withColumn(_RANGE, F.spark_partition_id()).write.parquet(work)
    return df.sparkSession.read.schema(df.withColumn(_RANGE, F.lit(0)).schema).parquet(work)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``keys`` up
    to and including this row, in ``order``."""
    ranged = in_ranges(df, [*keys, *order])
    totals = ranged.groupBy(*keys, _RANGE).agg(F.sum(value).alias("__total"))
    before = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *[F.col(k).alias(f"__{k}") for k in keys], F.col(_RANGE).alias("__to"), F.sum("__total").over(before).alias("__carry"),
    ).where("__carry IS NOT NULL")
    same = F.col(_RANGE) == F.col("__to")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"__{k}"))
    within = Window.partitionBy(*keys, _RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn(out, F.sum(value).over(within)).join(F.broadcast(carried), same, "left")
        .withColumn(out, F.col(out) + F.coalesce("__carry", F.lit(0)))
        .drop(_RANGE, "__to", "__carry", *[f"__{k}" for k in keys])
    )


def running_max_before(df: DataFrame, order: Sequence[Column | str], value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among all rows strictly before this
    row in ``order`` (null for the first row)."""
    ranged = in_ranges(df, order)
    before = Window.orderBy("__to").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    carried = ranged.groupBy(F.col(_RANGE).alias("__to")).agg(F.max(value).alias("__max")).select("__to", F.max("__max").over(before).alias("__carry"))
    within = Window.partitionBy(_RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn(out, F.max(value).over(within)).join(F.broadcast(carried), F.col(_RANGE) == F.col("__to"))
        .withColumn(out, F.greatest(out, "__carry")).drop(_RANGE, "__to", "__carry")
    )
