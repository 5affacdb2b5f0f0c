"""Data-quality checks: row audits and reconciliation against an expected result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_expected(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows that differ between two multisets, labelled ``side``:
    ``missing`` (expected only) or ``unexpected`` (actual only)."""
    cols = expected.columns
    a = actual.select(*cols)
    return (
        expected.exceptAll(a).withColumn("side", F.lit("missing"))
        .unionByName(a.exceptAll(expected).withColumn("side", F.lit("unexpected")))
    )


class ResultMismatch(AssertionError):
    """A result differs from its expected rows."""


def assert_expected(actual: DataFrame, expected: DataFrame, sample: int = 20) -> None:
    """Raise :class:`ResultMismatch` unless ``actual`` equals ``expected`` as
    a multiset; the message shows a few differing rows."""
    diff = diff_expected(actual, expected)
    shown = diff.limit(sample).collect()
    if shown:
        raise ResultMismatch(f"result differs from the expected rows, e.g. {shown}")


def reconcile(first: DataFrame, second: DataFrame, keys: list[str], buckets: int = 4096) -> DataFrame:
    """The keys whose rows differ between two versions of a table:
    ``keys, difference, first_rows, second_rows``.

    ``difference`` is ``missing`` where the second version has no row of the
    key, ``extra`` where the first has none, ``repeated`` where both hold the
    same distinct rows but not equally often, and otherwise ``changed``. Whole
    rows are compared, in any order; nulls equal nulls. ``first_rows`` and
    ``second_rows`` count the key's rows.

    Keys are dealt to ``buckets``, and a bucket's rows are summed up by their
    hashes. Only buckets whose sums differ are compared row by row, so equal
    tables cost one pass that moves no rows. Columns must be hashable (no maps).
    """
    columns = first.columns
    if sorted(columns) != sorted(second.columns):
        raise ValueError(f"the tables have different columns: {columns} and {second.columns}")
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])  # hashes alone pass over nulls
    side = lambda df, sign: df.select(*columns, F.lit(sign).cast("long").alias("__side"), F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("__bucket"))
    both = side(first, 1).unionByName(side(second, -1))
    halves = row.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright(row, 32)
    sums = both.groupBy("__bucket").agg(
        F.sum("__side").alias("n"), *[F.sum(F.col("__side") * half).alias(f"h{i}") for i, half in enumerate(halves)])
    differing = F.broadcast(sums.where("n != 0 OR h0 != 0 OR h1 != 0").select("__bucket"))  # at most ``buckets`` rows
    rows = both.join(differing, "__bucket", "left_semi").groupBy(*columns).agg(
        F.count_if(F.col("__side") == 1).alias("__first"), F.count_if(F.col("__side") == -1).alias("__second"))
    by_key = rows.groupBy(*keys).agg(
        F.sum("__first").alias("first_rows"), F.sum("__second").alias("second_rows"),
        F.bool_or(F.col("__first") != F.col("__second")).alias("__unequal"), F.bool_or((F.col("__first") == 0) | (F.col("__second") == 0)).alias("__other"))
    difference = (
        F.when(F.col("second_rows") == 0, "missing").when(F.col("first_rows") == 0, "extra")
        .when(F.col("__other"), "changed").otherwise("repeated")
    )
    return by_key.where("__unequal").select(*keys, difference.alias("difference"), "first_rows", "second_rows")


def assert_reconciled(first: DataFrame, second: DataFrame, keys: list[str], sample: int = 20) -> None:
    """Raise :class:`ResultMismatch`, naming a few keys, unless both tables hold the same rows."""
    shown = reconcile(first, second, keys).limit(sample).collect()
    if shown:
        raise ResultMismatch(f"the tables differ, e.g. {shown}")
