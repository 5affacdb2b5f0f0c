"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, with every column computed once per row.

    The optimizer moves filters below projections and substitutes the
    projected expressions into them. For parsers, whose many output columns
    all derive from one split of the line, that copies the split into every
    condition and can grow the generated code past the JVM's method limit.
    Passing the row through a one-element ``inline`` keeps later filters
    above this point, so each parsed column is computed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
