"""Member measurements as numbers, and the guide row that fits a member."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.functions.fields import strict_date, trim_control

_DECIMAL = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
_MONTH_FIRST = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
#: Dates have years of four digits, so no age lies beyond.
_MAX_AGE = 9999


def with_readings(coded: DataFrame) -> DataFrame:
    """``coded`` (text columns ``ID, Code, Value, Date``) with ``number`` and ``day``.

    Both are null unless the row is a usable reading: ``ID`` and ``Code`` are
    filled, ``Value`` is a plain decimal number and ``Date`` a real day written
    ``yyyy-M-d`` or ``MM/dd/yyyy``.
    """
    date = trim_control(F.col("Date"))
    value = trim_control(F.col("Value"))
    day = F.coalesce(strict_date(date), F.when(date.rlike(_MONTH_FIRST), F.try_to_date(date, "MM/dd/yyyy")))
    number = F.when(value.rlike(_DECIMAL), value.try_cast("double"))
    usable = (F.col("ID") != "") & (F.col("Code") != "") & number.isNotNull() & day.isNotNull()
    return coded.select("*", F.when(usable, number).alias("number"), F.when(usable, day).alias("day"))


def daily_summary(readings: DataFrame) -> DataFrame:
    """Readings, minimum, maximum and mean per member code, measure and day."""
    return readings.where(F.col("day").isNotNull()).groupBy("ID", "Code", F.col("day").alias("Date")).agg(
        F.count("*").alias("readings"), F.min("number").alias("min_value"),
        F.max("number").alias("max_value"), F.avg("number").alias("mean_value"),
    )


def unusual_readings(readings: DataFrame, k: float) -> DataFrame:
    """Readings more than ``k`` sample standard deviations from the mean of their ``ID`` and ``Code``.

    Means are taken over all readings, the unusual ones too. They are summed up
    before they meet the readings again, so a member with very many readings is
    never gathered in one task.
    """
    usable = readings.where(F.col("day").isNotNull()).select("ID", "Code", F.col("day").alias("Date"), F.col("number").alias("value"))
    usual = usable.groupBy("ID", "Code").agg(
        F.avg("value").alias("mean_value"), F.stddev_samp("value").alias("stddev_value"), (F.min("value") < F.max("value")).alias("varies"))
    # Rounding can give equal readings a tiny deviation.
    far = F.abs(F.col("value") - F.col("mean_value")) > F.lit(float(k)) * F.col("stddev_value")
    return usable.join(usual.where("varies"), ["ID", "Code"]).where(far).select("ID", "Code", "Date", "value", "mean_value", "stddev_value")


def correlation(x: str, y: str) -> Column:
    """Pearson correlation of two columns over the rows that have both; null if either never varies."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    x, y = F.when(both, F.col(x)), F.when(both, F.col(y))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # Spark's corr fails where a side never varies.
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def age_on(day: Column, birth: Column) -> Column:
    """Full years between ``birth`` and ``day``, a birthday counted from its month and day."""
    in_year = lambda d: F.month(d) * 100 + F.dayofmonth(d)
    return F.year(day) - F.year(birth) - F.when(in_year(day) < in_year(birth), 1).otherwise(0)


def guide_by_age(guide: DataFrame, values: list[str], keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``keys`` and ``age`` with the ``values`` of the guide row that fits.

    A guide row fits the ages from ``Min_Age`` to ``Max_Age``; of several the
    first by ``path`` and ``line_no`` counts. Unfolding the few guide rows by
    age turns the range condition into a join on equal ages.
    """
    low, high = F.greatest("Min_Age", F.lit(-_MAX_AGE)).cast("int"), F.least("Max_Age", F.lit(_MAX_AGE)).cast("int")
    ages = guide.select("*", low.alias("low"), high.alias("high")).where("low <= high").select("*", F.explode(F.sequence("low", "high")).alias("age"))
    first = ages.groupBy(*keys, "age").agg(F.min_by(F.struct(*values), F.struct("path", "line_no")).alias("guide"))
    return first.select(*keys, "age", "guide.*")
