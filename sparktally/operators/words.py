"""Word counts over text lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.functions.fields import trim_control
from sparktally.functions.text import WORD_SEPARATOR, format_count, full_match, tokens


def words(lines: DataFrame, line_col: str = "line", separator: str = WORD_SEPARATOR) -> DataFrame:
    """One row per word occurrence (``word``), keeping the other columns."""
    return lines.select("*", F.explode(tokens(F.col(line_col), separator)).alias("word"))


def count_words(lines: DataFrame, keys: tuple[str, ...] = (), separator: str = WORD_SEPARATOR) -> DataFrame:
    """Occurrences of each distinct word (per ``keys``, such as a window):
    ``<keys>, word, count``.

    Counting is a hash aggregate with map-side partial counts, so a word
    that makes up a large share of the text is reduced in every task before
    the shuffle.
    """
    return words(lines.select(*keys, "line"), separator=separator).groupBy(*keys, "word").agg(
        F.count(F.lit(1)).alias("count")
    )


def keep_full_matches(counts: DataFrame, pattern: str) -> DataFrame:
    """Counts of the words that match ``pattern`` in full."""
    return counts.where(full_match(F.col("word"), pattern))


def match_stats(counts: DataFrame, pattern: str) -> DataFrame:
    """Distinct words that do and do not match ``pattern`` in full."""
    m = full_match(F.col("word"), pattern)
    return counts.agg(
        F.count_if(m).alias("matched_words"),
        F.count_if(~m).alias("unmatched_words"),
    )


def formatted_counts(counts: DataFrame) -> DataFrame:
    """``word: count`` text rows."""
    return counts.select(format_count(F.col("word"), F.col("count")).alias("value"))


def line_stats(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: lines, empty lines (blank after trimming characters up to
    U+0020), and min, max, sum and mean of line length in code points."""
    line = F.col(line_col)
    n = F.length(line).cast("bigint")
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(trim_control(line) == "").alias("empty_lines"),
        F.min(n).alias("min_length"),
        F.max(n).alias("max_length"),
        F.coalesce(F.sum(n), F.lit(0).cast("bigint")).alias("sum_length"),
        (F.sum(n) / F.count(F.lit(1))).cast("double").alias("mean_length"),
    )


#: Default start of the random event times of the windowed count.
DEFAULT_MIN_TIME = datetime(2024, 3, 4)


def spread_timestamps(
    lines: DataFrame,
    min_us: int,
    max_us: int,
    seed: int = 42,
    key_cols: tuple[str, ...] = ("path", "line_no", "line"),
) -> DataFrame:
    """Give each line an event time ``ts_us`` drawn uniformly from
    ``[min_us, max_us)`` (epoch microseconds), repeatable: it is a hash of
    the line's ``key_cols`` and ``seed``."""
    if max_us <= min_us:
        raise ValueError("max_time must be after min_time")
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    return lines.withColumn("ts_us", F.lit(min_us) + F.pmod(h, F.lit(max_us - min_us)))
