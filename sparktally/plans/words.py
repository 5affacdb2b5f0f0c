"""Word-count jobs over text lines (``text_lines``)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.text import DEFAULT_WORD_FILTER, format_count
from sparktally.functions.timefmt import format_ms
from sparktally.operators import quality as Q
from sparktally.operators import words as W
from sparktally.sinks.text import write_text, write_text_per_window
from sparktally.sources.tables import read_line_table

TEXT_LINES = "text_lines"
WINDOW_MINUTES = 10


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, TEXT_LINES)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word: ``word, count``."""
    return W.count_words(_lines(spark, tables_dir))


def run_word_count(spark: SparkSession, tables_dir: str, output_prefix: str) -> dict:
    """Write ``word: count`` text files; return the line statistics (empty
    lines and line-length distribution) gathered on the same scan."""
    from pyspark.sql import Observation
    from sparktally.functions.fields import trim_control

    obs = Observation("line_stats")
    n = F.length("line").cast("bigint")
    lines = _lines(spark, tables_dir).observe(
        obs,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(trim_control(F.col("line")) == "").alias("empty_lines"),
        F.min(n).alias("min_length"),
        F.max(n).alias("max_length"),
        F.sum(n).alias("sum_length"),
    )
    write_text(W.formatted_counts(W.count_words(lines)), output_prefix)
    return dict(obs.get)


def word_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of line statistics."""
    return W.line_stats(_lines(spark, tables_dir))


def word_match_stats(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_WORD_FILTER) -> DataFrame:
    """Distinct words matching ``pattern`` in full, and the rest."""
    return W.match_stats(W.count_words(_lines(spark, tables_dir)), pattern)


def filtered_word_count(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = DEFAULT_WORD_FILTER,
    expected: list[tuple[str, int]] | None = None,
) -> DataFrame:
    """Counts of the words matching ``pattern`` in full: ``word, count``.

    With ``expected`` (a list of ``(word, count)``), the result is compared
    as a multiset and :class:`~sparktally.operators.quality.ResultMismatch`
    is raised on any difference.
    """
    counts = W.count_words(_lines(spark, tables_dir))
    kept = W.keep_full_matches(counts, pattern)
    if expected is not None:
        exp = spark.createDataFrame(expected, "word string, count bigint")
        Q.assert_expected(kept, exp)
    return kept


def run_filtered_word_count(
    spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_WORD_FILTER, expected=None
) -> dict:
    """Run the filtered count, check it, and return the matched and
    unmatched distinct-word counts."""
    counts = W.count_words(_lines(spark, tables_dir)).persist()
    try:
        stats = W.match_stats(counts, pattern).first().asDict()
        kept = W.keep_full_matches(counts, pattern)
        if expected is not None:
            Q.assert_expected(kept, spark.createDataFrame(expected, "word string, count bigint"))
        return stats
    finally:
        counts.unpersist()


def _us(t: datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return int(t.timestamp() * 1_000_000)


def windowed_word_count(
    spark: SparkSession,
    tables_dir: str,
    min_time: datetime = W.DEFAULT_MIN_TIME,
    max_time: datetime | None = None,
    window_minutes: int = WINDOW_MINUTES,
    seed: int = 42,
) -> DataFrame:
    """Word counts per fixed window after giving every line a repeatable
    random time in ``[min_time, max_time)`` (UTC; default one hour):
    ``window_start, window_end, word, count``."""
    max_time = max_time or (min_time + timedelta(hours=1))
    size_us = window_minutes * 60_000_000
    timed = W.spread_timestamps(_lines(spark, tables_dir), _us(min_time), _us(max_time), seed)
    timed = timed.withColumn("__w", F.col("ts_us") - F.pmod(F.col("ts_us"), F.lit(size_us)))
    counts = W.count_words(timed, keys=("__w",))
    return counts.select(
        F.timestamp_micros(F.col("__w")).alias("window_start"),
        F.timestamp_micros(F.col("__w") + size_us).alias("window_end"),
        "word",
        "count",
    )


def run_windowed_word_count(
    spark: SparkSession, tables_dir: str, output: str, shards: int | None = None, **params
) -> None:
    """Write one directory of ``word: count`` files per window, named by the
    window's date and times in UTC."""
    counts = windowed_word_count(spark, tables_dir, **params)
    start_ms, end_ms = F.unix_millis("window_start"), F.unix_millis("window_end")
    label = F.concat(
        format_ms(start_ms, "UTC", "yyyy-MM-dd'T'HH.mm"), F.lit("-"), format_ms(end_ms, "UTC", "HH.mm")
    )
    write_text_per_window(counts, output, label, format_count(F.col("word"), F.col("count")), shards)
