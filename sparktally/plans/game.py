"""Batch game-score reports over the raw event files (``game_lines``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.functions.text import labelled_row
from sparktally.functions.timefmt import MINUTE_MS, format_ms, ms_to_timestamp, parse_zoned_minute, window_start_ms
from sparktally.operators import game as g
from sparktally.session import new_work_dir
from sparktally.sinks.tables import write_table_overwrite
from sparktally.sinks.text import write_text, write_text_per_window
from sparktally.sources.tables import read_line_table

GAME_LINES = "game_lines"
#: Default bounds of the hourly team report (local times, both exclusive).
DEFAULT_RANGE_START = "1970-01-01-00-00"
DEFAULT_RANGE_STOP = "2100-01-01-00-00"
# Epoch milliseconds at which the years 1 and 10000 begin.
_YEAR_1_MS, _YEAR_10000_MS = -62_135_596_800_000, 253_402_300_800_000


def game_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events of the event files; invalid lines are left out."""
    return g.parse_game_lines(read_line_table(spark, tables_dir, GAME_LINES))


def load_game_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, line_no, user, team, score, ts_ms, event_time`` of every valid line."""
    return game_events(spark, tables_dir)


def game_parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid event lines with the reason: ``path, line_no, line, reason``."""
    return g.game_parse_rejects(read_line_table(spark, tables_dir, GAME_LINES))


def run_load_game_events(spark: SparkSession, tables_dir: str, events: str, rejects: str) -> dict[str, int]:
    """Write the typed events to the table ``events`` and the invalid lines, with
    their reason, to ``rejects``; return how many lines were read, loaded and rejected.

    The lines are parsed once, into the work folder, and both tables are written from there.
    """
    counts = Observation("game_parse")
    rejected = F.col("reject_reason").isNotNull()
    work = new_work_dir(spark, "game-events")
    g.with_event_fields(read_line_table(spark, tables_dir, GAME_LINES)).observe(
        counts, F.count(F.lit(1)).alias("lines_read"), F.count_if(~rejected).alias("events"), F.count_if(rejected).alias("parse_errors"),
    ).write.parquet(work)
    parsed = spark.read.parquet(work)
    write_table_overwrite(parsed.where(~rejected).select(
        "path", "line_no", "user", "team", "score", "ts_ms", ms_to_timestamp(F.col("ts_ms")).alias("event_time")), events)
    write_table_overwrite(parsed.where(rejected).select("path", "line_no", "line", F.col("reject_reason").alias("reason")), rejects)
    return dict(counts.get)


def user_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total score per user: ``user, total_score``."""
    return g.sum_by_key(game_events(spark, tables_dir), "user")


def team_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total score per team: ``team, total_score``."""
    return g.sum_by_key(game_events(spark, tables_dir), "team")


def run_user_scores(spark: SparkSession, tables_dir: str, output_prefix: str) -> dict:
    """Write ``user: u, total_score: n`` text files; return the parse-error count."""
    lines = read_line_table(spark, tables_dir, GAME_LINES)
    obs = Observation("user_scores")
    fields = g.with_event_fields(lines).observe(
        obs, F.count_if(F.col("reject_reason").isNotNull()).alias("parse_errors")
    )
    events = fields.where(F.col("reject_reason").isNull())
    totals = g.sum_by_key(events, "user")
    write_text(
        totals.select(labelled_row([("user", F.col("user")), ("total_score", F.col("total_score"))]).alias("value")),
        output_prefix,
    )
    return dict(obs.get)


def hourly_team_scores(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_RANGE_START,
    stop: str = DEFAULT_RANGE_STOP,
    window_minutes: float = g.HOURLY_WINDOW_MIN,
) -> DataFrame:
    """Team totals per fixed window of events strictly between ``start`` and
    ``stop`` (``yyyy-MM-dd-HH-mm`` in Los Angeles time):
    ``team, total_score, window_start``."""
    start_ms = parse_zoned_minute(start)
    stop_ms = parse_zoned_minute(stop)
    events = g.filter_time_range(game_events(spark, tables_dir), start_ms, stop_ms)
    return g.windowed_sums(events, "team", window_minutes).select(
        "team", "total_score", format_ms(F.col("window_ms")).alias("window_start")
    )


def hourly_team_report(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_RANGE_START,
    stop: str = DEFAULT_RANGE_STOP,
    window_minutes: float = g.HOURLY_WINDOW_MIN,
) -> DataFrame:
    """The lines of the hourly team report: ``file_set, line``.

    ``file_set`` names a window by its start and end in Los Angeles time.
    """
    events = g.filter_time_range(game_events(spark, tables_dir), parse_zoned_minute(start), parse_zoned_minute(stop))
    begin, end = format_ms(F.col("window_ms")), format_ms(F.col("window_ms") + int(window_minutes * MINUTE_MS))
    line = labelled_row([("team", F.col("team")), ("total_score", F.col("total_score")), ("window_start", begin)])
    return g.windowed_sums(events, "team", window_minutes).select(F.concat_ws("-", begin, end).alias("file_set"), line.alias("line"))


def run_hourly_team_report(spark: SparkSession, tables_dir: str, output: str, shards: int = 3, **params) -> None:
    """Write each window's lines to ``shards`` numbered files of its own, replacing ``output``."""
    write_text_per_window(hourly_team_report(spark, tables_dir, **params), output, F.col("file_set"), F.col("line"), shards)


def run_hourly_team_scores(spark: SparkSession, tables_dir: str, output_prefix: str, **params) -> None:
    """Write ``team: t, total_score: n, window_start: w`` text files."""
    result = hourly_team_scores(spark, tables_dir, **params)
    write_text(
        result.select(
            labelled_row(
                [("team", F.col("team")), ("total_score", F.col("total_score")), ("window_start", F.col("window_start"))]
            ).alias("value")
        ),
        output_prefix,
    )


def hourly_user_scores(spark: SparkSession, tables_dir: str, window_minutes: float = g.HOURLY_WINDOW_MIN) -> DataFrame:
    """User totals per fixed window: ``user, window_start, total_score``."""
    return g.windowed_sums(game_events(spark, tables_dir), "user", window_minutes).select(
        "user", format_ms(F.col("window_ms")).alias("window_start"), "total_score"
    )


def spammy_users(
    spark: SparkSession, tables_dir: str, window_minutes: float = g.HOURLY_WINDOW_MIN, weight: float = g.SPAM_WEIGHT
) -> DataFrame:
    """Per window, users far above the window's mean user total:
    ``window_start, user, total_score, mean_total``."""
    uts = g.window_user_team_sums(game_events(spark, tables_dir), window_minutes)
    return g.spammy_users_from_sums(uts, weight).select(
        format_ms(F.col("window_ms")).alias("window_start"), "user", "total_score", "mean_total"
    )


def spammer_counts(
    spark: SparkSession, tables_dir: str, window_minutes: float = g.HOURLY_WINDOW_MIN, weight: float = g.SPAM_WEIGHT
) -> DataFrame:
    """Number of spammers in each window that has events: ``window_start, spammer_users``."""
    users = g.windowed_sums(game_events(spark, tables_dir), "user", window_minutes)
    means = users.groupBy("window_ms").agg(F.avg("total_score").alias("mean_total"))
    flagged = F.count_if(F.col("total_score") > F.col("mean_total") * F.lit(weight))
    return users.join(means, "window_ms").groupBy("window_ms").agg(flagged.alias("spammer_users")).select(
        format_ms(F.col("window_ms")).alias("window_start"), "spammer_users"
    )


def _utc_day(ms: Column) -> Column:
    """The UTC calendar day of epoch milliseconds; null outside the years 1 to 9999."""
    return F.when(ms.between(_YEAR_1_MS, _YEAR_10000_MS - 1), F.date_from_unix_date(F.floor(ms / 86_400_000).cast("int")))


def daily_top_users(
    spark: SparkSession, tables_dir: str, k: int = 10, window_minutes: float = g.HOURLY_WINDOW_MIN, weight: float = g.SPAM_WEIGHT
) -> DataFrame:
    """Each UTC day's users of rank ``k`` or better: ``day, rank, user, total_score``.

    Scores of windows in which a user was flagged as a spammer do not count.
    Equal totals share a rank, so a day can have more than ``k`` rows.
    """
    events = game_events(spark, tables_dir).withColumn("window_ms", window_start_ms(F.col("ts_ms"), int(window_minutes * MINUTE_MS)))
    sums = events.groupBy("window_ms", "user", _utc_day(F.col("ts_ms")).alias("day")).agg(F.sum(F.col("score").cast("bigint")).alias("total_score"))
    spammers = g.spammy_users_from_sums(sums, weight).select("window_ms", "user")
    # A window without a start (below the 64-bit range) lies outside all days.
    days = sums.join(spammers, ["window_ms", "user"], "left_anti").where("day IS NOT NULL").groupBy("day", "user").agg(F.sum("total_score").alias("total_score"))
    ranked = days.withColumn("rank", F.rank().over(Window.partitionBy("day").orderBy(F.desc("total_score"))).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "user", "total_score")


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each first day play again ``days_later`` days on:
    ``cohort_day, days_later, cohort_users, active_users``."""
    played = game_events(spark, tables_dir).select("user", _utc_day(F.col("ts_ms")).alias("day")).where("day IS NOT NULL").distinct()
    first = played.groupBy("user").agg(F.min("day").alias("cohort_day"))
    active = (
        played.join(first, "user").groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    cohorts = active.where("days_later = 0").select("cohort_day", F.col("active_users").alias("cohort_users"))
    return active.join(cohorts, "cohort_day").select("cohort_day", "days_later", "cohort_users", "active_users")


def team_scores_without_spam_batch(
    spark: SparkSession, tables_dir: str, window_minutes: float = g.HOURLY_WINDOW_MIN, weight: float = g.SPAM_WEIGHT
) -> DataFrame:
    """Team totals per window without that window's spammers:
    ``team, total_score, window_start``."""
    uts = g.window_user_team_sums(game_events(spark, tables_dir), window_minutes)
    spammers = g.spammy_users_from_sums(uts, weight)
    return g.team_sums_without_spam(uts, spammers).select(
        "team", "total_score", format_ms(F.col("window_ms")).alias("window_start")
    )


def user_sessions(
    spark: SparkSession, tables_dir: str, gap_minutes: float = g.SESSION_GAP_MIN
) -> DataFrame:
    """Sessions per user: ``user, session_start, session_end, events, minutes``."""
    s = g.sessions(game_events(spark, tables_dir), gap_minutes)
    return s.select(
        "user",
        ms_to_timestamp(F.col("session_start_ms")).alias("session_start"),
        ms_to_timestamp(F.col("session_end_ms")).alias("session_end"),
        "events",
        "minutes",
    )


def session_length_histogram(spark: SparkSession, tables_dir: str, gap_minutes: float = g.SESSION_GAP_MIN) -> DataFrame:
    """Sessions by UTC day of their end and length in minutes: ``day, minutes, sessions``."""
    s = g.sessions(game_events(spark, tables_dir), gap_minutes)
    day = _utc_day(F.try_subtract("session_end_ms", F.lit(1)))
    return s.groupBy(day.alias("day"), "minutes").agg(F.count(F.lit(1)).alias("sessions")).where("day IS NOT NULL")


def mean_session_length_batch(
    spark: SparkSession,
    tables_dir: str,
    gap_minutes: float = g.SESSION_GAP_MIN,
    window_minutes: float = g.SESSION_WINDOW_MIN,
) -> DataFrame:
    """Mean session length per window of session end: ``window_start, mean_duration``."""
    s = g.sessions(game_events(spark, tables_dir), gap_minutes)
    return g.mean_session_length(s, window_minutes).select(
        format_ms(F.col("window_ms")).alias("window_start"), "mean_duration"
    )


def team_milestones_batch(
    spark: SparkSession, tables_dir: str, threshold: int = g.MILESTONE_THRESHOLD
) -> DataFrame:
    """Each time a team's running total (in event-time order, then path and
    line number) passes a new multiple of ``threshold``:
    ``team, total_score, crossed_at``."""
    crossings = g.threshold_crossings(game_events(spark, tables_dir), threshold, ("team",), ["ts_ms", "path", "line_no"])
    return crossings.select("team", "total_score", F.col("event_time").alias("crossed_at"))
