"""Game reports over the archived topic (``game_messages``).

These recompute, over the whole archive, what the live jobs in
:mod:`sparktally.streaming.game` emit: accepted messages, dropping rules
driven by the arrival watermark, and the final totals. They serve as the
correction and audit runs for the live tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.timefmt import MINUTE_MS, format_ms, ms_to_timestamp, processing_time
from sparktally.operators import arrival as A
from sparktally.operators import game as g
from sparktally.sources.tables import read_table

GAME_MESSAGES = "game_messages"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, GAME_MESSAGES)


def accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.accepted_messages(_messages(spark, tables_dir))


def ingest_game_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages as typed events:
    ``msg_id, published_at, user, team, score, event_time``."""
    return accepted(spark, tables_dir).select("msg_id", "published_at", "user", "team", "score", "event_time")


def message_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once."""
    return A.redeliveries(_messages(spark, tables_dir))


def message_intake_counts(
    spark: SparkSession, tables_dir: str, window_minutes: float = g.HOURLY_WINDOW_MIN, lateness_minutes: float = A.ALLOWED_LATENESS_MIN
) -> DataFrame:
    """What arrived in each UTC hour and what became of it: ``hour, received,
    redelivered, bad_payload, bad_time, on_time, late, dropped``.

    Only first deliveries are judged, by the rules of the team leaderboard.
    """
    messages = _messages(spark, tables_dir)
    watermarked = A.with_arrival_watermark(A.accepted_messages(messages))
    return A.intake_counts(A.hourly_deliveries(messages), A.hourly_fates(watermarked, A.rejected_messages(messages), window_minutes, lateness_minutes))


def hourly_team_scores_from_messages(
    spark: SparkSession, tables_dir: str, window_minutes: float = g.HOURLY_WINDOW_MIN
) -> DataFrame:
    """Team totals per window over every accepted message, however late:
    ``team, total_score, window_start``."""
    return g.windowed_sums(accepted(spark, tables_dir), "team", window_minutes).select(
        "team", "total_score", format_ms(F.col("window_ms")).alias("window_start")
    )


def _watermarked(spark, tables_dir, window_minutes):
    return A.with_window_end(A.with_arrival_watermark(accepted(spark, tables_dir)), window_minutes)


def late_dropped_events(
    spark: SparkSession,
    tables_dir: str,
    window_minutes: float = g.HOURLY_WINDOW_MIN,
    lateness_minutes: float = A.ALLOWED_LATENESS_MIN,
) -> DataFrame:
    """Messages the team leaderboard drops (watermark at or past window end
    plus lateness): ``msg_id, team, score, event_time, watermark``."""
    lateness = int(lateness_minutes * MINUTE_MS)
    w = _watermarked(spark, tables_dir, window_minutes)
    return w.where(A.behind("watermark_ms", F.col("window_end_ms") + lateness)).select(
        "msg_id", "team", "score", "event_time", ms_to_timestamp(F.col("watermark_ms")).alias("watermark")
    )


def leaderboard_teams(
    spark: SparkSession,
    tables_dir: str,
    window_minutes: float = g.HOURLY_WINDOW_MIN,
    lateness_minutes: float = A.ALLOWED_LATENESS_MIN,
    clock=None,
) -> DataFrame:
    """Final team leaderboard: per team and window the total of kept
    messages, ``LATE`` if a kept message arrived after the watermark passed
    the window end, else ``ON_TIME``:
    ``team, total_score, window_start, processing_time, timing``."""
    lateness = int(lateness_minutes * MINUTE_MS)
    w = _watermarked(spark, tables_dir, window_minutes)
    kept = w.where(~A.behind("watermark_ms", F.col("window_end_ms") + lateness))
    return (
        kept.groupBy("team", "window_ms")
        .agg(
            F.sum(F.col("score").cast("bigint")).alias("total_score"),
            F.max(A.behind("watermark_ms", F.col("window_end_ms"))).alias("__late"),
        )
        .select(
            "team",
            "total_score",
            format_ms(F.col("window_ms")).alias("window_start"),
            processing_time(clock).alias("processing_time"),
            F.when(F.col("__late"), F.lit("LATE")).otherwise(F.lit("ON_TIME")).alias("timing"),
        )
    )


def leaderboard(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Team part of the whole leaderboard job (see :func:`leaderboard_teams`)."""
    return leaderboard_teams(spark, tables_dir, **params)


def leaderboard_users(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    """All-time total per user over every accepted message:
    ``user, total_score, processing_time``."""
    return g.sum_by_key(accepted(spark, tables_dir), "user").select(
        "user", "total_score", processing_time(clock).alias("processing_time")
    )


def team_milestones(
    spark: SparkSession, tables_dir: str, threshold: int = g.MILESTONE_THRESHOLD, clock=None
) -> DataFrame:
    """Each time a team's running total, in arrival order, passes a new
    multiple of ``threshold``: ``team, total_score, processing_time``."""
    crossings = g.threshold_crossings(accepted(spark, tables_dir), threshold, ("team",), ["published_at", "msg_id"])
    return crossings.select("team", "total_score", processing_time(clock).alias("processing_time"))


def team_milestones_per_window(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = g.MILESTONE_THRESHOLD,
    window_minutes: float = g.HOURLY_WINDOW_MIN,
    clock=None,
) -> DataFrame:
    """Threshold crossings of running team totals that restart in every
    window; messages arriving after the watermark passed their window's end
    are dropped: ``team, window_start, total_score, processing_time``."""
    w = _watermarked(spark, tables_dir, window_minutes)
    kept = w.where(~A.behind("watermark_ms", F.col("window_end_ms")))
    crossings = g.threshold_crossings(kept, threshold, ("team", "window_ms"), ["published_at", "msg_id"])
    return crossings.select(
        "team", format_ms(F.col("window_ms")).alias("window_start"), "total_score",
        processing_time(clock).alias("processing_time"),
    )


def team_scores_without_spam(
    spark: SparkSession,
    tables_dir: str,
    window_minutes: float = g.HOURLY_WINDOW_MIN,
    weight: float = g.SPAM_WEIGHT,
    clock=None,
) -> DataFrame:
    """Team totals per window without spammers, over the messages kept with
    no lateness: ``team, total_score, window_start, processing_time``."""
    w = _watermarked(spark, tables_dir, window_minutes)
    kept = w.where(~A.behind("watermark_ms", F.col("window_end_ms")))
    uts = g.window_user_team_sums(kept, window_minutes)
    spammers = g.spammy_users_from_sums(uts, weight)
    return g.team_sums_without_spam(uts, spammers).select(
        "team", "total_score", format_ms(F.col("window_ms")).alias("window_start"),
        processing_time(clock).alias("processing_time"),
    )


def game_stats(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Team part of the whole game statistics job (see :func:`team_scores_without_spam`)."""
    return team_scores_without_spam(spark, tables_dir, **params)


def mean_session_length(
    spark: SparkSession,
    tables_dir: str,
    gap_minutes: float = g.SESSION_GAP_MIN,
    window_minutes: float = g.SESSION_WINDOW_MIN,
) -> DataFrame:
    """Mean session length per 30-minute window of session end, over the
    messages kept when the watermark had not passed event time plus gap:
    ``window_start, mean_duration``."""
    gap = int(gap_minutes * MINUTE_MS)
    w = A.with_arrival_watermark(accepted(spark, tables_dir))
    kept = w.where(~A.behind("watermark_ms", F.col("ts_ms") + gap))
    s = g.sessions(kept, gap_minutes)
    return g.mean_session_length(s, window_minutes).select(
        format_ms(F.col("window_ms")).alias("window_start"), "mean_duration"
    )
