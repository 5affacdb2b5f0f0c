"""Game-score analytics over parsed events.

Events are rows ``user, team, score, ts_ms`` (plus ``event_time``). Score
sums are 64-bit. Windows are epoch-aligned and half-open; window starts are
kept as epoch milliseconds (``window_ms``) until the final projection, where
:func:`sparktally.functions.timefmt.format_ms` renders them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.fields import field, split_keep_empty, strict_int, strict_long, trim_control
from sparktally.functions.timefmt import MINUTE_MS, format_ms, ms_to_timestamp, window_start_ms
from sparktally.operators.common import evaluate_once
from sparktally.operators.scan import running_sum

#: Default fixed window of the hourly reports, in minutes.
HOURLY_WINDOW_MIN = 60
#: A user is a spammer when their window total is above this multiple of the mean.
SPAM_WEIGHT = 2.5
#: Default inactivity gap that ends a session, in minutes.
SESSION_GAP_MIN = 5
#: Default window in which session lengths are averaged, in minutes.
SESSION_WINDOW_MIN = 30
#: Default score threshold of the milestone reports.
MILESTONE_THRESHOLD = 5000


# --------------------------------------------------------------------------
# Parsing
# --------------------------------------------------------------------------

def with_event_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``user, team, score, ts_ms`` and ``reject_reason`` parsed from a raw
    game line ``user,team,score,epoch_ms[,...]``.

    A line is valid when it has at least four comma-separated fields, the
    trimmed third is a signed 32-bit integer and the trimmed fourth a signed
    64-bit integer. ``reject_reason`` is null for valid lines, otherwise
    ``missing_field``, ``bad_score`` or ``bad_time`` (checked in field order).
    The line is split once; the fields are trimmed and converted once.
    """
    split = df.select("*", split_keep_empty(F.col(line_col)).alias("__parts"))
    trimmed = split.select(
        *df.columns,
        F.size("__parts").alias("__n"),
        trim_control(field(F.col("__parts"), 0)).alias("user"),
        trim_control(field(F.col("__parts"), 1)).alias("team"),
        trim_control(field(F.col("__parts"), 2)).alias("__score_text"),
        trim_control(field(F.col("__parts"), 3)).alias("__time_text"),
    )
    typed = trimmed.select(
        "*",
        strict_int(F.col("__score_text")).alias("score"),
        strict_long(F.col("__time_text")).alias("ts_ms"),
    )
    n = F.col("__n")
    reason = (
        F.when(n < 3, F.lit("missing_field"))
        .when(F.col("score").isNull(), F.lit("bad_score"))
        .when(n < 4, F.lit("missing_field"))
        .when(F.col("ts_ms").isNull(), F.lit("bad_time"))
    )
    return evaluate_once(typed.select(*df.columns, "user", "team", "score", "ts_ms", reason.alias("reject_reason")))


def parse_game_lines(lines: DataFrame) -> DataFrame:
    """Valid events of a line table ``path, line_no, line``.

    Returns ``path, line_no, user, team, score, ts_ms, event_time``; each copy
    of a repeated line is its own event.
    """
    return (
        with_event_fields(lines)
        .where(F.col("reject_reason").isNull())
        .select(
            "path", "line_no", "user", "team", "score", "ts_ms",
            ms_to_timestamp(F.col("ts_ms")).alias("event_time"),
        )
    )


def game_parse_rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, as ``path, line_no, line, reason``."""
    return (
        with_event_fields(lines)
        .where(F.col("reject_reason").isNotNull())
        .select("path", "line_no", "line", F.col("reject_reason").alias("reason"))
    )


# --------------------------------------------------------------------------
# Totals
# --------------------------------------------------------------------------

def sum_by_key(events: DataFrame, key: str, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """64-bit score sum per ``user`` or ``team`` (and per ``extra_keys``, such as a window)."""
    if key not in ("user", "team"):
        raise ValueError(f"scores are summed by user or team, not {key!r}")
    return events.groupBy(*extra_keys, key).agg(F.sum(F.col("score").cast("bigint")).alias("total_score"))


def filter_time_range(events: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    """Events with ``start < ts_ms < stop`` (both ends exclusive)."""
    return events.where((F.col("ts_ms") > F.lit(start_ms)) & (F.col("ts_ms") < F.lit(stop_ms)))


def with_window(events: DataFrame, minutes: float = HOURLY_WINDOW_MIN, out: str = "window_ms") -> DataFrame:
    """Add the start (epoch ms) of the fixed window holding each event."""
    return events.withColumn(out, window_start_ms(F.col("ts_ms"), int(minutes * MINUTE_MS)))


def windowed_sums(events: DataFrame, key: str, minutes: float = HOURLY_WINDOW_MIN) -> DataFrame:
    """Per key and fixed window: ``<key>, window_ms, total_score``."""
    return sum_by_key(with_window(events, minutes), key, ("window_ms",))


# --------------------------------------------------------------------------
# Spam detection
# --------------------------------------------------------------------------

def window_user_team_sums(events: DataFrame, minutes: float = HOURLY_WINDOW_MIN) -> DataFrame:
    """Pre-aggregate events to ``window_ms, user, team, total_score``.

    Spam detection and the filtered team totals both start from this much
    smaller table, so the raw events are shuffled once.
    """
    return (
        with_window(events, minutes)
        .groupBy("window_ms", "user", "team")
        .agg(F.sum(F.col("score").cast("bigint")).alias("total_score"))
    )


def spammy_users_from_sums(uts: DataFrame, weight: float = SPAM_WEIGHT) -> DataFrame:
    """Users whose window total is strictly above ``weight`` times the mean
    of all user totals in that window (spammers included in the mean).

    Takes :func:`window_user_team_sums`; returns
    ``window_ms, user, total_score, mean_total``.
    """
    users = uts.groupBy("window_ms", "user").agg(F.sum("total_score").alias("total_score"))
    # One row per window: small, so the join below becomes a broadcast when
    # AQE sees its real size.
    means = users.groupBy("window_ms").agg(F.avg("total_score").alias("mean_total"))
    return (
        users.join(means, "window_ms")
        .where(F.col("total_score") > F.col("mean_total") * F.lit(weight))
        .select("window_ms", "user", "total_score", "mean_total")
    )


def team_sums_without_spam(uts: DataFrame, spammers: DataFrame) -> DataFrame:
    """Team totals per window after removing each window's spammers."""
    return (
        uts.join(spammers.select("window_ms", "user"), ["window_ms", "user"], "left_anti")
        .groupBy("window_ms", "team")
        .agg(F.sum("total_score").alias("total_score"))
    )


# --------------------------------------------------------------------------
# Sessions
# --------------------------------------------------------------------------

def sessions(
    events: DataFrame,
    gap_minutes: float = SESSION_GAP_MIN,
    key: str = "user",
    chunk_minutes: float = 60,
) -> DataFrame:
    """Split each key's events (``ts_ms``) into sessions.

    A new session starts when an event comes at least one gap after the
    previous event of the key (events exactly one gap apart are separate
    sessions). A session spans ``[first, last + gap)``; ``minutes`` is its
    length in whole minutes, rounded down, so a single event gives the gap.

    Returns ``<key>, session_start_ms, session_last_ms, session_end_ms,
    events, minutes``.
    """
    spans = events.select(
        F.col(key), F.col("ts_ms").alias("first_ms"), F.col("ts_ms").alias("last_ms"), F.lit(1).cast("bigint").alias("n")
    )
    return merge_sessions(spans, gap_minutes, key, chunk_minutes)


def merge_sessions(
    spans: DataFrame,
    gap_minutes: float = SESSION_GAP_MIN,
    key: str = "user",
    chunk_minutes: float = 60,
) -> DataFrame:
    """Merge activity spans ``<key>, first_ms, last_ms, n`` into sessions.

    A span is a single event (``first = last``, ``n = 1``) or a session found
    earlier. In ``first_ms`` order, a span starts a new session when it begins
    at least one gap after the latest ``last_ms`` seen before it; otherwise
    it joins the current session. Merging summaries this way gives the same
    sessions as merging all their events, so a stream can carry open
    sessions as single rows.

    Each key's timeline is cut into chunks of ``chunk_minutes`` that are split
    into sessions on their own, so a very active key is spread over many
    tasks. What is left of a key then, a few sessions per chunk whatever its
    number of events, is merged in a second step.
    """
    gap = int(gap_minutes * MINUTE_MS)
    chunk = int(chunk_minutes * MINUTE_MS)
    # One row per key and time: without ties, the order within a window is fixed.
    at_once = (
        spans.select(key, "first_ms", "last_ms", "n", F.floor(F.col("first_ms") / chunk).alias("__chunk"))
        .groupBy(key, "__chunk", "first_ms").agg(F.max("last_ms").alias("last_ms"), F.sum("n").alias("n"))
    )
    in_chunks = _join_spans(at_once, [key, "__chunk"], gap)
    merged = _join_spans(in_chunks, [key], gap)
    end = F.try_add("last_ms", F.lit(gap))
    return merged.select(
        key,
        F.col("first_ms").alias("session_start_ms"),
        F.col("last_ms").alias("session_last_ms"),
        end.alias("session_end_ms"),
        F.col("n").alias("events"),
        F.floor(F.try_subtract(end, F.col("first_ms")) / MINUTE_MS).try_cast("int").alias("minutes"),
    )


def _join_spans(spans: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Spans ``first_ms, last_ms, n`` of each ``keys`` that lie less than ``gap`` apart, as one span each."""
    ordered = Window.partitionBy(*keys).orderBy("first_ms")
    before = F.max("last_ms").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    # A distance beyond 64 bits is null and certainly a gap.
    apart = F.coalesce(F.try_subtract("first_ms", before) >= gap, F.lit(True))
    starts = spans.withColumn("__start", F.when(apart, F.col("first_ms")))
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    return (
        starts.withColumn("__start", F.max("__start").over(upto))
        .groupBy(*keys, "__start").agg(F.max("last_ms").alias("last_ms"), F.sum("n").alias("n"))
        .withColumnRenamed("__start", "first_ms")
    )


def session_window_ms(session_end_ms, window_minutes: float = SESSION_WINDOW_MIN):
    """Start of the fixed window holding ``session_end - 1 ms``."""
    return window_start_ms(F.try_subtract(session_end_ms, F.lit(1)), int(window_minutes * MINUTE_MS))


def mean_session_length(sess: DataFrame, window_minutes: float = SESSION_WINDOW_MIN) -> DataFrame:
    """Mean session ``minutes`` per fixed window holding ``session_end - 1 ms``.

    A session ending exactly on a window boundary belongs to the earlier
    window. Returns ``window_ms, mean_duration``.
    """
    return (
        sess.withColumn("window_ms", session_window_ms(F.col("session_end_ms"), window_minutes))
        .groupBy("window_ms")
        .agg(F.avg("minutes").alias("mean_duration"))
    )


# --------------------------------------------------------------------------
# Milestones
# --------------------------------------------------------------------------

def threshold_crossings(
    events: DataFrame,
    threshold: int,
    keys: tuple[str, ...],
    order: list[Column | str],
    value: str = "score",
) -> DataFrame:
    """Rows after which the running total of ``value`` per ``keys`` (in
    ``order``) passes a new multiple of ``threshold``.

    With truncating division, a row is kept when
    ``(total - value) div t < total div t``; passing several multiples at
    once gives one row. Adds ``total_score`` (the running total).
    """
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    run = running_sum(events.withColumn("__v", F.col(value).cast("bigint")), keys, order, "__v", "total_score")
    # Spark's div truncates toward zero, as the milestone rule requires.
    t = int(threshold)
    return run.where(F.expr(f"(total_score - __v) div {t} < total_score div {t}")).drop("__v")
