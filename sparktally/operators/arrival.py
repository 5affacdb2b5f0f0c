"""Game messages from a topic, in arrival order.

A message has ``msg_id``, ``published_at`` (arrival), ``payload`` (a raw
game line) and ``attributes`` (``timestamp_ms`` is the event time). The
topic may deliver a message more than once; copies share the ``msg_id``.

The *arrival watermark* of a message is the largest event time among the
accepted messages that arrived before it, in ``(published_at, msg_id)``
order. Live reports drop a message when that watermark has passed its
window's end plus the allowed lateness; computing the watermark exactly in
batch lets the same rules be replayed over the archived topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.functions.fields import strict_long
from sparktally.functions.timefmt import MINUTE_MS, ms_to_timestamp, window_start_ms
from sparktally.operators.game import with_event_fields
from sparktally.operators.scan import running_max_before

#: Attribute that carries a message's event time in epoch milliseconds.
TIMESTAMP_ATTRIBUTE = "timestamp_ms"
#: Default allowed lateness of the team leaderboard, in minutes.
ALLOWED_LATENESS_MIN = 120


def distinct_messages(messages: DataFrame) -> DataFrame:
    """The first delivery of every ``msg_id``; later ones are ignored."""
    return messages.groupBy("msg_id").agg(first_delivery(messages).alias("first")).select("first.*")


def first_delivery(messages: DataFrame) -> Column:
    """The row that reached the topic first, as a struct; of equal times, that with the least payload."""
    return F.min_by(F.struct(*messages.columns), F.struct("published_at", "payload"))


def redeliveries(messages: DataFrame) -> DataFrame:
    """Ids delivered more than once: ``msg_id, deliveries, first_published_at``."""
    return (
        messages.groupBy("msg_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("published_at").alias("first_published_at"))
        .where(F.col("deliveries") > 1)
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Parse payload and event-time attribute of each message.

    Adds ``user, team, score, ts_ms, event_time`` and ``reason`` (null when
    the message is accepted): the payload's parse error (``missing_field``,
    ``bad_score``, ``bad_time``) or ``bad_timestamp_attribute``.
    """
    parsed = with_event_fields(messages, "payload").drop("ts_ms")
    attr_ms = strict_long(F.col("attributes").getItem(TIMESTAMP_ATTRIBUTE))
    ts = ms_to_timestamp(attr_ms)
    return parsed.select(
        *[c for c in parsed.columns if c != "reject_reason"],
        attr_ms.alias("ts_ms"),
        ts.alias("event_time"),
        F.coalesce(
            F.col("reject_reason"),
            F.when(ts.isNull(), F.lit("bad_timestamp_attribute")),
        ).alias("reason"),
    )


def accepted_messages(messages: DataFrame) -> DataFrame:
    """Distinct, valid messages:
    ``msg_id, published_at, user, team, score, ts_ms, event_time``."""
    return (
        classify_messages(distinct_messages(messages))
        .where(F.col("reason").isNull())
        .select("msg_id", "published_at", "user", "team", "score", "ts_ms", "event_time")
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages that are not accepted, with the reason."""
    return (
        classify_messages(distinct_messages(messages))
        .where(F.col("reason").isNotNull())
        .select("msg_id", "published_at", "payload", "attributes", "reason")
    )


def with_arrival_watermark(accepted: DataFrame) -> DataFrame:
    """Add ``watermark_ms``: the largest ``ts_ms`` among accepted messages that
    arrived earlier (null for the first message)."""
    return running_max_before(accepted, ["published_at", "msg_id"], "ts_ms", "watermark_ms")


def with_window_end(df: DataFrame, minutes: float) -> DataFrame:
    size = int(minutes * MINUTE_MS)
    return df.withColumn("window_ms", window_start_ms(F.col("ts_ms"), size)).withColumn(
        "window_end_ms", F.col("window_ms") + size
    )


def behind(watermark: str, limit) -> F.Column:
    """True when the watermark is at or past ``limit`` (never for no watermark)."""
    return F.coalesce(F.col(watermark) >= limit, F.lit(False))


_FATES = ("bad_payload", "bad_time", "on_time", "late", "dropped")


def _hour() -> Column:
    return ms_to_timestamp(window_start_ms(F.unix_millis("published_at"), 60 * MINUTE_MS)).alias("hour")


def hourly_deliveries(messages: DataFrame) -> DataFrame:
    """Messages of each UTC hour, copies included: ``hour, received``."""
    return messages.groupBy(_hour()).agg(F.count(F.lit(1)).alias("received"))


def hourly_fates(accepted: DataFrame, rejected: DataFrame, window_minutes: float, lateness_minutes: float) -> DataFrame:
    """What became of the distinct messages of each UTC hour: ``hour`` and a count per fate.

    ``accepted`` has the arrival watermark, ``rejected`` the reason.
    """
    end = F.col("window_end_ms")
    fate = F.when(behind("watermark_ms", end + int(lateness_minutes * MINUTE_MS)), "dropped").when(behind("watermark_ms", end), "late").otherwise("on_time")
    bad = F.when(F.col("reason") == "bad_timestamp_attribute", "bad_time").otherwise("bad_payload")
    judged = rejected.select(_hour(), bad.alias("fate")).unionByName(with_window_end(accepted, window_minutes).select(_hour(), fate.alias("fate")))
    return judged.groupBy("hour").agg(*[F.count_if(F.col("fate") == f).alias(f) for f in _FATES])


def intake_counts(deliveries: DataFrame, fates: DataFrame) -> DataFrame:
    """Deliveries and fates of each hour in one row; deliveries without a fate of their own are redeliveries."""
    known = deliveries.join(fates, "hour", "left").na.fill(0)
    first = sum((F.col(f) for f in _FATES[1:]), F.col(_FATES[0]))
    return known.select("hour", "received", (F.col("received") - first).alias("redelivered"), *_FATES)
