"""Live game reports from a topic.

:func:`game_message_stream` reads the topic once and drops redeliveries;
:class:`GameJob` runs any set of the report processors below over it in
one ``foreachBatch``, so one read of the topic feeds several outputs:

* :class:`IngestEvents` - typed events and quarantined messages;
* :class:`TeamLeaderboard` - hourly team totals with early, on-time and late
  emissions, accepting data up to the allowed lateness;
* :class:`TimedTeamUpdates` - the same totals, emitted at exact delays of the
  topic's own clock;
* :class:`IntakeCounts` - how many messages of each hour were accepted, late,
  dropped or invalid;
* :class:`UserLeaderboard` - all-time user totals, never dropping data;
* :class:`TeamMilestones` - running team totals passing a threshold,
  optionally restarting in every window;
* :class:`SpamFreeTeamScores` - hourly team totals without spammers, emitted
  when a window closes;
* :class:`SessionMeans` - mean session length per 30-minute window, emitted
  when no later message can change it.

Every processor applies the arrival watermark of each message exactly (see
:mod:`sparktally.operators.arrival`), so the union of its emissions ends in
the same totals as the batch replay in :mod:`sparktally.plans.messages`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.functions.timefmt import MINUTE_MS, format_ms, processing_time, window_start_ms
from sparktally.operators import arrival as A
from sparktally.operators import game as g
from sparktally.operators.scan import running_sum
from sparktally.sinks.tables import read_target, write_table_batch
from sparktally.sources.files import ANY_AGE
from sparktally.streaming.batches import StatefulBatches, latest_per_key, run_batches

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
])


def topic_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Every delivery of the topic, as message files arriving in ``folder``."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def game_message_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The topic of :func:`topic_stream` without redeliveries.

    Copies of a message share its ``msg_id``. The first delivery counts: the
    copy that a batch brings first and, within a batch, the one published
    first. Spark's state store remembers every message, however old, so that
    neither a late first delivery is lost nor a late copy counted; keep it in
    RocksDB.
    """
    messages = topic_stream(spark, folder, files_per_trigger)
    # Within a batch the clock stands still, so an id seen at one time only is new.
    seen = messages.withColumn("seen", F.current_timestamp()).groupBy("msg_id").agg(
        A.first_delivery(messages).alias("first"), F.min("seen").alias("since"), F.max("seen").alias("until"))
    return seen.where("since = until").select("first.*")


class BatchContext:
    """What a processor gets for one micro-batch."""

    def __init__(self, spark, store, batch_id, prev_batch, prev_clock, new_clock, now_ms, accepted, rejected):
        self.spark = spark
        self.store: StatefulBatches = store
        self.batch_id = batch_id
        self.prev_batch = prev_batch
        self.prev_clock = prev_clock
        self.new_clock = new_clock
        self.now_ms = now_ms  # when the batch's last message was published
        self.accepted = accepted  # with watermark_ms
        self.rejected = rejected
        self.kept: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` cached until the batch ends, for rows that are written more than once."""
        self.kept.append(df.persist())
        return df

    def clock_lit(self, which: str):
        v = self.prev_clock if which == "prev" else self.new_clock
        return F.lit(v).cast("bigint")

    def crossed(self, limit):
        """True when the clock passed ``limit`` during this batch."""
        before = F.coalesce(self.clock_lit("prev") < limit, F.lit(True))
        return before & F.coalesce(self.clock_lit("new") >= limit, F.lit(False))

    def passed(self, limit):
        """True when the clock after this batch is at or past ``limit``."""
        return F.coalesce(self.clock_lit("new") >= limit, F.lit(False))


class Processor:
    name = "processor"
    state_schema: T.StructType = T.StructType([])

    def process(self, ctx: BatchContext) -> None:  # pragma: no cover - interface
        raise NotImplementedError

    def drain(self, spark: SparkSession, store: StatefulBatches, batch_id: int, last_batch, clock) -> None:
        """Emit what is still open when the input ends (default: nothing)."""

    def state(self, ctx: BatchContext) -> DataFrame:
        return ctx.store.read_state(ctx.spark, self.name, ctx.prev_batch, self.state_schema)


class IngestEvents(Processor):
    """Append accepted messages to ``events`` and the others to ``rejected``."""

    name = "ingest"

    def process(self, ctx):
        ctx.store.write_output(
            ctx.accepted.select("msg_id", "published_at", "user", "team", "score", "event_time"), "events", ctx.batch_id
        )
        ctx.store.write_output(ctx.rejected, "rejected", ctx.batch_id)


class TeamLeaderboard(Processor):
    """Team totals per window; a message is kept while the watermark is
    before its window end plus ``lateness``.

    Each batch emits the total of every touched window (``EARLY`` while the
    watermark is before the window end, ``LATE`` if late rows came in),
    ``ON_TIME`` for windows whose end the watermark passed, and forgets
    windows past their lateness. Where a window ends and receives late rows in
    the same batch, its ``ON_TIME`` total without them comes before the ``LATE``
    one. ``window_ms`` names the window where two share a local time.

    ``early_minutes`` and ``late_minutes`` hold back early and late totals: they
    come with the first batch that arrives so long after the first message not
    yet reported (by ``published_at``). On-time totals never wait, nor do those
    of windows that are closed for good.
    """

    name = "teams"
    state_schema = T.StructType([
        T.StructField("team", T.StringType()), T.StructField("window_ms", T.LongType()),
        T.StructField("total_score", T.LongType()), T.StructField("late", T.BooleanType()),
        # The first message not yet reported, and whether any such message was late.
        T.StructField("waiting_ms", T.LongType()), T.StructField("waiting_late", T.BooleanType()),
    ])

    def __init__(self, window_minutes=g.HOURLY_WINDOW_MIN, lateness_minutes=A.ALLOWED_LATENESS_MIN, early_minutes=0, late_minutes=0):
        self.early_ms, self.late_ms = int(early_minutes * MINUTE_MS), int(late_minutes * MINUTE_MS)
        self.window_ms = int(window_minutes * MINUTE_MS)
        self.lateness_ms = int(lateness_minutes * MINUTE_MS)

    def process(self, ctx):
        acc = A.with_window_end(ctx.accepted, self.window_ms / MINUTE_MS)
        kept = acc.where(~A.behind("watermark_ms", F.col("window_end_ms") + self.lateness_ms))
        delta = kept.groupBy("team", "window_ms").agg(
            F.sum(F.col("score").cast("bigint")).alias("d_total"),
            F.sum(F.when(~A.behind("watermark_ms", F.col("window_end_ms")), F.col("score").cast("bigint"))).alias("d_on_time"),
            F.max(A.behind("watermark_ms", F.col("window_end_ms"))).alias("d_late"),
            F.min(F.unix_millis("published_at")).alias("d_waiting_ms"),
        )
        merged = (
            self.state(ctx).join(delta, ["team", "window_ms"], "full_outer")
            .select(
                "team", "window_ms",
                (F.coalesce("total_score", F.lit(0)) + F.coalesce("d_total", F.lit(0))).alias("total_score"),
                (F.coalesce("late", F.lit(False)) | F.coalesce("d_late", F.lit(False))).alias("late"),
                F.coalesce("d_late", F.lit(False)).alias("late_now"),
                F.coalesce("waiting_ms", "d_waiting_ms").alias("waiting_ms"),
                (F.coalesce("waiting_late", F.lit(False)) | F.coalesce("d_late", F.lit(False))).alias("waiting_late"),
                F.when(
                    F.col("total_score").isNotNull() | F.col("d_on_time").isNotNull(),
                    F.coalesce("total_score", F.lit(0)) + F.coalesce("d_on_time", F.lit(0)),
                ).alias("on_time_total"),
            )
        )
        end = F.col("window_ms") + self.window_ms
        timing = (
            F.when(F.col("waiting_late"), F.lit("LATE"))
            .when(ctx.passed(end), F.lit("ON_TIME"))
            .otherwise(F.lit("EARLY"))
        )
        delay = F.when(F.col("waiting_late"), self.late_ms).otherwise(self.early_ms)
        due = F.coalesce(F.col("waiting_ms") + delay <= F.lit(ctx.now_ms).cast("bigint"), F.lit(False))
        closed = ctx.passed(end + self.lateness_ms)
        merged = ctx.keep(merged.withColumn("reported", due | ctx.crossed(end) | (closed & F.col("waiting_ms").isNotNull())))
        row = lambda total, when: F.struct(F.col(total).alias("total_score"), when.alias("timing"))
        on_time_first = ctx.crossed(end) & F.col("late_now") & F.col("on_time_total").isNotNull()
        rows = F.array_compact(F.array(
            F.when(on_time_first, row("on_time_total", F.lit("ON_TIME"))), row("total_score", timing),
        ))
        emitted = merged.where("reported").select("team", "window_ms", F.inline(rows))
        ctx.store.write_output(self._report(emitted, F.col("timing")), "teams", ctx.batch_id)
        ctx.store.write_state(
            merged.where(~closed).select(
                "team", "window_ms", "total_score", "late", F.when(~F.col("reported"), F.col("waiting_ms")).alias("waiting_ms"),
                (~F.col("reported") & F.col("waiting_late")).alias("waiting_late")),
            self.name, ctx.batch_id,
        )

    def drain(self, spark, store, batch_id, last_batch, clock):
        state = store.read_state(spark, self.name, last_batch, self.state_schema)
        end = F.col("window_ms") + self.window_ms
        open_windows = state.where(F.col("waiting_ms").isNotNull() | F.coalesce(F.lit(clock).cast("bigint") < end, F.lit(True)))
        timing = F.when(F.col("late"), F.lit("LATE")).otherwise(F.lit("ON_TIME"))
        store.write_output(self._report(open_windows, timing), "teams", batch_id)

    @staticmethod
    def _report(totals: DataFrame, timing: Column) -> DataFrame:
        return totals.select(
            "team", "total_score", format_ms(F.col("window_ms")).alias("window_start"),
            processing_time().alias("processing_time"), timing.alias("timing"), "window_ms",
        )


class TimedTeamUpdates(Processor):
    """Team totals per window as :class:`TeamLeaderboard` keeps them, emitted at
    exact times of the topic's clock (``published_at``), however it is cut into batches.

    ``EARLY`` comes ``early_minutes`` after the first message not yet reported,
    while the watermark is before the window's end. ``ON_TIME`` comes once,
    when the watermark reaches that end. ``LATE`` comes ``late_minutes`` after
    the first unreported message behind it, or at once when the window closes
    for good. An update due at some time comes before the messages of that time.

    Scores are summed up per millisecond first, so what one team and window
    bring to a task grows with the time they span, not with their messages.
    """

    name = "team_updates"
    state_schema = T.StructType([
        T.StructField("team", T.StringType()), T.StructField("window_ms", T.LongType()), T.StructField("total_score", T.LongType()),
        # The first message not yet reported, and the clock after the batch.
        T.StructField("waiting_ms", T.LongType()), T.StructField("now_ms", T.LongType()),
    ])
    # What happens to a window, in its order within one millisecond.
    _ON_TIME_SCORE, _END, _LATE_SCORE, _CLOSE, _NOW = range(5)

    def __init__(self, window_minutes=g.HOURLY_WINDOW_MIN, lateness_minutes=A.ALLOWED_LATENESS_MIN, early_minutes=5, late_minutes=10):
        self.window_ms, self.lateness_ms = int(window_minutes * MINUTE_MS), int(lateness_minutes * MINUTE_MS)
        self.early_ms, self.late_ms = int(early_minutes * MINUTE_MS), int(late_minutes * MINUTE_MS)

    def process(self, ctx):
        acc = A.with_window_end(ctx.accepted, self.window_ms / MINUTE_MS)
        kept = acc.where(~A.behind("watermark_ms", F.col("window_end_ms") + self.lateness_ms))
        kind = F.when(A.behind("watermark_ms", F.col("window_end_ms")), self._LATE_SCORE).otherwise(self._ON_TIME_SCORE)
        scores = (
            kept.groupBy("team", "window_ms", F.unix_millis("published_at").alias("at"), kind.alias("kind")).agg(F.sum(F.col("score").cast("bigint")).alias("score"))
            .groupBy("team", "window_ms").agg(F.collect_list(F.struct("at", "kind", "score")).alias("scores"))
        )
        state = self.state(ctx).drop("now_ms")
        windows = kept.select("window_ms").union(state.select("window_ms")).distinct()
        end = F.col("window_ms") + self.window_ms
        event = lambda at, kind: F.struct(at.alias("at"), F.lit(kind).alias("kind"), F.lit(0).cast("bigint").alias("score"))
        timeline = F.array_sort(F.filter(F.concat(
            F.coalesce("scores", F.array()),
            F.array(event(F.col("ended_at"), self._END), event(F.col("closed_at"), self._CLOSE), event(F.lit(ctx.now_ms).cast("bigint"), self._NOW)),
        ), lambda e: e["at"].isNotNull()))
        told = (
            state.join(scores, ["team", "window_ms"], "full_outer").join(self._passed_at(ctx, windows), "window_ms")
            .select("team", "window_ms", F.aggregate(timeline, self._start(ctx.clock_lit("prev") >= end), self._step).alias("after"))
        )
        told = ctx.keep(told)
        ctx.store.write_output(self._report(told.select("team", "window_ms", F.inline("after.updates"))), self.name, ctx.batch_id)
        ctx.store.write_state(
            told.where(~ctx.passed(end + self.lateness_ms)).select(
                "team", "window_ms", "after.total_score", "after.waiting_ms", F.lit(ctx.now_ms).cast("bigint").alias("now_ms")),
            self.name, ctx.batch_id,
        )

    def _passed_at(self, ctx, windows: DataFrame) -> DataFrame:
        """``windows`` with the times at which the watermark reached their end and closed them, if in this batch."""
        def reaches_next(shift):
            start = lambda c: window_start_ms(F.col(c) - shift, self.window_ms)
            return F.coalesce(start("ts_ms") > start("watermark_ms"), F.lit(True))

        # A row for each message that takes the watermark past such a time: as few as windows.
        steps = ctx.accepted.where(reaches_next(0) | reaches_next(self.lateness_ms)).agg(
            F.collect_list(F.struct(F.unix_millis("published_at").alias("at"), F.col("ts_ms").alias("reached"))).alias("steps"))
        end = F.col("window_ms") + self.window_ms
        first = lambda limit: F.when(ctx.crossed(limit), F.array_min(F.filter("steps", lambda s: s["reached"] >= limit)["at"]))
        return windows.join(F.broadcast(steps)).select("window_ms", first(end).alias("ended_at"), first(end + self.lateness_ms).alias("closed_at"))

    @staticmethod
    def _start(late: Column) -> Column:
        return F.struct(
            F.col("total_score"), F.col("waiting_ms"), F.coalesce(late, F.lit(False)).alias("late"),
            F.array().cast("array<struct<total_score:bigint,at:bigint,timing:string>>").alias("updates"))

    def _step(self, so_far: Column, event: Column) -> Column:
        """What is known of a window after one more event of its timeline."""
        total, waiting, late = so_far["total_score"], so_far["waiting_ms"], so_far["late"]
        is_end, is_close = event["kind"] == self._END, event["kind"] == self._CLOSE
        is_score = event["kind"].isin(self._ON_TIME_SCORE, self._LATE_SCORE)
        due = waiting + F.when(late, self.late_ms).otherwise(self.early_ms)
        fires = F.coalesce(due <= event["at"], F.lit(False))
        waiting = F.when(~fires, waiting)
        update = lambda at, timing: F.struct(total.alias("total_score"), at.alias("at"), timing.alias("timing"))
        updates = F.array_compact(F.array(
            F.when(fires, update(due, F.when(late, F.lit("LATE")).otherwise(F.lit("EARLY")))),
            F.when(is_end & total.isNotNull(), update(event["at"], F.lit("ON_TIME")))
            .when(is_close & waiting.isNotNull(), update(event["at"], F.lit("LATE"))),
        ))
        return F.struct(
            F.when(is_score, F.coalesce(total, F.lit(0)) + event["score"]).otherwise(total).alias("total_score"),
            F.when(is_score, F.coalesce(waiting, event["at"])).when(~is_end & ~is_close, waiting).alias("waiting_ms"),
            (late | is_end).alias("late"),
            F.concat(so_far["updates"], updates).alias("updates"))

    def drain(self, spark, store, batch_id, last_batch, clock):
        state = store.read_state(spark, self.name, last_batch, self.state_schema)
        ended = F.coalesce(F.lit(clock).cast("bigint") >= F.col("window_ms") + self.window_ms, F.lit(False))
        rest = state.where(~ended | F.col("waiting_ms").isNotNull())
        timing = F.when(ended, F.lit("LATE")).otherwise(F.lit("ON_TIME"))
        store.write_output(self._report(rest.select("team", "window_ms", "total_score", F.col("now_ms").alias("at"), timing.alias("timing"))), self.name, batch_id)

    @staticmethod
    def _report(updates: DataFrame) -> DataFrame:
        return updates.select(
            "team", "total_score", format_ms(F.col("window_ms")).alias("window_start"), format_ms(F.col("at")).alias("processing_time"), "timing", "window_ms")


class IntakeCounts(Processor):
    """What became of the first deliveries of each hour, by the rules of
    :class:`TeamLeaderboard`. A batch appends the counts of its own messages;
    :func:`current_intake` adds them up beside :func:`count_deliveries`."""

    name = "intake"

    def __init__(self, window_minutes=g.HOURLY_WINDOW_MIN, lateness_minutes=A.ALLOWED_LATENESS_MIN):
        self.window_minutes, self.lateness_minutes = window_minutes, lateness_minutes

    def process(self, ctx):
        ctx.store.write_output(A.hourly_fates(ctx.accepted, ctx.rejected, self.window_minutes, self.lateness_minutes), self.name, ctx.batch_id)


def count_deliveries(deliveries: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Append how many messages of each hour a micro-batch of the topic brought, copies included, to ``target``."""
    each = lambda batch, batch_id: write_table_batch(A.hourly_deliveries(batch), target, batch_id)
    return run_batches(deliveries, each, checkpoint, trigger)


def current_intake(deliveries: DataFrame, fates: DataFrame) -> DataFrame:
    """The counts so far of :func:`count_deliveries` and :class:`IntakeCounts`, a row per hour."""
    total = lambda rows: rows.groupBy("hour").agg(*[F.sum(c).alias(c) for c in rows.columns if c not in ("hour", "batch_id")])
    return A.intake_counts(total(deliveries), total(fates))


class UserLeaderboard(Processor):
    """All-time user totals beside other reports of the same read of the topic;
    every batch emits the new total of each user it touched. Nothing is dropped
    and the state never expires. On its own, :func:`running_user_totals` does
    the same without writing the totals of all users again."""

    name = "users"
    state_schema = T.StructType([T.StructField("user", T.StringType()), T.StructField("total_score", T.LongType())])

    def process(self, ctx):
        delta = ctx.accepted.groupBy("user").agg(F.sum(F.col("score").cast("bigint")).alias("d_total"))
        merged = self.state(ctx).join(delta, "user", "full_outer").select(
            "user",
            (F.coalesce("total_score", F.lit(0)) + F.coalesce("d_total", F.lit(0))).alias("total_score"),
            F.col("d_total").isNotNull().alias("touched"),
        )
        merged = ctx.keep(merged)
        ctx.store.write_output(
            merged.where("touched").select("user", "total_score", processing_time().alias("processing_time")),
            "users", ctx.batch_id,
        )
        ctx.store.write_state(merged.select("user", "total_score"), self.name, ctx.batch_id)


def running_user_totals(deliveries: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Keep every user's all-time total in Spark's state store and append the
    totals that a micro-batch changes to ``target``, a folder or catalog table.

    ``deliveries`` is the whole topic (:func:`topic_stream`). A redelivery is
    ignored; a total does not depend on which copy of a message counts.
    """
    events = A.classify_messages(deliveries.dropDuplicates(["msg_id"])).where("reason IS NULL")
    each = lambda batch, batch_id: write_table_batch(batch.withColumn("processing_time", processing_time()), target, batch_id)
    return run_batches(g.sum_by_key(events, "user"), each, checkpoint, trigger)


def current_user_totals(spark: SparkSession, target: str) -> DataFrame:
    """The newest total of every user from what :func:`running_user_totals` appended."""
    return latest_per_key(read_target(spark, target), ["user"], F.col("batch_id")).drop("batch_id")


class TeamMilestones(Processor):
    """Running team totals in arrival order, emitted when they pass a new
    multiple of ``threshold``. With ``window_minutes`` the totals restart in
    every window and a message is dropped once the watermark passed its
    window end; a window's state is discarded then."""

    state_schema = T.StructType([
        T.StructField("team", T.StringType()), T.StructField("window_ms", T.LongType()),
        T.StructField("total_score", T.LongType()),
    ])

    def __init__(self, threshold=g.MILESTONE_THRESHOLD, window_minutes=None):
        if threshold <= 0:
            raise ValueError("threshold must be positive")
        self.threshold = int(threshold)
        self.window_ms = int(window_minutes * MINUTE_MS) if window_minutes else None
        self.name = "milestones_window" if window_minutes else "milestones"

    def process(self, ctx):
        acc = ctx.accepted
        if self.window_ms:
            acc = A.with_window_end(acc, self.window_ms / MINUTE_MS)
            acc = acc.where(~A.behind("watermark_ms", F.col("window_end_ms")))
        else:
            acc = acc.withColumn("window_ms", F.lit(0).cast("bigint"))
        state = self.state(ctx)
        keys = ["team", "window_ms"]
        run = running_sum(acc.withColumn("__v", F.col("score").cast("bigint")), keys, ["published_at", "msg_id"], "__v", "__run")
        run = run.join(state.withColumnRenamed("total_score", "__old"), keys, "left").withColumn(
            "total_score", F.coalesce("__old", F.lit(0)) + F.col("__run")
        )
        t = self.threshold
        crossings = run.where(F.expr(f"(total_score - __v) div {t} < total_score div {t}"))
        cols = ["team"]
        if self.window_ms:
            cols.append(format_ms(F.col("window_ms")).alias("window_start"))
        ctx.store.write_output(
            crossings.select(*cols, "total_score", processing_time().alias("processing_time")),
            self.name, ctx.batch_id,
        )
        delta = acc.groupBy(*keys).agg(F.sum(F.col("score").cast("bigint")).alias("d_total"))
        merged = state.join(delta, keys, "full_outer").select(
            *keys, (F.coalesce("total_score", F.lit(0)) + F.coalesce("d_total", F.lit(0))).alias("total_score")
        )
        if self.window_ms:
            merged = merged.where(~ctx.passed(F.col("window_ms") + self.window_ms))
        ctx.store.write_state(merged, self.name, ctx.batch_id)


class SpamFreeTeamScores(Processor):
    """Hourly team totals without each window's spammers, over messages kept
    while the watermark is before their window end. A window is emitted
    once, when the watermark passes its end; its spammer count goes to the
    ``spammers`` output."""

    name = "spamfree"
    state_schema = T.StructType([
        T.StructField("window_ms", T.LongType()), T.StructField("user", T.StringType()),
        T.StructField("team", T.StringType()), T.StructField("total_score", T.LongType()),
    ])

    def __init__(self, window_minutes=g.HOURLY_WINDOW_MIN, weight=g.SPAM_WEIGHT):
        self.window_minutes = window_minutes
        self.window_ms = int(window_minutes * MINUTE_MS)
        self.weight = weight

    def _emit(self, store, closing, batch_id):
        closing = closing.persist()
        spammers = g.spammy_users_from_sums(closing, self.weight)
        store.write_output(
            g.team_sums_without_spam(closing, spammers).select(
                "team", "total_score", format_ms(F.col("window_ms")).alias("window_start"),
                processing_time().alias("processing_time"),
            ),
            "team_scores", batch_id,
        )
        store.write_output(
            spammers.groupBy("window_ms").agg(F.count(F.lit(1)).alias("spammer_users")).select(
                format_ms(F.col("window_ms")).alias("window_start"), "spammer_users"
            ),
            "spammers", batch_id,
        )
        closing.unpersist()

    def process(self, ctx):
        acc = A.with_window_end(ctx.accepted, self.window_minutes)
        kept = acc.where(~A.behind("watermark_ms", F.col("window_end_ms")))
        uts = g.window_user_team_sums(kept, self.window_minutes)
        merged = (
            self.state(ctx).unionByName(uts)
            .groupBy("window_ms", "user", "team").agg(F.sum("total_score").alias("total_score"))
        )
        merged = ctx.keep(merged)
        closed = ctx.passed(F.col("window_ms") + self.window_ms)
        self._emit(ctx.store, merged.where(closed), ctx.batch_id)
        ctx.store.write_state(merged.where(~closed), self.name, ctx.batch_id)

    def drain(self, spark, store, batch_id, last_batch, clock):
        self._emit(store, store.read_state(spark, self.name, last_batch, self.state_schema), batch_id)


class SessionMeans(Processor):
    """Mean session length per window of session end, over messages kept
    while the watermark is before their event time plus the gap.

    Open sessions are carried as ``(user, first, last, events)`` rows. A
    session is final once the watermark is two gaps past its last event (no
    later message can reach it); a window is emitted once the watermark is a
    gap past its end (every session ending in it is final).
    """

    name = "sessions"
    state_schema = T.StructType([
        T.StructField("user", T.StringType()), T.StructField("first_ms", T.LongType()),
        T.StructField("last_ms", T.LongType()), T.StructField("n", T.LongType()),
    ])
    done_schema = T.StructType([
        T.StructField("window_ms", T.LongType()), T.StructField("sum_minutes", T.LongType()),
        T.StructField("sessions", T.LongType()),
    ])

    def __init__(self, gap_minutes=g.SESSION_GAP_MIN, window_minutes=g.SESSION_WINDOW_MIN):
        self.gap_minutes = gap_minutes
        self.gap_ms = int(gap_minutes * MINUTE_MS)
        self.window_minutes = window_minutes
        self.window_ms = int(window_minutes * MINUTE_MS)

    def _emit(self, store, done, batch_id):
        store.write_output(
            done.groupBy("window_ms").agg((F.sum("sum_minutes") / F.sum("sessions")).alias("mean_duration")).select(
                format_ms(F.col("window_ms")).alias("window_start"), "mean_duration"
            ),
            "session_means", batch_id,
        )

    def _finished(self, sess):
        return sess.select(
            g.session_window_ms(F.col("session_end_ms"), self.window_minutes).alias("window_ms"),
            F.col("minutes").cast("bigint").alias("sum_minutes"),
            F.lit(1).cast("bigint").alias("sessions"),
        )

    def process(self, ctx):
        kept = ctx.accepted.where(~A.behind("watermark_ms", F.col("ts_ms") + self.gap_ms))
        spans = self.state(ctx).unionByName(
            kept.select("user", F.col("ts_ms").alias("first_ms"), F.col("ts_ms").alias("last_ms"),
                        F.lit(1).cast("bigint").alias("n"))
        )
        sess = g.merge_sessions(spans, self.gap_minutes)
        sess = ctx.keep(sess)
        final = ctx.passed(F.col("session_last_ms") + 2 * self.gap_ms)
        done_before = ctx.store.read_state(ctx.spark, self.name + "_done", ctx.prev_batch, self.done_schema)
        done = done_before.unionByName(self._finished(sess.where(final))).groupBy("window_ms").agg(
            F.sum("sum_minutes").alias("sum_minutes"), F.sum("sessions").alias("sessions")
        )
        done = ctx.keep(done)
        window_final = ctx.passed(F.col("window_ms") + self.window_ms + self.gap_ms)
        self._emit(ctx.store, done.where(window_final), ctx.batch_id)
        ctx.store.write_state(done.where(~window_final), self.name + "_done", ctx.batch_id)
        ctx.store.write_state(
            sess.where(~final).select(
                "user", F.col("session_start_ms").alias("first_ms"), F.col("session_last_ms").alias("last_ms"),
                F.col("events").alias("n"),
            ),
            self.name, ctx.batch_id,
        )

    def drain(self, spark, store, batch_id, last_batch, clock):
        spans = store.read_state(spark, self.name, last_batch, self.state_schema)
        done = store.read_state(spark, self.name + "_done", last_batch, self.done_schema).unionByName(
            self._finished(g.merge_sessions(spans, self.gap_minutes))
        ).groupBy("window_ms").agg(F.sum("sum_minutes").alias("sum_minutes"), F.sum("sessions").alias("sessions"))
        self._emit(store, done, batch_id)


class GameJob:
    """Run ``processors`` over the de-duplicated topic stream, one
    ``foreachBatch`` for all of them, with state under ``state_dir``.

    ``tables`` names a catalog table for each output that is to be appended to
    one; the others are written under ``state_dir``.
    """

    def __init__(self, processors: list[Processor], state_dir: str, tables: dict[str, str] | None = None):
        self.processors = processors
        self.store = StatefulBatches(state_dir, tables)

    def foreach_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_batch, prev_clock = self.store.committed_before(spark, batch_id)
        classified = A.classify_messages(batch).persist()
        try:
            accepted = classified.where(F.col("reason").isNull()).select(
                "msg_id", "published_at", "user", "team", "score", "ts_ms", "event_time"
            )
            rejected = classified.where(F.col("reason").isNotNull()).select(
                "msg_id", "published_at", "payload", "attributes", "reason"
            )
            top, now_ms = classified.agg(F.max(F.when(F.col("reason").isNull(), F.col("ts_ms"))), F.max(F.unix_millis("published_at"))).first()
            new_clock = max(v for v in (prev_clock, top) if v is not None) if (prev_clock, top) != (None, None) else None
            annotated = A.with_arrival_watermark(accepted)
            if prev_clock is not None:
                annotated = annotated.withColumn(
                    "watermark_ms", F.greatest(F.col("watermark_ms"), F.lit(prev_clock).cast("bigint"))
                )
            annotated = annotated.persist()
            ctx = BatchContext(spark, self.store, batch_id, prev_batch, prev_clock, new_clock, now_ms, annotated, rejected)
            for p in self.processors:
                p.process(ctx)
            self.store.commit(spark, batch_id, new_clock)
            for df in (*ctx.kept, annotated):
                df.unpersist()
        finally:
            classified.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None, query_name: str | None = None):
        """Start the streaming query; returns the ``StreamingQuery``."""
        return run_batches(stream, self.foreach_batch, checkpoint, trigger, query_name)

    def drain(self, spark: SparkSession) -> None:
        """Close every open window after the input has ended, as one more
        batch, and emit what the processors still hold."""
        last_batch, clock = self.store.committed_before(spark, 1 << 62)
        if last_batch is None:
            return
        batch_id = last_batch + 1
        for p in self.processors:
            p.drain(spark, self.store, batch_id, last_batch, clock)
        self.store.commit(spark, batch_id, clock)

    # -- final results -----------------------------------------------------
    def emissions(self, spark: SparkSession, output: str) -> DataFrame:
        return self.store.read_output(spark, output)

    def final(self, spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
        """The last emission of every key of ``output``; a late row follows all others of its batch."""
        rows = self.emissions(spark, output)
        late = F.col("timing") == "LATE" if "timing" in rows.columns else F.lit(False)
        return latest_per_key(rows, keys, F.struct("batch_id", late)).drop("batch_id")
