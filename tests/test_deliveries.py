"""Redelivered messages, scans over hot keys, and batches that run twice. All messages are made up for the tests."""

import datetime as dt
import itertools
import random

import pytest

from sparktally.operators import scan
from sparktally.plans import messages
from sparktally.sinks.tables import write_table_batch
from sparktally.streaming.game import MESSAGE_SCHEMA, GameJob, IngestEvents, TeamLeaderboard, game_message_stream

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def message(number, minute, score, event_minute=None):
    ms = int(DAY.timestamp() * 1000) + (minute if event_minute is None else event_minute) * 60_000
    return number, DAY + dt.timedelta(minutes=minute), f"ann,fern,{score},{ms}", {"timestamp_ms": str(ms)}


#: Message 1 arrives on time; its copy comes hours later, when its window has long been closed.
FIRST, OTHER, COPY = message(1, 5, 5), message(2, 399, 7), message(1, 404, 5, 5)


def test_first_delivery_counts_in_batch(spark, tmp_path):
    spark.createDataFrame([COPY, OTHER, FIRST], MESSAGE_SCHEMA).write.parquet(str(tmp_path / "game_messages.parquet"))
    assert messages.late_dropped_events(spark, str(tmp_path)).count() == 0
    assert sorted(r.total_score for r in messages.leaderboard_teams(spark, str(tmp_path)).collect()) == [5, 7]


@pytest.mark.parametrize("files", [[[COPY, OTHER, FIRST]], [[FIRST], [COPY, OTHER, COPY]]])
def test_first_delivery_counts_in_streams(spark, tmp_path, files):
    """Also where the job is stopped between the files and goes on from its checkpoint."""
    for rows in files:
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
        job = GameJob([TeamLeaderboard(), IngestEvents()], str(tmp_path / "state"))
        job.start(game_message_stream(spark, str(tmp_path / "topic")), str(tmp_path / "checkpoint"), {"availableNow": True}).awaitTermination()
    assert sorted((r.msg_id, r.published_at.minute) for r in job.emissions(spark, "events").collect()) == [(1, 5), (2, 39)]
    assert sorted(r.total_score for r in job.final(spark, "teams", ["team", "window_ms"]).collect()) == [5, 7]


def test_batches_that_run_again_replace_their_rows(spark, tmp_path):
    """A batch stopped after it wrote and before it was committed runs once more."""
    spark.sql("CREATE DATABASE IF NOT EXISTS live")
    job = GameJob([IngestEvents()], str(tmp_path / "state"), {"events": "live.events"})
    rows = spark.createDataFrame([FIRST, OTHER], MESSAGE_SCHEMA)
    for batch_id in (0, 0, 1):
        job.foreach_batch(rows.where(f"msg_id = {batch_id + 1}"), batch_id)
    assert sorted((r.msg_id, r.batch_id) for r in spark.table("live.events").collect()) == [(1, 0), (2, 1)]
    write_table_batch(spark.createDataFrame([], spark.table("live.events").schema), "live.events", 1)
    assert [r.msg_id for r in job.emissions(spark, "events").collect()] == [1]
    spark.sql("DROP TABLE live.events")


@pytest.fixture
def narrow_ranges(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", 9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_scans_cut_hot_keys_by_rows(spark, narrow_ranges):
    """Half of all rows belong to one key and fall within one second."""
    rnd = random.Random(2)
    rows = [("hot" if i % 2 else rnd.choice(["a", "b", None]), 1000 if i % 2 else i, i, rnd.randrange(-5, 50)) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, t long, id long, v long")
    ranges = scan.in_ranges(df, ["k", "t", "id"]).where("k = 'hot'").groupBy("__range").count().collect()
    assert len(ranges) >= 4 and max(r["count"] for r in ranges) < 200
    want = {}
    for key in ("hot", "a", "b", None):
        total = 0
        for _, _, i, v in sorted((r for r in rows if r[0] == key), key=lambda r: r[1:]):
            want[i] = total = total + v
    assert {r.id: r.s for r in scan.running_sum(df, ["k"], ["t", "id"], "v", "s").collect()} == want
    ordered = sorted(rows, key=lambda r: r[1:])
    before = [None, *itertools.accumulate((r[3] for r in ordered), max)]
    assert {r.id: r.m for r in scan.running_max_before(df, ["t", "id"], "v", "m").collect()} == {r[2]: m for r, m in zip(ordered, before, strict=False)}
