"""Timed updates of the team leaderboard against a simulation message by message."""

import pytest
from pyspark.sql import functions as F

from sparktally.functions.timefmt import MINUTE_MS, format_ms
from sparktally.operators import arrival as A
from sparktally.plans import messages
from sparktally.streaming.game import GameJob, TimedTeamUpdates

HOUR, LATENESS, EARLY, LATE = 60 * MINUTE_MS, 120 * MINUTE_MS, 5 * MINUTE_MS, 10 * MINUTE_MS


def _simulate(arrivals, last):
    """``(team, total, window, time, timing)`` of every update; ``arrivals`` are ``(time, team, score, event time)``."""
    windows, updates, mark = {}, [], None

    def tell(key, at, timing):
        updates.append((key[0], windows[key]["total"], key[1], at, timing))
        windows[key]["since"] = None

    def ring(now):
        for key, w in windows.items():
            if w["since"] is not None and w["since"] + (LATE if w["ended"] else EARLY) <= now:
                tell(key, w["since"] + (LATE if w["ended"] else EARLY), "LATE" if w["ended"] else "EARLY")

    def advance(now, mark):
        for key, w in windows.items():
            if not w["ended"] and mark >= key[1] + HOUR:
                w["ended"] = True
                tell(key, now, "ON_TIME")
            if w["since"] is not None and mark >= key[1] + HOUR + LATENESS:
                tell(key, now, "LATE")

    for now, team, score, ts in arrivals:
        ring(now)
        start = ts - ts % HOUR
        if mark is None or mark < start + HOUR + LATENESS:
            w = windows.setdefault((team, start), {"total": 0, "since": None, "ended": mark is not None and mark >= start + HOUR})
            w["total"] += score
            w["since"] = now if w["since"] is None else w["since"]
        mark = ts if mark is None else max(mark, ts)
        advance(now, mark)
    ring(last)
    advance(last, float("inf"))
    return sorted(updates)


@pytest.mark.parametrize("dataset,batches", [("sf001", 1), ("odd", 3)])
def test_updates_come_at_their_time_however_batches_are_cut(spark, request, tmp_path, dataset, batches):
    tables = request.getfixturevalue(dataset)
    arrivals = messages.accepted(spark, tables).orderBy("published_at", "msg_id").select(F.unix_millis("published_at"), "team", "score", "ts_ms").collect()
    topic = A.distinct_messages(spark.read.parquet(f"{tables}/game_messages.parquet")).withColumn("at", F.unix_millis("published_at"))
    last = topic.agg(F.max("at")).first()[0]
    table = f"team_updates_{batches}"
    cuts = [0, *[arrivals[len(arrivals) * k // batches][0] for k in range(1, batches)], last + 1]
    for batch_id, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
        for _ in range(1 + (batch_id == 1)):  # a batch that runs again leaves no update twice
            job = GameJob([TimedTeamUpdates()], str(tmp_path / "state"), {"team_updates": table})
            job.foreach_batch(topic.where((F.col("at") >= low) & (F.col("at") < high)).drop("at"), batch_id)
    job.drain(spark)
    shown = spark.createDataFrame(_simulate(arrivals, last), "team string, total_score long, window_ms long, at long, timing string")
    want = shown.select("team", "total_score", "window_ms", format_ms(F.col("at")).alias("processing_time"), "timing").collect()
    got = spark.table(table).select("team", "total_score", "window_ms", "processing_time", "timing").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and {r.timing for r in got} == {"EARLY", "ON_TIME", "LATE"}
