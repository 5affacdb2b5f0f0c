"""Scripted arrivals for the team leaderboard, as message tables.

Messages arrive in the order written, one a second, and are made up for the
tests. Messages of the team ``marker`` only move the watermark and are left out
of the checks. Times count from 2024-01-01T00:00Z; windows are 20 minutes with
60 minutes of allowed lateness.
"""

import datetime as dt

from sparktally.plans import messages
from sparktally.streaming.game import MESSAGE_SCHEMA, GameJob, TeamLeaderboard

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
BASE_MS = int(BASE.timestamp() * 1000)


def _ms(t: str) -> int:
    m, s = t.split(":")
    return BASE_MS + int(round((int(m) * 60 + float(s)) * 1000))


def _messages(spark, script, first=0):
    rows = []
    for i, (team, score, t) in enumerate(script, first):
        ts = _ms(t)
        rows.append((1000 + i, BASE + dt.timedelta(seconds=i), f"{team}_user,{team},{score},{ts}", {"timestamp_ms": str(ts)}))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _write(spark, tmp_path, script):
    _messages(spark, script).write.parquet(str(tmp_path / "game_messages.parquet"))
    return str(tmp_path)


def _final(spark, tables_dir):
    lb = messages.leaderboard_teams(spark, tables_dir, window_minutes=20, lateness_minutes=60)
    return sorted((r.team, r.total_score, r.timing) for r in lb.where("team != 'marker'").collect())


def test_late_but_allowed(spark, tmp_path):
    script = [("fern", 4, "5:00"), ("ivy", 6, "2:00"), ("marker", 0, "10:00"), ("oak", 8, "11:00"), ("marker", 0, "45:00"),
              ("ivy", 5, "12:30"), ("oak", 1, "30:00"), ("marker", 0, "70:00"), ("oak", 2, "19:00")]
    d = _write(spark, tmp_path, script)
    assert _final(spark, d) == [("fern", 4, "ON_TIME"), ("ivy", 11, "LATE"), ("oak", 1, "LATE"), ("oak", 10, "LATE")]
    assert messages.late_dropped_events(spark, d, window_minutes=20, lateness_minutes=60).count() == 0


def test_too_late_is_dropped_for_teams_only(spark, tmp_path):
    script = [("fern", 9, "1:00"), ("marker", 0, "85:00"), ("fern", 2, "3:00"), ("oak", 5, "62:00")]
    d = _write(spark, tmp_path, script)
    assert _final(spark, d) == [("fern", 9, "ON_TIME"), ("oak", 5, "LATE")]
    dropped = messages.late_dropped_events(spark, d, window_minutes=20, lateness_minutes=60)
    assert [(r.team, r.score) for r in dropped.collect()] == [("fern", 2)]
    users = messages.leaderboard_users(spark, d)
    assert {r.user: r.total_score for r in users.collect()}["fern_user"] == 11


def _run_batches(job, spark, batches):
    sent = 0
    for batch_id, script in enumerate(batches):
        job.foreach_batch(_messages(spark, script, sent), batch_id)
        sent += len(script)


def test_on_time_total_comes_before_late_rows_of_its_batch(spark, tmp_path):
    job = GameJob([TeamLeaderboard(20, 60)], str(tmp_path / "state"))
    _run_batches(job, spark, [
        [("fern", 4, "5:00")],
        [("fern", 3, "10:00"), ("marker", 0, "25:00"), ("fern", 5, "12:00"), ("oak", 2, "13:00")],
        [("marker", 0, "30:00"), ("fern", 1, "1:00")],
    ])
    rows = job.emissions(spark, "teams").where("team != 'marker'").collect()
    assert sorted((r.batch_id, r.team, r.total_score, r.timing) for r in rows) == [
        (0, "fern", 4, "EARLY"), (1, "fern", 7, "ON_TIME"), (1, "fern", 12, "LATE"), (1, "oak", 2, "LATE"), (2, "fern", 13, "LATE"),
    ]
    final = job.final(spark, "teams", ["team", "window_ms"]).where("team != 'marker'").collect()
    assert sorted((r.team, r.total_score, r.timing) for r in final) == [("fern", 13, "LATE"), ("oak", 2, "LATE")]


def test_windows_that_share_a_local_time_stay_apart(spark, tmp_path):
    job = GameJob([TeamLeaderboard(60, 60)], str(tmp_path / "state"))
    clock_change = int((dt.datetime(2024, 11, 3, 8, 30, tzinfo=dt.timezone.utc) - BASE).total_seconds() // 60)
    _run_batches(job, spark, [[("fern", 3, f"{clock_change}:00")], [("fern", 8, f"{clock_change + 60}:00")]])
    final = job.final(spark, "teams", ["team", "window_ms"]).collect()
    assert sorted(r.total_score for r in final) == [3, 8] and len({r.window_start for r in final}) == 1


def test_early_and_late_totals_wait(spark, tmp_path):
    """A batch every minute, with a message of a busy team in each; windows of 20 minutes."""
    job = GameJob([TeamLeaderboard(20, 60, early_minutes=5, late_minutes=10)], str(tmp_path / "state"))
    for minute in range(18):
        late = [("oak", 1, "1:00")] if minute > 13 else []
        rows = [("fern", 1, f"{minute}:00"), *late] if minute < 13 else [("marker", 0, f"{minute + 10}:00"), *late]
        ms = [(i, BASE + dt.timedelta(minutes=minute), f"u,{team},{score},{_ms(t)}", {"timestamp_ms": str(_ms(t))}) for i, (team, score, t) in enumerate(rows)]
        job.foreach_batch(spark.createDataFrame(ms, MESSAGE_SCHEMA), minute)
    job.drain(spark)
    rows = job.emissions(spark, "teams").where("team != 'marker'").collect()
    assert sorted((r.team, r.batch_id, r.total_score, r.timing) for r in rows) == [
        ("fern", 5, 6, "EARLY"), ("fern", 11, 12, "EARLY"), ("fern", 13, 13, "ON_TIME"), ("oak", 18, 4, "LATE")]
