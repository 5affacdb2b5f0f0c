"""Inputs at the edge of what lines, times and fields can hold."""

import json

import pytest

from sparktally.operators import csvload as C
from sparktally.operators import game as g
from sparktally.operators.jsonconv import csv_records_to_json, member_line_to_json
from sparktally.plans import fitness, game
from sparktally.sinks.tables import SchemaMismatch, write_table_checked


def lines_df(spark, lines, path="f.txt"):
    return spark.createDataFrame([(path, i + 1, l) for i, l in enumerate(lines)], "path string, line_no bigint, line string")


@pytest.mark.parametrize("line,fields", [
    (",x,y", ["", "x", "y"]),
    ('"' + "a" * 20_000 + '",b', ["a" * 20_000, "b"]),
    ('"' + '""' * 20_000 + '",b', ['"' * 20_000, "b"]),
    ("a\u0085b,c\u2028d", ["a\u0085b", "c\u2028d"]),
    ('",b', ['"', "b"]),
    ('"a"b",c', ['"a"b"', "c"]),
    ('""",b', ['"""', "b"]),
    ('"a,""b""",c', ['a,"b"', "c"]),
])
def test_csv_fields_to_json(spark, line, fields):
    got = csv_records_to_json(lines_df(spark, ["a,b,c", line])).first()
    assert json.loads(got.json) == dict(zip("abc", fields))


def test_trailing_line_break_is_part_of_a_field(spark):
    rows = C.classify_lines(lines_df(spark, ["1,Ann,Lee,F,1980-1-5,160,60,7,2000,500\r"]), C.MEMBER_ACTIVITY).first()
    assert (rows.line_kind, rows.bad_column) == (C.REJECTED, "Exercise_Calories_Burned")


def test_integers_of_any_length_become_json_numbers(spark):
    line = "+00012345678901234567890,Ann,Lee,F,1980-1-5,-0,-060,7,2000,500,2018-01-01"
    value = json.loads(member_line_to_json(lines_df(spark, [line])).first().value)
    assert (value["Member_ID"], value["Height"], value["Weight"]) == (12345678901234567890, 0, -60)


def test_event_times_up_to_64_bits(spark, tmp_path):
    times = [99_999_999_999_999_999, 2**63 - 1, -2**63, 1_709_600_000_000]
    lines_df(spark, [f"pim,Otters,5,{t},x" for t in times]).write.parquet(str(tmp_path / "game_lines.parquet"))
    d = str(tmp_path)
    for query in (game.load_game_events, game.hourly_user_scores, game.hourly_team_scores, game.spammy_users, game.user_sessions,
                  game.mean_session_length_batch, game.team_scores_without_spam_batch, game.team_milestones_batch,
                  game.spammer_counts, game.session_length_histogram, game.daily_top_users, game.user_retention):
        query(spark, d).collect()
    assert game.user_sessions(spark, d).count() == 4
    assert [tuple(r)[1:] for r in game.daily_top_users(spark, d).collect()] == [(1, "pim", 5)]


def test_sessions_do_not_depend_on_sort_order(spark):
    # Many events share a time, and sorts spill after a few rows.
    rows = [(f"u{i % 3}", (i * 7919 % 500) * 97_000) for i in range(3000)]
    want = {}
    for user in ("u0", "u1", "u2"):
        start = last = None
        for t in sorted(t for u, t in rows if u == user):
            if last is None or t - last >= 300_000:
                start = t
                want[user, start] = [t, 0]
            want[user, start][0], last = t, t
            want[user, start][1] += 1
    settings = {"spark.sql.windowExec.buffer.spill.threshold": "20", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.shuffle.spill.numElementsForceSpillThreshold": "300"}
    usual = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        if spark.conf.isModifiable(k) or k.startswith("spark.sql"):
            spark.conf.set(k, v)
    try:
        got = g.sessions(spark.createDataFrame(rows, "user string, ts_ms long").repartition(7), 5, chunk_minutes=60).collect()
    finally:
        for k, v in usual.items():
            if spark.conf.isModifiable(k) or k.startswith("spark.sql"):
                spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert {(r.user, r.session_start_ms): [r.session_last_ms, r.events] for r in got} == want


def test_checked_write_refuses_other_formats(spark, tmp_path):
    target = str(tmp_path / "members")
    spark.range(3).write.json(target)
    rows = spark.range(2)
    with pytest.raises(SchemaMismatch):
        write_table_checked(spark, rows, target, rows.schema)
    assert spark.read.json(target).count() == 3


def test_new_reports_agree_with_the_tables_they_summarise(spark, odd):
    spam = game.spammer_counts(spark, odd)
    assert spam.agg({"spammer_users": "sum"}).first()[0] == game.spammy_users(spark, odd).count()
    lengths = game.session_length_histogram(spark, odd)
    assert lengths.agg({"sessions": "sum"}).first()[0] == game.user_sessions(spark, odd).count()
    loaded = fitness.load_member_activity(spark, odd)
    days = fitness.member_activity_daily(spark, odd)
    assert days.count() == loaded.dropna(subset=["Member_ID", "Date"]).select("Member_ID", "Date").distinct().count()
    assert days.exceptAll(loaded).count() == 0
    kept = game.user_retention(spark, odd).where("days_later = 0").collect()
    assert all(r.cohort_users == r.active_users for r in kept)
    assert sum(r.cohort_users for r in kept) == game.user_scores(spark, odd).count()
