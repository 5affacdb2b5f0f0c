"""Known input/output cases for the operators, on small rows built here.

The expected results are worked out by hand.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparktally.functions.timefmt import parse_zoned_minute
from sparktally.operators import csvload as C
from sparktally.operators import game as g
from sparktally.operators import words as W
from sparktally.operators.quality import ResultMismatch, assert_expected


def lines_df(spark, lines, path="f.txt"):
    return spark.createDataFrame([(path, i + 1, l) for i, l in enumerate(lines)], "path string, line_no bigint, line string")


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# -- words ---------------------------------------------------------------

def test_tokenize(spark):
    df = W.words(lines_df(spark, ["  moss\tgrows slowly ", " ", "it's B12 half-open zoë"]))
    assert [r.word for r in df.orderBy("line_no").collect()] == [
        "moss", "grows", "slowly", "it", "s", "B", "half", "open", "zoë"]


def test_count_words(spark):
    counts = W.count_words(lines_df(spark, ["river stone river", "", "moss", "stone RIVER"]))
    assert collect(counts, "word", "count") == [("RIVER", 1), ("moss", 1), ("river", 2), ("stone", 2)]


def test_filter_words_and_expected_check(spark):
    counts = W.count_words(lines_df(spark, ["Flourish Flourish Flourish stomach Flourishing flourish other"]))
    kept = W.keep_full_matches(counts, "Flourish|stomach")
    assert collect(kept, "word", "count") == [("Flourish", 3), ("stomach", 1)]
    assert W.match_stats(counts, "Flourish|stomach").first().asDict() == {"matched_words": 2, "unmatched_words": 3}
    assert_expected(kept, spark.createDataFrame([("Flourish", 3), ("stomach", 1)], "word string, count bigint"))
    with pytest.raises(ResultMismatch):
        assert_expected(kept, spark.createDataFrame([("Flourish", 3)], "word string, count bigint"))


def test_line_stats_empty_and_blank(spark):
    st = W.line_stats(lines_df(spark, ["ab", " \t", "", "zoë"])).first().asDict()
    assert st == {"lines": 4, "empty_lines": 2, "min_length": 0, "max_length": 3, "sum_length": 7, "mean_length": 1.75}
    none = W.line_stats(lines_df(spark, []).where("false")).first().asDict()
    assert none["lines"] == 0 and none["sum_length"] == 0 and none["min_length"] is None


# -- game lines ----------------------------------------------------------

# Events made up for the test: names, scores and times.
GAME = [
    "mira_9,Otters,7,1709600000000,noon",
    "tobin,Otters,-2,1709600001000,noon",
    "mira_9,Herons,30,1709600002000,noon",
    "ásta.k,Herons,0,1709600003000,noon",
    "tobin,Otters,5,soon,noon",
    "tobin;Otters;5",
]


def test_parse_and_sum(spark):
    ev = g.parse_game_lines(lines_df(spark, GAME))
    assert ev.count() == 4
    assert collect(g.sum_by_key(ev, "user"), "user", "total_score") == [("mira_9", 37), ("tobin", -2), ("ásta.k", 0)]
    assert collect(g.sum_by_key(ev, "team"), "team", "total_score") == [("Herons", 30), ("Otters", 5)]


def test_all_bad_lines(spark):
    bad = ["pim,Otters,5,later,", "pim", "pim,Otters,five,1709600000000,"]
    assert g.parse_game_lines(lines_df(spark, bad)).count() == 0
    rej = g.game_parse_rejects(lines_df(spark, bad))
    assert collect(rej, "line_no", "reason") == [(1, "bad_time"), (2, "missing_field"), (3, "bad_score")]


def test_game_line_edges(spark):
    lines = ["\tu1 ,t1,\t+5 ,100\r", "u2,t2,1.5,100", "u3,t3,2147483648,100", ",t4,7,100", "u5,t5,7,100,a,b",
             "u6,t6,7", "", "u7,t7,-2147483648,-5"]
    ev = g.parse_game_lines(lines_df(spark, lines))
    assert collect(ev, "user", "team", "score", "ts_ms") == [
        ("", "t4", 7, 100), ("u1", "t1", 5, 100), ("u5", "t5", 7, 100), ("u7", "t7", -2147483648, -5)]
    rej = collect(g.game_parse_rejects(lines_df(spark, lines)), "line_no", "reason")
    assert rej == [(2, "bad_score"), (3, "bad_score"), (6, "missing_field"), (7, "missing_field")]


def test_time_range_excludes_both_bounds(spark):
    ev = g.parse_game_lines(lines_df(spark, [f"pim,Otters,{t},{t},x" for t in (100, 101, 250, 299, 300)]))
    assert sorted(r.score for r in g.filter_time_range(ev, 100, 300).collect()) == [101, 250, 299]


def test_zoned_range_parameters():
    assert parse_zoned_minute("1970-01-01-00-00") == 28_800_000
    with pytest.raises(ValueError):
        parse_zoned_minute("2024-03-10-02-30")  # inside the spring clock change
    with pytest.raises(ValueError):
        parse_zoned_minute("2024-13-01-00-00")


def test_spammers_strictly_above(spark):
    # The mean of 400, 90, 30, 50 and 10 is 116, so the limit is 290.
    rows = [(0, "pim", "Otters", 300), (0, "pim", "Herons", 100), (0, "ed", "Otters", 90), (0, "flo", "Herons", 30),
            (0, "gus", "Herons", 50), (0, "hal", "Otters", 10)]
    uts = spark.createDataFrame(rows, "window_ms long, user string, team string, total_score long")
    assert collect(g.spammy_users_from_sums(uts), "user", "total_score") == [("pim", 400)]
    # A total of exactly 2.5 times the mean is not spam: totals 5,1,1,1 have mean 2.
    eq = spark.createDataFrame([(0, "x", "t", 5), (0, "y", "t", 1), (0, "z", "t", 1), (0, "w", "t", 1)],
                               "window_ms long, user string, team string, total_score long")
    assert g.spammy_users_from_sums(eq).count() == 0


# -- sessions ------------------------------------------------------------

def test_sessions_gap_is_exclusive(spark):
    ev = spark.createDataFrame([("u", 0), ("u", 300_000), ("u", 599_999)], "user string, ts_ms long")
    s = g.sessions(ev, 5)
    assert collect(s, "session_start_ms", "events", "minutes") == [(0, 1, 5), (300_000, 2, 9)]


def test_session_ending_on_window_boundary(spark):
    # Sessions ending at exactly 30:00 and at 30:00.001.
    ev = spark.createDataFrame([("a", 25 * 60_000), ("b", 25 * 60_000 + 1)], "user string, ts_ms long")
    m = g.mean_session_length(g.sessions(ev, 5), 30)
    assert collect(m, "window_ms", "mean_duration") == [(0, 5.0), (1_800_000, 5.0)]


def test_sessions_across_chunks_match_one_chunk(spark):
    import random

    rnd = random.Random(7)
    rows = [("u%d" % rnd.randrange(3), rnd.randrange(0, 6 * 3_600_000)) for _ in range(400)]
    ev = spark.createDataFrame(rows, "user string, ts_ms long")
    cols = ("user", "session_start_ms", "session_end_ms", "events", "minutes")
    assert collect(g.sessions(ev, 5, chunk_minutes=7), *cols) == collect(g.sessions(ev, 5, chunk_minutes=10_000), *cols)


# -- milestones ----------------------------------------------------------

def _crossings(spark, rows, threshold, keys=("team",)):
    ev = spark.createDataFrame(rows, "team string, window_ms long, ts_ms long, score int")
    out = g.threshold_crossings(ev, threshold, keys, ["ts_ms"])
    return collect(out, *keys, "total_score")


def test_threshold_one_team(spark):
    # Running totals: 30, 55, 52, 112, 252.
    rows = [("elk", 0, i, s) for i, s in enumerate([30, 25, -3, 60, 140])]
    assert _crossings(spark, rows, 50) == [("elk", 55), ("elk", 112), ("elk", 252)]


def test_threshold_two_teams(spark):
    rows = [("elk", 0, 0, 10), ("fox", 0, 1, 39), ("elk", 0, 2, 35), ("fox", 0, 3, 1), ("elk", 0, 4, 20), ("elk", 0, 5, 20)]
    assert _crossings(spark, rows, 40) == [("elk", 45), ("elk", 85), ("fox", 40)]


def test_threshold_per_window(spark):
    rows = [("elk", 0, 30_000, 20), ("elk", 0, 240_000, 15), ("elk", 300_000, 300_000, 29), ("elk", 300_000, 540_000, 2)]
    assert _crossings(spark, rows, 30, ("team", "window_ms")) == [("elk", 0, 35), ("elk", 300_000, 31)]


def test_threshold_falls_and_rises(spark):
    rows = [("t", 0, i, s) for i, s in enumerate([150, -100, 60, 10])]
    assert _crossings(spark, rows, 100) == [("t", 110), ("t", 150)]
    with pytest.raises(ValueError):
        _crossings(spark, rows, 0)


# -- csv loads -----------------------------------------------------------

HEADER = C.MEMBER_ACTIVITY.header


def test_member_csv_edges(spark):
    lines = [
        "﻿" + HEADER,
        "1,Ann,Lee,F,1980-1-5,160,60,7,2000,500,2018-01-01",
        "",
        "2,Bo,,M,1981-02-03,170,70,8,2100,600,2018-01-02,,,",
        "3,Cy,Ray,M,1982-03-04,180",
        "4,Di,Ko,F,1983-04-05,150,50,6,1900,400,2018-01-03,extra",
        '5,Jo"e,Quo,M,1984-05-06,175,75,7,2200,700,2018-02-30',
        HEADER,
        "6,Ed,Ng,M,1985/06/07,175,75,7,2200,700,2018-01-04",
        "+7,Fi,Ox,F,1986-07-08,n/a,75,7,2200,700,2018-01-05",
        ",,,,",
    ]
    df = lines_df(spark, lines)
    rows = C.load_rows(df, C.MEMBER_ACTIVITY)
    got = {r.Member_ID: r for r in rows.collect()}
    assert sorted(k for k in got if k is not None) == [1, 2, 3]
    assert got[1].Birth_Date == dt.date(1980, 1, 5)
    assert got[2].Last_Name is None and got[2].Date == dt.date(2018, 1, 2)
    assert got[3].Weight is None and got[3].Date is None
    assert None in got  # an all-empty line loads as an all-null row
    rej = collect(C.rejected_lines(df, C.MEMBER_ACTIVITY), "line_no", "reason", "bad_column")
    assert rej == [(6, "too_many_fields", None), (7, "bad_value", "Date"), (9, "bad_value", "Birth_Date"),
                   (10, "bad_value", "Height")]
    counts = C.load_counts(df, C.MEMBER_ACTIVITY).first().asDict()
    assert counts == {"path": "f.txt", "lines_read": 11, "header_lines": 2, "empty_lines": 1, "loaded_rows": 4,
                      "rejected_lines": 4}


def test_glob_patterns():
    import re

    rx = re.compile(C.glob_regex("fitness/guides/calories_*.csv"))
    assert rx.match("fitness/guides/calories_part_a.csv")
    assert not rx.match("fitness/guides/sub/calories_x.csv")
    assert re.match(C.glob_regex("a/{b,c}?.txt"), "a/c1.txt")


def test_checked_write_refuses_other_schema(spark, tmp_path):
    from sparktally.sinks.tables import SchemaMismatch, write_table_checked

    target = str(tmp_path / "members")
    spark.createDataFrame([(1, "x")], "Member_ID long, First_Name string").write.parquet(target)
    rows = C.load_rows(lines_df(spark, ["1,Ann,Lee,F,1980-1-5,160,60,7,2000,500,2018-01-01"]), C.MEMBER_ACTIVITY)
    with pytest.raises(SchemaMismatch):
        write_table_checked(spark, rows, target, C.MEMBER_ACTIVITY.schema)
    assert spark.read.parquet(target).columns == ["Member_ID", "First_Name"]
    fresh = str(tmp_path / "fresh")
    write_table_checked(spark, rows, fresh, C.MEMBER_ACTIVITY.schema)
    write_table_checked(spark, rows, fresh, C.MEMBER_ACTIVITY.schema)
    assert spark.read.parquet(fresh).count() == 1


def test_csv_to_json_records(spark):
    from sparktally.operators.jsonconv import csv_records_to_json

    lines = ["﻿a,b,c", '1,"x, y",z', 'p,Jo"e', "", "a,b,c", "1,2,3,4"]
    recs = csv_records_to_json(lines_df(spark, lines))
    got = {r.line_no: (r.json, r.reason) for r in recs.collect()}
    assert got[2] == ('{"a":"1","b":"x, y","c":"z"}', None)
    assert got[3] == ('{"a":"p","b":"Jo\\"e"}', None)
    assert got[5] == ('{"a":"a","b":"b","c":"c"}', None)
    assert got[6] == (None, "too_many_fields")
    assert 4 not in got


def test_member_json_numbers_and_escapes(spark):
    from sparktally.operators.jsonconv import member_line_to_json

    lines = ['+007,Jo"e,Lee,F,1980-1-5,160,60,7,2000,500,2018-01-01,extra', "1,a,b,F,x,1,2,3,4", "x,a,b,F,d,1,2,3,4,5,d"]
    out = {r.line_no: (r.value, r.reason) for r in member_line_to_json(lines_df(spark, lines)).collect()}
    assert out[1][0] == ('{"Member_ID":7,"First_Name":"Jo\\"e","Last_Name":"Lee","Gender":"F","Birth_Date":"1980-1-5",'
                         '"Height":160,"Weight":60,"Hours_Sleep":7,"Calories_Consumed":2000,'
                         '"Exercise_Calories_Burned":500,"Date":"2018-01-01"}')
    assert out[2] == (None, "missing_field")
    assert out[3] == (None, "bad_value")
