"""Reports on members against plain Python versions, and loads from CSV files."""

import datetime as dt
import glob
import os
import re
import statistics
from collections import defaultdict

import pytest

from sparktally.operators import csvload as C
from sparktally.plans import fitness, game
from sparktally.sources.files import read_text_lines, watch_text_files
from sparktally.streaming.fitness import append_member_activity, publish_member_messages


def _day(text):
    for form, pattern in (("%Y-%m-%d", r"\d{4}-\d{1,2}-\d{1,2}"), ("%m/%d/%Y", r"\d\d/\d\d/\d{4}")):
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return dt.datetime.strptime(text, form).date()
            except ValueError:
                return None


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_daily_measurements(spark, request, dataset, tmp_path):
    tables = request.getfixturevalue(dataset)
    control, groups, unusable = "".join(map(chr, range(33))), defaultdict(list), 0
    for r in fitness.load_coded_values(spark, tables).collect():
        value, day = (r.Value or "").strip(control), _day((r.Date or "").strip(control))
        if r.ID and r.Code and day and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value):
            groups[r.ID, r.Code, day].append(float(value))
        else:
            unusable += 1
    fitness.run_daily_measurements(spark, tables, str(tmp_path / "days"), str(tmp_path / "rejects"))
    rows = spark.read.parquet(str(tmp_path / "days")).collect()
    assert {tuple(r)[:6] for r in rows} == {(*k, len(v), min(v), max(v)) for k, v in groups.items()} and len(rows) == len(groups)
    assert all(r.mean_value == pytest.approx(sum(v := groups[r.ID, r.Code, r.Date]) / len(v)) for r in rows)
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == unusable > 0


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_measurement_correlations(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    active = {(f"M{r.Member_ID}", r.Date): (r.Hours_Sleep, r.Calories_Consumed, r.Exercise_Calories_Burned)
              for r in fitness.member_activity_daily(spark, tables).collect()}
    pairs = defaultdict(list)
    for r in fitness.daily_measurements(spark, tables).collect():
        if (r.ID, r.Date) in active:
            pairs[r.Code].append((r.mean_value, *active[r.ID, r.Date]))

    def pearson(rows, i):
        x, y = zip(*[(r[0], r[i]) for r in rows if r[i] is not None] or [(0, 0)], strict=True)
        return statistics.correlation(x, y) if len(set(x)) > 1 and len(set(y)) > 1 else None

    got = {r.Code: tuple(r)[1:] for r in fitness.measurement_correlations(spark, tables).collect()}
    assert got.keys() == pairs.keys() and got
    for code, (days, *found) in got.items():
        assert days == len(pairs[code])
        for i, r in enumerate(found, 1):
            want = pearson(pairs[code], i)
            assert r == want or r == pytest.approx(want, abs=1e-9)


def test_measures_that_never_vary_have_no_correlation_and_no_alert(spark, tmp_path):
    # Members and readings are made up for the test.
    row = "{},Ann,Lee,F,1980-1-5,160,60,{},2000,{},2021-01-{:02}"
    active = [("a.csv", i, row.format(1, 5 + i, "" if i == 2 else i, i), dt.datetime(2021, 2, 1)) for i in range(1, 5)]
    readings = [("HR", "0.1", 1), ("HR", "0.1", 1), ("HR", "0.1", 1), ("HR", "0.1", 2), ("HR", "0.1", 3), ("BP", "1", 1), ("BP", "2", 2), ("BP", "4", 3), ("UP", "7", 1)]
    readings += [("FAR", "5", 9)] * 20 + [("FAR", "90", 9)] * 2
    coded = [("c.csv", i, f"M1,{code},{value},2021-01-{day:02}") for i, (code, value, day) in enumerate(readings)]
    spark.createDataFrame(active, "path string, line_no long, line string, arrived_at timestamp").write.parquet(str(tmp_path / "activity_lines.parquet"))
    spark.createDataFrame(coded, "path string, line_no long, line string").write.parquet(str(tmp_path / "coded_lines.parquet"))
    got = {r.Code: tuple(r)[1:] for r in fitness.measurement_correlations(spark, str(tmp_path)).collect()}
    assert got["HR"] == (3, None, None, None) and got["UP"] == (1, None, None, None)
    assert got["BP"] == (3, pytest.approx(0.981980506), None, pytest.approx(1))
    alerts = fitness.unusual_measurements(spark, str(tmp_path)).collect()
    assert [(r.Code, r.value) for r in alerts] == [("FAR", 90.0)] * 2


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_member_guideline_comparison(spark, request, dataset):
    tables = request.getfixturevalue(dataset)

    def guide(name, spec):
        rows = C.classify_lines(spark.read.parquet(f"{tables}/{name}.parquet"), spec).where("line_kind = 'loaded'").collect()
        return sorted((r for r in rows if None not in [r[c] for c in spec.names]), key=lambda r: (r.path.encode(), r.line_no))

    sleep, calories = guide("sleep_guide_lines", C.SLEEP_GUIDE), guide("calorie_guide_lines", C.CALORIE_GUIDE)
    want = set()
    for r in fitness.member_activity_daily(spark, tables).collect():
        age, born = None, r.Birth_Date
        if born:
            age = r.Date.year - born.year - ((r.Date.month, r.Date.day) < (born.month, born.day))
        fits = [g for g in sleep if age is not None and g.Min_Age <= age <= g.Max_Age]
        s = (fits[0].Min_Sleep_Hours_Per_Day, fits[0].Max_Sleep_Hours_Per_Day) if fits else (None,) * 2
        fits = [g for g in calories if age is not None and g.Min_Age <= age <= g.Max_Age and g.Gender == {"F": "Female", "M": "Male"}.get(r.Gender)]
        c = (fits[0].Sedentary, fits[0].Moderately_Active, fits[0].Active) if fits else (None,) * 3
        want.add((r.Member_ID, r.Date, age, r.Hours_Sleep, *s, r.Calories_Consumed, *c))
    got = [tuple(r) for r in fitness.member_guideline_comparison(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want and any(None not in r for r in got)


def test_hourly_team_report_has_three_files_a_window(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    for _ in range(2):
        game.run_hourly_team_report(spark, sf001, out)
    want = {(r.file_set, r.line) for r in game.hourly_team_report(spark, sf001).collect()}
    rows = spark.read.text(out).selectExpr("value", "shard", "CAST(window AS STRING) AS window").collect()
    assert {(r.window, r.value) for r in rows} == want and len(rows) == len(want)
    assert {r.shard for r in rows} == {0, 1, 2}
    totals = {f"team: {r.team}, total_score: {r.total_score}, window_start: {r.window_start}" for r in game.hourly_team_scores(spark, sf001).collect()}
    assert {line for _, line in want} == totals
    assert all(line.endswith("window_start: " + name[:23]) and name[23] == "-" for name, line in want)
    assert all(len(glob.glob(f"{d}/part-*")) == 1 for d in glob.glob(f"{out}/window=*/shard=*"))


@pytest.fixture
def csv_folder(tmp_path):
    # Members and their days are made up for the test.
    header, row = C.MEMBER_ACTIVITY.header, "{},Ann,Lee,F,1980-1-5,160,60,7,2000,500,2021-01-{:02}"
    folder = tmp_path / "incoming"
    folder.mkdir()
    files = {
        "a.csv": ["﻿" + header, *[row.format(1, d) for d in range(1, 29)], header, row.format(2, 1), "x,Ann", ""],
        "b.csv": [row.format(3, 1), row.format(3, 2) + ",more"],
    }
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
        os.utime(folder / name, (1_000_000_000, 1_000_000_000))
    return str(folder), {("a.csv", 31 + 1, "x,Ann"), ("b.csv", 2, files["b.csv"][1])}


def _rejects(spark, path):
    return {(os.path.basename(r.path), r.line_no, r.line) for r in spark.read.parquet(path).collect()}


def test_csv_files_load_with_their_line_numbers(spark, csv_folder, tmp_path):
    folder, rejects = csv_folder
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        lines = read_text_lines(spark, folder + "/*.csv")
        counts = fitness.run_load(spark, lines, C.MEMBER_ACTIVITY, str(tmp_path / "members"), str(tmp_path / "rejects"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert (counts["lines_read"], counts["rows_loaded"], counts["lines_rejected"]) == (35, 30, 2)
    assert spark.read.parquet(str(tmp_path / "members")).count() == 30
    assert _rejects(spark, str(tmp_path / "rejects")) == rejects


@pytest.mark.parametrize("job", [append_member_activity, publish_member_messages])
def test_new_csv_files_stream_once_across_restarts(spark, csv_folder, tmp_path, job):
    folder, rejects = csv_folder
    first = 30
    if job is publish_member_messages:  # messages leave extra fields out instead of rejecting the line
        first, rejects = 31, {r for r in rejects if r[0] == "a.csv"}
    out, bad, checkpoint = (str(tmp_path / d) for d in ("out", "bad", "checkpoint"))

    def run():
        query = job(watch_text_files(spark, folder), out, bad, checkpoint, {"availableNow": True})
        assert query.awaitTermination(120)
        return (spark.read.parquet(out) if job is append_member_activity else spark.read.text(out)).count()

    assert run() == first
    with open(folder + "/c.csv", "w") as f:
        f.write("4,Ann,Lee,F,1980-1-5,160,60,7,2000,500,2021-01-01\n")
    assert run() == first + 1 == run()
    assert _rejects(spark, bad) == rejects


def test_lookup_loads_write_their_tables(spark, odd, tmp_path):
    jobs = {fitness.run_load_coded_values: fitness.load_coded_values, fitness.run_load_calorie_lookup: fitness.load_calorie_lookup_glob,
            fitness.run_load_sleep_lookup: fitness.load_sleep_lookup}
    for i, (job, rows) in enumerate(jobs.items()):
        target, quarantine = str(tmp_path / f"table{i}"), str(tmp_path / f"rejects{i}")
        counts = job(spark, odd, target, quarantine)
        written, want = spark.read.parquet(target), rows(spark, odd)
        assert written.exceptAll(want).count() == want.exceptAll(written).count() == 0
        assert spark.read.parquet(quarantine).count() == counts["lines_rejected"]
