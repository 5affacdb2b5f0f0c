"""Every job that writes its result, read back."""

from pyspark.sql import functions as F

from sparktally.plans import fitness, game, words
from tests.compare import rows_of_spark


def same(a, b):
    assert rows_of_spark(a, b.columns) == rows_of_spark(b, b.columns) and a.count()


def text_of(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_load_game_events(spark, odd, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS jobs")
    counts = game.run_load_game_events(spark, odd, "jobs.events", str(tmp_path / "rejects"))
    same(spark.table("jobs.events"), game.load_game_events(spark, odd))
    same(spark.read.parquet(str(tmp_path / "rejects")), game.game_parse_rejects(spark, odd))
    assert counts["lines_read"] == counts["events"] + counts["parse_errors"] and counts["events"] == spark.table("jobs.events").count()
    spark.sql("DROP TABLE jobs.events")


def test_score_reports(spark, odd, tmp_path):
    errors = game.run_user_scores(spark, odd, str(tmp_path / "users"))["parse_errors"]
    assert errors == game.game_parse_rejects(spark, odd).count()
    assert text_of(spark, str(tmp_path / "users")) == sorted(f"user: {r.user}, total_score: {r.total_score}" for r in game.user_scores(spark, odd).collect())
    game.run_hourly_team_scores(spark, odd, str(tmp_path / "hours"), start="2024-03-05-00-00")
    assert text_of(spark, str(tmp_path / "hours")) == sorted(
        f"team: {r.team}, total_score: {r.total_score}, window_start: {r.window_start}" for r in game.hourly_team_scores(spark, odd, start="2024-03-05-00-00").collect())


def test_word_reports(spark, odd, tmp_path):
    line = F.concat("word", F.lit(": "), "count").alias("value")
    words.run_word_count(spark, odd, str(tmp_path / "words"))
    assert text_of(spark, str(tmp_path / "words")) == sorted(r.value for r in words.word_count(spark, odd).select(line).collect())
    expected = [tuple(r) for r in words.filtered_word_count(spark, odd).collect()]
    assert words.run_filtered_word_count(spark, odd, expected=expected) == words.word_match_stats(spark, odd).first().asDict()


def test_member_jobs(spark, odd, tmp_path):
    out = lambda name: str(tmp_path / name)
    fitness.run_load_member_activity(spark, odd, out("members"), out("rejects"))
    same(spark.read.parquet(out("members")), fitness.load_member_activity(spark, odd))
    same(spark.read.parquet(out("rejects")), fitness.member_activity_rejects(spark, odd))
    fitness.run_member_activity_daily(spark, odd, out("daily"))
    same(spark.read.parquet(out("daily")), fitness.member_activity_daily(spark, odd))
    fitness.run_member_lines_to_json(spark, odd, out("json"), out("bad"))
    assert text_of(spark, out("json")) == sorted(r.value for r in fitness.member_lines_to_json(spark, odd).collect())
