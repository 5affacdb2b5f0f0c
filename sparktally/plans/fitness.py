"""Fitness ingest: member activity, coded values and guide lookups.

Each loader reads a line table, skips header and empty lines, splits and
types the rest, and keeps rejected lines apart with the reason. The result
functions return the typed rows; the ``run_*`` jobs also write the target
table (overwritten), the quarantine and the load counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparktally.operators import csvload as C
from sparktally.operators import members as M
from sparktally.operators.jsonconv import csv_records_to_json, member_line_to_json, split_csv_fields
from sparktally.session import new_work_dir
from sparktally.sinks.jsonfiles import write_json_arrays
from sparktally.sinks.tables import write_table_checked, write_table_overwrite, read_target
from sparktally.sources.files import read_csv_records
from sparktally.sources.tables import read_line_table

ACTIVITY_LINES = "activity_lines"
CODED_LINES = "coded_lines"
CALORIE_GUIDE_LINES = "calorie_guide_lines"
SLEEP_GUIDE_LINES = "sleep_guide_lines"
#: Default file of the single-file calorie load, and pattern of the multi-file one.
DEFAULT_CALORIE_FILE = "fitness/guides/calories_part_a.csv"
DEFAULT_CALORIE_PATTERN = "fitness/guides/calories_*.csv"


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, ACTIVITY_LINES)


def load_member_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed member activity rows (11 columns) of every line that loads."""
    return C.load_rows(_activity(spark, tables_dir), C.MEMBER_ACTIVITY)


def member_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One loaded row per member and day: the one that arrived last.

    Of rows that share ``Member_ID`` and ``Date`` the one with the latest
    arrival, then the greatest path and line number is taken as a whole.
    """
    loaded = C.classify_lines(_activity(spark, tables_dir), C.MEMBER_ACTIVITY).where(F.col("line_kind") == C.LOADED)
    row = F.struct(*C.MEMBER_ACTIVITY.names)
    last = loaded.dropna(subset=["Member_ID", "Date"]).groupBy("Member_ID", "Date").agg(
        F.max_by(row, F.struct("arrived_at", "path", "line_no")).alias("row"))
    return last.select("row.*")


def run_member_activity_daily(spark: SparkSession, tables_dir: str, target: str) -> None:
    """Write :func:`member_activity_daily` to ``target``, replacing its contents."""
    write_table_overwrite(member_activity_daily(spark, tables_dir), target)


def member_activity_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected member lines: ``path, line_no, line, reason, bad_column``."""
    return C.rejected_lines(_activity(spark, tables_dir), C.MEMBER_ACTIVITY)


def member_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines read, headers, empty lines, loaded rows and rejects."""
    return C.load_counts(_activity(spark, tables_dir), C.MEMBER_ACTIVITY)


def run_load(
    spark: SparkSession, lines: DataFrame, spec: C.CsvSpec, target: str, quarantine: str | None = None,
    checked: bool = False,
) -> dict:
    """Load ``lines`` into ``target`` (replacing it) and the rejects into
    ``quarantine``; return the lines read and rows loaded.

    The lines are classified once and kept on disk; both writes read that.
    """
    obs = Observation("load")
    classified = C.classify_lines(lines, spec).observe(
        obs,
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("line_kind") == C.LOADED).alias("rows_loaded"),
        F.count_if(F.col("line_kind") == C.REJECTED).alias("lines_rejected"),
    )
    stage = new_work_dir(spark, "load-stage")
    classified.where(F.col("line_kind").isin(C.LOADED, C.REJECTED)).write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    rows = staged.where(F.col("line_kind") == C.LOADED).select(*spec.names)
    if checked:
        write_table_checked(spark, rows, target, spec.schema)
    else:
        write_table_overwrite(rows, target)
    if quarantine:
        write_table_overwrite(
            staged.where(F.col("line_kind") == C.REJECTED).select("path", "line_no", "line", "reason", "bad_column"),
            quarantine,
        )
    return dict(obs.get)


def run_load_member_activity(spark: SparkSession, tables_dir: str, target: str, quarantine: str | None = None) -> dict:
    return run_load(spark, _activity(spark, tables_dir), C.MEMBER_ACTIVITY, target, quarantine)


def load_member_activity_checked(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load member activity into ``target`` (a catalog name or folder),
    refusing an existing target whose schema differs; return the table.

    Without ``target``, a new folder under the checkpoint root is used.
    """
    target = target or new_work_dir(spark, "member_activity")
    run_load(spark, _activity(spark, tables_dir), C.MEMBER_ACTIVITY, target, checked=True)
    return read_target(spark, target)


def load_coded_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded measurements as four text columns ``ID, Code, Value, Date``."""
    return C.load_rows(read_line_table(spark, tables_dir, CODED_LINES), C.CODED_VALUES)


def load_calorie_lookup(spark: SparkSession, tables_dir: str, path: str = DEFAULT_CALORIE_FILE) -> DataFrame:
    """The calorie guide rows of one file."""
    lines = read_line_table(spark, tables_dir, CALORIE_GUIDE_LINES).where(F.col("path") == path)
    return C.load_rows(lines, C.CALORIE_GUIDE)


def load_calorie_lookup_glob(
    spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_CALORIE_PATTERN
) -> DataFrame:
    """The calorie guide rows of every file matching ``pattern``."""
    lines = C.matching_paths(read_line_table(spark, tables_dir, CALORIE_GUIDE_LINES), pattern)
    return C.load_rows(lines, C.CALORIE_GUIDE)


def load_sleep_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sleep guide rows."""
    return C.load_rows(read_line_table(spark, tables_dir, SLEEP_GUIDE_LINES), C.SLEEP_GUIDE)


def run_load_coded_values(spark: SparkSession, tables_dir: str, target: str, quarantine: str | None = None) -> dict:
    """Write the coded measurements to ``target``; see :func:`run_load`."""
    return run_load(spark, read_line_table(spark, tables_dir, CODED_LINES), C.CODED_VALUES, target, quarantine)


def run_load_calorie_lookup(
    spark: SparkSession, tables_dir: str, target: str, quarantine: str | None = None, pattern: str = DEFAULT_CALORIE_PATTERN
) -> dict:
    """Write the calorie guide rows of the files matching ``pattern`` (one path, or a glob) to ``target``."""
    lines = C.matching_paths(read_line_table(spark, tables_dir, CALORIE_GUIDE_LINES), pattern)
    return run_load(spark, lines, C.CALORIE_GUIDE, target, quarantine)


def run_load_sleep_lookup(spark: SparkSession, tables_dir: str, target: str, quarantine: str | None = None) -> dict:
    """Write the sleep guide rows to ``target``."""
    return run_load(spark, read_line_table(spark, tables_dir, SLEEP_GUIDE_LINES), C.SLEEP_GUIDE, target, quarantine)


def daily_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, minimum, maximum and mean per member code, measure and day."""
    return M.daily_summary(M.with_readings(load_coded_values(spark, tables_dir)))


def run_daily_measurements(spark: SparkSession, tables_dir: str, target: str, quarantine: str) -> None:
    """Write :func:`daily_measurements` to ``target`` and the rows that are no usable reading to ``quarantine``."""
    readings = M.with_readings(load_coded_values(spark, tables_dir))
    write_table_overwrite(M.daily_summary(readings), target)
    write_table_overwrite(readings.where(F.col("day").isNull()).select(*C.CODED_VALUES.names), quarantine)


def unusual_measurements(spark: SparkSession, tables_dir: str, k: float = 3) -> DataFrame:
    """Alerts: readings more than ``k`` standard deviations from what is usual for that member and measure:
    ``ID, Code, Date, value, mean_value, stddev_value``."""
    return M.unusual_readings(M.with_readings(load_coded_values(spark, tables_dir)), k)


def measurement_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each measure goes along with sleep, calories and exercise on the same day:
    ``Code, days, sleep_correlation, calories_correlation, exercise_correlation``.

    Measures name a member by ``M`` and the member's number. Days without
    either side are left out.
    """
    # The mean of equal readings is that reading, without rounding.
    mean = F.when(F.col("min_value") == F.col("max_value"), F.col("min_value")).otherwise(F.col("mean_value"))
    measured = daily_measurements(spark, tables_dir).select("ID", "Code", "Date", mean.alias("measure"))
    activity = {"sleep": "Hours_Sleep", "calories": "Calories_Consumed", "exercise": "Exercise_Calories_Burned"}
    days = member_activity_daily(spark, tables_dir).select(
        F.concat(F.lit("M"), F.col("Member_ID").cast("string")).alias("ID"), "Date", *[F.col(c).cast("double").alias(name) for name, c in activity.items()])
    return measured.join(days, ["ID", "Date"]).groupBy("Code").agg(
        F.count(F.lit(1)).alias("days"), *[M.correlation("measure", name).alias(f"{name}_correlation") for name in activity])


def member_guideline_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every member ate and slept each day beside the guides for their age and gender.

    The guide columns are null where no guide row fits.
    """
    def guide(table: str, spec: C.CsvSpec) -> DataFrame:
        rows = C.classify_lines(read_line_table(spark, tables_dir, table), spec)
        return rows.where(F.col("line_kind") == C.LOADED).dropna(subset=spec.names)

    sleep = ["Min_Sleep_Hours_Per_Day", "Max_Sleep_Hours_Per_Day"]
    calories = ["Sedentary", "Moderately_Active", "Active"]
    sleep_guide = M.guide_by_age(guide(SLEEP_GUIDE_LINES, C.SLEEP_GUIDE), sleep)
    calorie_rows = C.matching_paths(guide(CALORIE_GUIDE_LINES, C.CALORIE_GUIDE), DEFAULT_CALORIE_PATTERN)
    calorie_guide = M.guide_by_age(calorie_rows.withColumnRenamed("Gender", "guide_gender"), calories, ("guide_gender",))
    gender = F.when(F.col("Gender") == "F", "Female").when(F.col("Gender") == "M", "Male")
    days = member_activity_daily(spark, tables_dir).select(
        "Member_ID", "Date", M.age_on(F.col("Date"), F.col("Birth_Date")).alias("age"), gender.alias("guide_gender"),
        "Hours_Sleep", "Calories_Consumed",
    )
    return days.join(sleep_guide, "age", "left").join(calorie_guide, ["guide_gender", "age"], "left").select(
        "Member_ID", "Date", "age", "Hours_Sleep", *sleep, "Calories_Consumed", *calories)


def member_lines_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact JSON of every member data line: ``path, line_no, value``."""
    conv = member_line_to_json(_activity(spark, tables_dir))
    return conv.where(F.col("value").isNotNull()).select("path", "line_no", "value")


def run_member_lines_to_json(spark: SparkSession, tables_dir: str, output: str, quarantine: str) -> None:
    """Write the JSON lines as text files and the rejected lines as a table."""
    stage = new_work_dir(spark, "json-stage")
    member_line_to_json(_activity(spark, tables_dir)).where(
        F.col("value").isNotNull() | F.col("reason").isNotNull()
    ).write.parquet(stage)
    staged = spark.read.parquet(stage)
    staged.where(F.col("value").isNotNull()).select("value").write.mode("overwrite").text(output)
    write_table_overwrite(staged.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason"), quarantine)


def convert_csv_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every activity file as a JSON object named by the
    file's first line: ``path, line_no, json``."""
    recs = csv_records_to_json(_activity(spark, tables_dir))
    return recs.where(F.col("json").isNotNull()).select("path", "line_no", "json")


def run_convert_csv_to_json(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write every record of every activity file with :func:`write_json_objects`."""
    write_json_objects(_activity(spark, tables_dir), output)


def convert_csv_file(spark: SparkSession, glob: str, output: str) -> DataFrame:
    """Write the records of CSV files with one header as JSON, see :func:`write_json_objects`.

    Quoted fields may hold commas, doubled quotes and line breaks. Returns the
    records as a table of text columns named by the header; missing fields are
    null.
    """
    records = write_json_objects(read_csv_records(spark, glob), output)
    header = records.select("names").first()
    return records.where("reason IS NULL").select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(header["names"] if header else [])])


def write_json_objects(lines: DataFrame, output: str) -> DataFrame:
    """Write CSV records, named by their file's first, to ``output/lines`` (JSON
    lines), ``output/arrays`` (one pretty JSON array per file, in order) and
    ``output/rejected`` (records with more fields than names).

    Returns the parsed records, see :func:`~sparktally.operators.jsonconv.csv_records_to_json`.
    """
    work = new_work_dir(lines.sparkSession, "json-records")
    csv_records_to_json(lines).write.parquet(work)
    recs = lines.sparkSession.read.parquet(work)
    good = recs.where(F.col("json").isNotNull())
    good.select("json").write.mode("overwrite").text(f"{output}/lines")
    write_json_arrays(good, f"{output}/arrays")
    write_table_overwrite(recs.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason"), f"{output}/rejected")
    return recs
