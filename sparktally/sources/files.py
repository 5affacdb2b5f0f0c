"""File sources for batch and streaming reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.functions.fields import strip_bom
from sparktally.session import new_work_dir

#: Schema of a line table: one row per line of a source file.
LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


#: For ``maxFileAge``: also take files that land with an old modification time.
ANY_AGE = "36500d"


def _text_lines(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        strip_bom(F.col("value")).alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, line`` from ``path, block, line`` as the text readers return them.

    ``block`` is where the part of the file that holds the line begins. Lines
    are written once with running numbers, which have no gaps within a block;
    what lies before each block is summed over the small table of blocks, so
    a large file is never read or sorted by one task.
    """
    spark = lines.sparkSession
    work = new_work_dir(spark, "text-lines")
    lines.select("path", "block", F.monotonically_increasing_id().alias("id"), "line").write.parquet(work)
    written = spark.read.schema("path string, block long, id long, line string").parquet(work)
    blocks = written.groupBy("path", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = blocks.select("path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return written.join(shift, ["path", "block"]).select("path", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def read_text_lines(spark: SparkSession, glob: str) -> DataFrame:
    """One row per line of the files matching ``glob``: ``path, line_no, line``.

    Spark's text reader splits at ``\\n``, ``\\r\\n`` and a lone ``\\r``; a
    leading byte-order mark is removed.
    """
    return number_lines(_text_lines(spark.read.text(glob)))


def read_csv_records(spark: SparkSession, glob: str) -> DataFrame:
    """One row per record of the CSV files matching ``glob``: ``path, line_no, line``.

    A record ends at a line break outside double quotes, so its ``line`` may
    hold several; ``line_no`` counts records. Everything else is left as it
    is, but for a leading byte-order mark and the carriage return of a
    record's own line break.

    A large file is read in parts. Whether a part begins within quotes, and
    with which record, follows from the number of quotes in all parts before
    it. Each part therefore counts its records for either case, and the small
    table of parts tells which case holds.
    """
    part = Window.partitionBy("path", "block").orderBy("id")
    before, upto = part.rowsBetween(Window.unboundedPreceding, -1), part.rowsBetween(Window.unboundedPreceding, 0)
    # Quotes need no decoding, and splitting at line feeds alone keeps carriage returns.
    lines = spark.read.option("lineSep", "\n").text(glob).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    counted = lines.withColumn("quotes", quotes.cast("long")).withColumn("odd", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    work = new_work_dir(spark, "csv-lines")
    counted.select("*", *[F.count_if(F.col("odd") == p).over(upto).alias(f"begun{p}") for p in (0, 1)]).write.parquet(work)
    written = spark.read.parquet(work)

    parts = written.groupBy("path", "block").agg(F.sum("quotes").alias("quotes"), F.max("begun0").alias("begun0"), F.max("begun1").alias("begun1"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = parts.withColumn("within", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("within") == 0, F.col("begun0")).otherwise(F.col("begun1"))
    known = within.select("path", "block", "within", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("earlier"))
    numbered = written.join(known, ["path", "block"]).select("path", (F.col("earlier") + begun).alias("line_no"), F.struct("block", "id", "line").alias("part"))
    record = F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["line"]), "\n")
    return numbered.groupBy("path", "line_no").agg(F.regexp_replace(F.when(F.col("line_no") == 1, strip_bom(record)).otherwise(record), r"\r\z", "").alias("line"))


def watch_text_files(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of new text files in ``folder``: ``path, block, line``.

    The jobs that report single lines number them with :func:`number_lines`
    batch by batch; a file always arrives whole.

    New files are found at every trigger (run the query with
    ``trigger(processingTime="10 seconds")`` to poll every 10 s); the
    checkpoint remembers which files were read, so none is read twice.
    """
    reader = spark.readStream.format("text").option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _text_lines(reader.load(folder))


def watch_line_files(
    spark: SparkSession, folder: str, schema: T.StructType = LINE_SCHEMA, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream new line-table Parquet files (``path, line_no, line, ...``)
    landing in ``folder``; every file's rows arrive in one micro-batch."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
