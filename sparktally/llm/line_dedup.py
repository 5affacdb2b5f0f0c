"""Removing lines that many documents share.

What is known about lines lives in *runs*: sorted files of line hashes with
the number of documents that hold the line. A batch of documents is counted,
matched against the runs to leave out lines that are common already, and
added as a run of its own; whenever a level has collected ``fanout`` runs
they are merged into one run of the next level. New batches thus cost in
proportion to themselves, not to all that came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sparktally.llm.common import WHITE_SPACE, ascii_lower, stage
from sparktally.sources.tables import read_table


class LineRuns:
    """Levelled sorted runs ``line_hash, n_docs``.

    ``runs`` lists ``(level, table)`` and may be handed to a later session's
    instance to go on with the same index. ``common_at`` is the number of
    documents from which a line counts as common.
    """

    def __init__(self, spark: SparkSession, common_at: int, fanout: int = 4, runs: list[tuple[int, DataFrame]] | None = None):
        self.spark, self.common_at, self.fanout, self.runs = spark, common_at, fanout, list(runs or [])

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = self.spark.createDataFrame([], "line_hash long, n_docs long")
        for run in runs:
            rows = rows.unionByName(run)
        return rows.groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"))

    def _write(self, rows: DataFrame, level: int) -> None:
        self.runs.append((level, stage(rows.sortWithinPartitions("line_hash"), "line-run")))

    def common(self) -> DataFrame:
        """``line_hash`` of every line found in at least ``common_at`` documents."""
        return self._merged([r for _, r in self.runs]).filter(F.col("n_docs") >= self.common_at).select("line_hash")

    def add(self, lines: DataFrame) -> None:
        """Count a batch, given as one row ``line_hash`` per document and distinct line."""
        counted = lines.groupBy("line_hash").agg(F.count("*").alias("n_docs"))
        if self.runs:
            counted = counted.join(self.common(), "line_hash", "left_anti")
        self._write(counted, 0)
        level = 0
        while len(full := [r for at, r in self.runs if at == level]) >= self.fanout:
            self.runs = [x for x in self.runs if x[0] != level]
            level += 1
            self._write(self._merged(full), level)


def line_hashes(text: Column, min_chars: int) -> Column:
    """The hash of each line's key, null for keys under ``min_chars``.

    The key is the line without ASCII white space at its ends, A-Z in lower
    case. Hashes have 64 bits: among a billion different lines, one given
    line shares its hash with another with odds of one in 18 billion.
    """
    keys = F.transform(F.split(ascii_lower(text), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return F.transform(keys, lambda key: F.when(F.length(key) >= min_chars, F.xxhash64(key)))


@F.pandas_udf(StringType())
def _without_lines(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Texts without the lines at the given positions; null where none are given."""
    def cut(text, dropped):
        if dropped is None:
            return None
        gone = set(dropped)
        return "\n".join([line for i, line in enumerate(text.split("\n")) if i not in gone])

    for texts, dropped in batches:
        yield pd.Series([cut(t, d) for t, d in zip(texts, dropped, strict=True)], dtype="object")


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10,
                      min_chars: int = 1, batches: int = 4) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` of them hold.

    Texts are split at line feeds; a null text is one empty line. A common
    line goes from every document, however often it stands there. Lines with
    keys under ``min_chars`` code points always stay. All columns are kept,
    ``text_col`` holds the lines that stay, and ``n_lines`` and ``n_dropped``
    are added (replacing columns of that name). Each row counts as a
    document, also where rows repeat an id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = stage(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), line_hashes(text, min_chars).alias("lines"),
        F.pmod(F.xxhash64(F.col(id_col), text), F.lit(batches)).cast("int").alias("batch"),
    ), "line-hashes")

    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in range(batches):
        runs.add(hashed.filter(F.col("batch") == batch).select(F.explode(F.array_distinct("lines")).alias("line_hash")).dropna())

    lines = hashed.select("id", "text_hash", F.posexplode("lines").alias("line_no", "line_hash")).dropna(subset=["line_hash"])
    # Written out, so that the join reads both sides as they are dealt and can split a very common line over tasks.
    common = stage(runs.common(), "common-lines")
    dropped = lines.join(common, "line_hash").groupBy("id", "text_hash").agg(F.collect_set("line_no").alias("dropped"))

    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("doc"), text.alias("text"))
    joined = row.join(dropped, F.col("doc").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_hash")), "left")
    kept = joined.select(
        "row", "text", F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        _without_lines(F.when(F.col("dropped").isNotNull(), F.col("text")), F.col("dropped")).alias("cut"),
    )
    others = [F.col(f"row.`{c}`") for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    return kept.select(
        *others, F.coalesce("cut", "text").alias(text_col),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"), "n_dropped",
    )


def common_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of what stays."""
    kept = drop_common_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
