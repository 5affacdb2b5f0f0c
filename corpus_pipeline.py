"""From raw documents to packed training sequences in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that its
predecessor kept. Its result is written before the next one starts, so a
failed run can go on from the last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.common import stage
from sparktally.llm.decontamination import benchmark_overlaps
from sparktally.llm.line_dedup import drop_common_lines
from sparktally.llm.packing import pack
from sparktally.llm.quality import filter_documents
from sparktally.llm.simhash import near_duplicates
from sparktally.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the standard quality policy."""
    return filter_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; ``n_chars`` follows the text."""
    kept = drop_common_lines(docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "doc_id", "text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return kept.select(*[(changed[c] if c in changed else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    Rows are numbered first, so that of rows that repeat an id or have none
    one stays as well; a row without an id stays only if no other has one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    rows = stage(docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row")), "numbered-documents")
    copies = near_duplicates(rows, "row", "doc.text", shingle=3, max_bits=2).filter("row != component_id").select("row.number")
    return rows.join(copies, F.col("row.number") == copies["number"], "left_anti").select("doc.*")


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; a row is told by id and text, as ids may repeat or be missing."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.struct("doc_id", F.xxhash64("text")).alias("row"))
    found = benchmark_overlaps(rows, read_table(spark, tables_dir, "benchmark"), "row", "doc.text")
    return rows.join(found.select("row").distinct(), "row", "left_anti").select("doc.*")


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All tokens of the documents in sequences of 1,024, a row per piece."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of ``documents`` in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
