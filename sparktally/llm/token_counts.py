"""Token counts of whole texts without moving a single word between machines.

Counting takes two look-ups beside the text. A compact table of the corpus's
frequent words and their token counts is broadcast; it is bounded by
``table_words``. Words that miss it are encoded once per worker and kept in
a bounded cache there. The tokenizer library itself defines every length, so
the counts equal those of encoding the whole text.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.sources.tables import read_table

#: How the word tokenizer cuts normalized text, white space left out.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Texts for which lower() alone is the tokenizer's normalization.
_PLAIN = regex.compile(r"[\t\n\r -~¡-ɏ]*+")
#: Left to the library as a whole: special strings, and planes that Unicode versions treat differently.
_UNUSUAL = regex.compile(r"<\||[\U00020000-\U0010ffff]")
_CACHE_WORDS = 400_000


class WordCounter:
    """Counts tokens of texts with ``known`` lengths and an own cache of the rest."""

    def __init__(self, tokenizer_path: str, known: dict[str, int]):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known, self.seen = known, {}

    def encoded(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if _PLAIN.fullmatch(text):
            normal = text.lower()
        elif _UNUSUAL.search(text):
            return self.encoded([text])[0]
        else:
            normal = self.tokenizer.normalizer.normalize_str(text)
        if "<|" in text:
            return self.encoded([text])[0]
        words, known, seen = PIECES.findall(normal), self.known, self.seen
        if len(seen) > _CACHE_WORDS:
            seen.clear()
        if missed := list({w for w in words if w not in known and w not in seen}):
            seen.update(zip(missed, self.encoded(missed), strict=True))
        return sum([known[w] if w in known else seen[w] for w in words])


def frequent_words(docs: DataFrame, text_col: str = "text", table_words: int = 20_000) -> list[str]:
    """About the ``table_words`` most frequent runs of letters of the whole corpus.

    Each task keeps a sketch of fixed size, and sketches are merged 64 at a
    time, so that no task reads all of them. Which words it finds affects
    speed alone, never a count.
    """
    words = docs.select(F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("word")).filter("word != ''")
    tracked = 3 * table_words
    merged = F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch")
    sketches = words.groupBy(F.floor(F.spark_partition_id() / 64).alias("part")).agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"))
    sketches = sketches.groupBy(F.floor(F.col("part") / 64).alias("part")).agg(merged)
    # By a key, even here: without one, a partition without words would send on an empty sketch, which Spark cannot write.
    top = sketches.groupBy(F.lit("all")).agg(merged).select(F.expr(f"approx_top_k_estimate(sketch, {table_words})").alias("top"))
    return [r["item"] for r in top.select(F.inline("top")).select("item").collect()]


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 table_words: int = 20_000) -> DataFrame:
    """``id_col, n_bytes, n_tokens`` of every row of ``docs``.

    ``tokenizer_path`` must be readable on every executor. Null and empty
    texts have no bytes and no tokens; repeated rows are counted row by row.
    """
    counter = WordCounter(tokenizer_path, {})
    words = [w for w in frequent_words(docs, text_col, table_words) if PIECES.fullmatch(unicodedata.normalize("NFC", w))]
    table = docs.sparkSession.sparkContext.broadcast(dict(zip(words, counter.encoded(words), strict=True)))

    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = WordCounter(tokenizer_path, table.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    n_tokens = F.pandas_udf(lengths, "long")
    return docs.select(
        F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens(F.col(text_col)).alias("n_tokens"),
    )


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(read_table(spark, tables_dir, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
