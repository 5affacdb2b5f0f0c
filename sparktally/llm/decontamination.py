"""Finding benchmark passages in training texts by spaced seeds.

A seed is a pattern of word positions that looks at some words of a short
stretch and ignores the others, so that a changed word between them does not
hide a copy. The seeds of all benchmark items are matched with those of every
position of every text, and around each match the two texts are compared word
by word. Together the two masks find every stretch of 13 words in which up to
two words were replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.common import positions, stage
from sparktally.operators.common import evaluate_once
from sparktally.sources.tables import read_table

#: Word positions that each mask looks at.
MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 7, 8))
#: Words that must lie side by side, and how many of them may differ.
OVERLAP, SUBSTITUTED = 13, 2
_SPAN = 1 + max(MASKS[0])
#: Seeds of the benchmark sent to every executor at once; more are searched in further blocks.
SEEDS_PER_BLOCK = 500_000


#: A letter of a script written without spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def word_hashes(text: Column) -> Column:
    """A hash of each word (letters and digits, in lower case); in scripts written without spaces each letter is a word."""
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(F.coalesce(text, F.lit("")))
    words = F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(words: Column) -> Column:
    """The hash of ``words`` under every mask at every position where it fits, mask by mask; of fewer words, one of them all."""
    def under(k: int, mask: tuple[int, ...]) -> Column:
        return F.transform(positions(0, F.size(words) - max(mask)), lambda i: F.xxhash64(F.lit(k), *[F.get(words, i + m) for m in mask]))

    whole = F.array(F.xxhash64(F.lit(len(MASKS)), words))
    return F.when(F.size(words).between(1, _SPAN - 1), whole).otherwise(F.concat(*[under(k, mask) for k, mask in enumerate(MASKS)]))


def placed_seeds(texts: DataFrame) -> DataFrame:
    """``texts`` (with a column ``words``) once per seed, with ``seed`` and ``at``, the position it begins at.

    The seeds are a column of their own before they are unfolded: so the rows
    stay within generated code and do not copy ``words`` until one matches.
    A text without words gives one null: the optimizer would otherwise test
    for it below the projection and compute every word again for each seed.
    """
    rows = texts.withColumn("seeds", seeds(F.col("words"))).select(*texts.columns, F.posexplode_outer("seeds").alias("place", "seed"))
    at, before = F.col("place"), F.lit(0)
    for mask in MASKS[:-1]:
        before = before + F.greatest(F.size("words") - max(mask), F.lit(0))
        at = F.when(F.col("place") >= before, F.col("place") - before).otherwise(at)
    return rows.withColumn("at", at).drop("place")


def _overlaps(words: Column, item: Column, at: Column, item_at: Column) -> Column:
    """Whether a stretch around the match agrees but for the allowed substitutions."""
    length = F.least(F.size(item), F.lit(OVERLAP))
    allowed = F.when(F.size(item) < OVERLAP, 0).otherwise(SUBSTITUTED)
    shift = at - item_at
    first = F.greatest(F.lit(0), item_at + _SPAN - length, -shift)
    last = F.least(item_at, F.size(item) - length, F.size(words) - length - shift)
    same = lambda start: F.size(F.filter(positions(start, length), lambda i: F.get(words, i + shift) == F.get(item, i)))
    alike = F.exists(positions(first, last - first + 1), lambda start: same(start) >= length - allowed)
    return F.when(F.size(item) < _SPAN, words == item).otherwise(alike)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every text that holds a passage of a benchmark item, with the item.

    Returns ``id_col, item_col, first_word, last_word``: the words of the
    text between which seeds of the item were confirmed. A passage counts if
    13 words in a row agree but for at most two replaced ones. Items of 7 to
    12 words count if they occur whole and unchanged. Shorter ones are too
    common within texts to tell anything and count if they are the whole
    text. Null texts match nothing. Case and punctuation do not matter, and
    in scripts written without spaces every letter counts as a word.
    """
    items = benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("words"))
    # Each seed takes along only the words that a stretch around it can reach, so a block's size is bounded however long the items are.
    before = F.least("at", F.lit(OVERLAP - _SPAN))
    near = F.slice("words", F.col("at") - before + 1, before + OVERLAP)
    item_seeds = placed_seeds(items).filter("seed IS NOT NULL")
    item_seeds = stage(item_seeds.select("item", near.alias("item_words"), before.alias("item_at"), "seed"), "benchmark-seeds")
    blocks = max(1, math.ceil(item_seeds.count() / SEEDS_PER_BLOCK))

    placed = placed_seeds(docs.select(F.col(id_col).alias("id"), word_hashes(F.col(text_col)).alias("words")))
    found = None
    for block in range(blocks):
        part = item_seeds.filter(F.pmod("seed", F.lit(blocks)) == block) if blocks > 1 else item_seeds
        hits = evaluate_once(placed.join(F.broadcast(part), "seed"))
        hits = hits.filter(_overlaps(F.col("words"), F.col("item_words"), F.col("at"), F.col("item_at"))).select(
            "id", "item", "at", (F.col("at") + F.least(F.size("words"), F.lit(_SPAN)) - 1).alias("last"))
        found = hits if found is None else found.union(hits)
    return found.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(
        F.min("at").alias("first_word"), F.max("last").alias("last_word"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, one row per document and item."""
    return benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
