"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was
measured and one bit per failed rule, so a stricter or looser policy, or the
effect of leaving a rule out, is a bit operation over a narrow table and
never reads a text again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.common import WHITE_SPACE, bind, positions, words_of
from sparktally.operators.common import evaluate_once
from sparktally.sources.tables import read_table

#: Characters that mark up or separate rather than say something.
SYMBOLS = "#*$%&|<>"
#: Words in a window when looking for passages that a text repeats.
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A named failure condition over the measurements; ``bit`` never changes its meaning."""

    name: str
    bit: int
    fails: str


RULES = (
    Rule("few_words", 0, "n_words < 10"),
    Rule("repeated_passages", 1, "100 * n_repeat_words > 20 * n_words"),
    Rule("symbol_heavy", 2, "100 * n_symbols > 10 * word_chars"),
    Rule("repeated_lines", 3, "n_dup_lines >= 5 AND 100 * n_dup_lines > 30 * n_text_lines"),
    Rule("short_words", 4, "word_chars < 2 * n_words"),
    Rule("long_words", 5, "word_chars > 25 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A version of the filter: a document that fails any named rule goes."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...] = RULES) -> int:
        bits = {r.name: 1 << r.bit for r in rules}
        return sum(bits[name] for name in set(self.rules))


BASE = Policy("base", ("few_words", "repeated_passages"))
STANDARD = Policy("standard-1", tuple(r.name for r in RULES))


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window occurring more than once in the text."""
    hashes = F.transform(
        positions(0, F.size(words) - (WINDOW - 1)),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
    )

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def of_sorted(rows: Column) -> Column:
        same = lambda x, j: (x["h"] == F.get(rows, j - 1)["h"]) | (x["h"] == F.get(rows, j + 1)["h"])
        starts = F.transform(F.filter(rows, lambda x, j: F.coalesce(same(x, j), F.when(j == 0, x["h"] == F.get(rows, j + 1)["h"]).otherwise(x["h"] == F.get(rows, j - 1)["h"]), F.lit(False))), lambda x: x["p"])
        return bind(F.sort_array(starts), covered)

    def of_hashes(h: Column) -> Column:
        # Most texts repeat nothing: only the others pay for sorting with positions.
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("p"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(bind(ordered, of_sorted))

    return bind(hashes, of_hashes)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with what the rules look at.

    Returns ``id_col, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_text_lines``. A null text counts as empty: all zero.
    ``n_dup_lines`` counts lines that hold a word and equal an earlier line,
    ``n_text_lines`` all lines that hold a word.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    length = lambda dropped: F.length(F.translate(text, dropped, ""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id", "text", words_of(F.col("text")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    long = lambda c, name: c.cast("long").alias(name)
    return rows.select(
        F.col("id").alias(id_col),
        long(F.size("words"), "n_words"),
        long(length(WHITE_SPACE), "word_chars"),
        long(F.length(text) - length(SYMBOLS), "n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines")), "n_dup_lines"),
        long(_repeat_words(F.col("words")), "n_repeat_words"),
        long(F.size("lines"), "n_text_lines"),
    )


def ledger(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measured`` with ``failures``: bit ``r.bit`` is set where rule ``r`` fails."""
    bits = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("long") for r in rules]
    return measured.withColumn("failures", reduce(Column.bitwiseOR, bits))


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask(rules)).cast("long")) == 0


def ablation(rows: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of ``policy`` does, from the ledger alone.

    Returns ``policy, rule, failed, failed_alone``: documents that fail the
    rule, and those that only this rule removes, which leaving it out would
    bring back. Rules without failures are listed with zeros.
    """
    mask = policy.mask(rules)
    combined = F.col("failures").bitwiseAND(F.lit(mask).cast("long"))
    combinations = rows.groupBy(combined.alias("failures")).agg(F.count("*").alias("n"))
    named = [r for r in rules if r.name in policy.rules]
    hit = lambda r: F.col("failures").bitwiseAND(F.lit(1 << r.bit).cast("long")) != 0
    sums = [F.struct(
        F.lit(r.name).alias("rule"),
        F.coalesce(F.sum(F.when(hit(r), F.col("n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("failures") == (1 << r.bit), F.col("n"))), F.lit(0)).alias("failed_alone"),
    ) for r in named]
    return combinations.agg(F.array(*sums).alias("rules")).select(F.lit(policy.version).alias("policy"), F.inline("rules"))


def filter_documents(docs: DataFrame, policy: Policy = STANDARD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with all their columns.

    The verdict is computed beside each row, so nothing is shuffled and
    repeated or null ids are judged row by row.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    judged = evaluate_once(ledger(measure(row, "row", "text")))
    return judged.filter(passes(policy)).select("row.*")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the standard policy on every document.

    ``base_failed`` tells whether a document is too short or repeats itself,
    ``kept`` whether it passes all rules.
    """
    rows = ledger(measure(read_table(spark, tables_dir, "documents")))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"), "failures",
    )
