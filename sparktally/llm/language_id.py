"""Language identification by sparse logistic regression on character n-grams.

N-grams of one to three characters are hashed to buckets and weighted by
TF-IDF. A multinomial logistic regression is trained on them with the
follow-the-regularised-leader rule, whose elastic-net penalty leaves most
weights at zero, and its scores are calibrated by a temperature. Document
frequencies cover all labelled texts; only the regression itself is fitted to
a bounded sample of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.sources.tables import read_table

BUCKETS = 1 << 15
UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_PART = 1 << 20


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams and how often each occurs; none for a text without letters.

    Case, digits, punctuation and white space carry no weight: whatever lies
    between two words counts as one space.
    """
    text = _NOT_LETTERS.sub(" ", (text or "").lower())
    if not any(map(str.isalpha, text)):  # superscripts and fractions pass the pattern, but are no letters
        return np.empty(0, np.int64), np.empty(0)
    total = np.zeros(BUCKETS, np.int64)
    for lo in range(0, len(text), _PART):
        a = np.frombuffer(f" {text} "[lo:lo + _PART + 2].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        b = a[:-1] * np.uint64(0x9E3779B97F4A7C15) + a[1:]
        c = b[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + a[2:]
        for grams in (a[1:-1] * np.uint64(0x165667B19E3779F9), b[:-1] * np.uint64(0xD6E8FEB86659FD93), c * np.uint64(0xA0761D6478BD642F)):
            total += np.bincount((grams >> np.uint64(49)).astype(np.int64), minlength=BUCKETS)
    at = np.flatnonzero(total)
    return at, total[at].astype(float)


def weighted(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of unit length."""
    x = (1 + np.log(counts)) * idf[at]
    return x / np.linalg.norm(x)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts (column ``text``) with letters, and of those that hold each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                at, _ = ngram_counts(text)
                held[at] += 1
                held[BUCKETS] += len(at) > 0
        seen = np.flatnonzero(held)
        yield pd.DataFrame({"bucket": seen, "n": held[seen]})

    out = np.zeros(BUCKETS + 1)
    for r in texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return int(out[BUCKETS]), out[:BUCKETS]


@dataclass
class LanguageModel:
    """Languages, bucket weights, and the temperature that turns scores into odds."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return weighted(at, counts, self.idf) @ self.weights[at] + self.weights[BUCKETS]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability; undetermined and 0 without letters."""
        at, counts = ngram_counts(text)
        if not len(at) or not self.languages:
            return UNDETERMINED, 0.0
        odds = softmax(self.scores(at, counts) / self.temperature)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best])


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.01, epochs: int = 4) -> np.ndarray:
    """Weights (buckets and a bias, by classes) by follow-the-regularised-leader.

    ``rows`` holds the class, buckets and TF-IDF weights of each text. Every
    weight has its own learning rate, which falls with the gradients it has
    seen; it stays at zero until they outweigh ``l1``.
    """
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) > l1, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            label, at, x = rows[k]
            at, x = np.append(at, BUCKETS), np.append(x, 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[label] -= 1
            g = np.outer(x, error)
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(np.arange(BUCKETS + 1))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that fits held-back texts best.

    Their labels count as right with odds of n + 1 in n + 2, so that a sample
    without mistakes does not promise certainty.
    """
    right = (len(labels) + 1) / (len(labels) + 2)

    def loss(t: float) -> float:
        p = np.clip(softmax(scores / t)[np.arange(len(labels)), labels], 1e-12, 1 - 1e-12)
        return -(right * np.log(p) + (1 - right) * np.log(1 - p)).mean()

    return float(min(np.geomspace(0.02, 20, 121), key=loss)) if len(labels) else 1.0


def fit(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, sample_per_language: int = 500) -> LanguageModel:
    """A model of the languages in ``lang_col``, rows without a language left out.

    About ``sample_per_language`` texts of each language are brought to the
    driver as n-gram counts; a fifth of them calibrates the temperature.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    texts, held = document_frequencies(rows)
    idf = np.log((1 + texts) / (1 + held)) + 1
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS + 1, 0)))

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [ngram_counts(t) for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "at": [a.tolist() for a, _ in found], "n": [c.tolist() for _, c in found]})

    share = F.create_map(*[F.lit(v) for lang in languages for v in (lang, min(1.0, sample_per_language / sizes[lang]))])
    drawn = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < F.get(F.array(share[F.col("lang")]), F.lit(0)) * 1_000_000
    sample = rows.filter(drawn).mapInPandas(counts, "lang string, at array<int>, n array<double>").collect()
    known = [(languages.index(r["lang"]), np.array(r["at"], np.int64), np.array(r["n"])) for r in sample if r["at"]]
    known.sort(key=lambda r: (r[0], len(r[1]), r[2].sum()))
    held_back = known[::5]
    model = LanguageModel(languages, idf, train([(k, at, weighted(at, n, idf)) for i, (k, at, n) in enumerate(known) if i % 5], len(languages)))
    if held_back:
        model.temperature = calibrate(np.array([model.scores(at, n) for _, at, n in held_back]), np.array([k for k, _, _ in held_back]))
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), replacing columns of that name.

    Null texts and texts without letters are undetermined with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    found = F.pandas_udf(predict, "lang string, score double")(F.col(text_col))
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), found.alias("found")).select(
        *[F.col(f"row.`{c}`") for c in others], F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def fold(id_col: Column, folds: int = 5) -> Column:
    """A document's fold, fixed by its id."""
    return F.pmod(F.crc32(id_col.cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by a model that has seen none of fold 0 (``held_out``)."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", fold(F.col("doc_id")) == 0)
    model = fit(docs.filter("NOT held_out"), "doc_id", "text", "lang")
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
