"""Removing passages that stand earlier in the corpus, by relative Lempel-Ziv parsing.

A document is written as *factors*: stretches copied from an earlier place,
each as long as its source allows. The reference they are copied from is all
earlier text. It is indexed in blocks, and a window of words can only be
found in the one block that its rarest phrase names, so every document is
looked up in every block that could hold a part of it, and in no other:

1. each task cuts its documents into runs of windows that share a phrase. A
   run that stands earlier among the task's own documents is a factor already;
2. the other runs go to the block of their phrase, where they meet those of
   all documents in order, and each window finds its first place;
3. a document's finds are joined to factors and the words under them go.
   Windows that cross the boundary of two factors were looked up themselves,
   so none is missed or taken for granted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.sources.tables import read_table

#: Words of the phrase that names a window's block.
PHRASE_WORDS = 6
#: Words that a task indexes at a time.
_PART_WORDS = 1 << 19
#: Bytes kept of a window's hash. Only windows that share a phrase are compared by them.
_HASH_BYTES = 5
_ODD = 0x9E3779B97F4A7C15
_NO_ID = np.iinfo(np.int64).min
_RUN = "phrase long, id long, place long, n int, hashes binary, source_id long, source_place long"
_FIND = "id long, place long, n int, source_id long, source_place long"
_FACTORS = "array<struct<start: int, length: int, source_id: bigint, source_start: int>>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def phrase_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` consecutive word hashes."""
    done, taken, part, width = None, 0, words, 1
    while True:
        scale = np.uint64(pow(_ODD, width, 1 << 64))
        if size & width:
            done = part if done is None else done[:len(part) - taken] * scale + part[taken:]
            taken += width
        if taken == size:
            return _mixed(done[:len(words) - size + 1])
        part, width = part[:-width] * scale + part[width:], 2 * width


def smallest_within(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - size + width], values[size - width:])


def _first_equal(values: np.ndarray) -> np.ndarray:
    """For each value the position of the first one equal to it."""
    order = np.argsort(values, kind="stable")
    starts = np.flatnonzero(np.r_[True, values[order[1:]] != values[order[:-1]]])
    first = np.empty(len(values), np.int64)
    first[order] = np.repeat(order[starts], np.diff(np.r_[starts, len(values)]))
    return first


def _table(ids, place, n, source_ids, source_place, **more) -> pa.RecordBatch:
    number = lambda x: pa.array(x, pa.int64(), mask=x == _NO_ID)
    columns = {"id": number(ids), "place": pa.array(place), "n": pa.array(n, pa.int32()),
               "source_id": number(source_ids), "source_place": pa.array(source_place)} | more
    names = [c.split()[0] for c in (_RUN if more else _FIND).split(", ")]
    return pa.RecordBatch.from_arrays([columns[c] for c in names], names)


def _runs_of(part: dict[tuple[int, int], np.ndarray], window: int) -> Iterator[pa.RecordBatch]:
    """The runs of ``part``, whose keys are a document's id and the place of the first of its words."""
    keys = sorted(part)
    sizes = np.array([len(part[k]) for k in keys])
    words = np.concatenate([part[k] for k in keys])
    doc = np.repeat(np.arange(len(keys)), sizes)
    ids, firsts = (np.array(v, np.int64) for v in zip(*keys, strict=True))
    place = np.arange(len(words)) + (firsts - np.r_[0, np.cumsum(sizes)[:-1]])[doc]

    at = np.flatnonzero(doc[:len(doc) - window + 1] == doc[window - 1:])
    size = min(PHRASE_WORDS, window)
    phrase = smallest_within(phrase_hashes(words, size), window - size + 1)[at]
    hashes = phrase_hashes(words, window)[at]
    doc, place, ids = doc[at], place[at], ids[doc[at]]
    first = _first_equal(hashes)
    run = np.flatnonzero(np.r_[True, (phrase[1:] != phrase[:-1]) | (doc[1:] != doc[:-1])])
    known = np.logical_and.reduceat(first != np.arange(len(first)), run)
    length = np.diff(np.r_[run, len(first)])

    sent = np.repeat(~known, length)
    data = np.ascontiguousarray(hashes[sent].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES])
    ends = np.r_[0, np.cumsum(length[~known]) * _HASH_BYTES].astype(np.int32)
    r = run[~known]
    nothing = np.full(len(r), _NO_ID)
    yield _table(ids[r], place[r], length[~known], nothing, nothing, phrase=pa.array(phrase[r].view(np.int64)),
                 hashes=pa.Array.from_buffers(pa.binary(), len(r), [None, pa.py_buffer(ends), pa.py_buffer(data)]))

    found = np.flatnonzero(~sent)
    if len(found):
        f, n = _stretches(found, first, ids, place)
        yield _table(ids[f], place[f], n, ids[first[f]], place[first[f]], phrase=pa.array(_mixed(hashes[f] + place[f].view(np.uint64)).view(np.int64)),
                     hashes=pa.nulls(len(f), pa.binary()))


def _stretches(found: np.ndarray, source: np.ndarray, ids: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows ``found`` begin to run on, in one document and one source, and for how long."""
    breaks = np.zeros(len(found) - 1, bool)
    for at in (found, source[found]):
        breaks |= (ids[at[1:]] != ids[at[:-1]]) | (place[at[1:]] != place[at[:-1]] + 1)
    starts = np.flatnonzero(np.r_[True, breaks])
    return found[starts], np.diff(np.r_[starts, len(found)])


def _index_runs(docs: DataFrame, window: int) -> DataFrame:
    """The runs of windows of ``docs`` (``id, version, text``), as factors where they repeat within a task's part."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        part, held = {}, 0
        for batch in batches:
            for i, version, text in zip(*[batch.column(c) for c in range(3)], strict=True):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                if len(words) < window:
                    continue
                key, place = i.as_py() if i.is_valid else _NO_ID, version.as_py() << 32
                for lo in range(0, len(words) - window + 1, _PART_WORDS):
                    some = words[lo:lo + _PART_WORDS + window - 1]
                    part[key, place + lo] = np.fromiter(map(xxhash.xxh64_intdigest, some), np.uint64, len(some))
                    held += len(some)
                    if held >= _PART_WORDS:
                        yield from _runs_of(part, window)
                        part, held = {}, 0
        if part:
            yield from _runs_of(part, window)

    return docs.mapInArrow(index, _RUN)


def _find_sources(runs: DataFrame) -> DataFrame:
    """Every stretch of windows that has an earlier place, with that place."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, t) for t in (np.uint64, np.int64, np.int64)]  # the last phrase's windows: hash, id, place
        last = None
        for batch in batches:
            new = batch.filter(batch.column("hashes").is_valid())
            old = batch.filter(batch.column("hashes").is_null())
            if old.num_rows:
                yield old.select([c.split()[0] for c in _FIND.split(", ")])
            if not new.num_rows:
                continue
            phrase = new.column("phrase").to_numpy()
            n = new.column("n").to_numpy()
            data = np.frombuffer(b"".join(new.column("hashes").to_pylist()), np.uint8).reshape(-1, _HASH_BYTES)
            wide = np.zeros((len(data), 8), np.uint8)
            wide[:, :_HASH_BYTES] = data
            step = np.arange(len(data)) - np.repeat(np.cumsum(n) - n, n)
            hashes = _mixed(np.repeat(phrase, n).view(np.uint64) * np.uint64(_ODD) + wide.view("<u8")[:, 0])
            ids = np.repeat(new.column("id").fill_null(_NO_ID).to_numpy(), n)
            place = np.repeat(new.column("place").to_numpy(), n) + step
            row = np.repeat(np.arange(len(n)), n)
            if last == phrase[0]:
                hashes, ids, place = (np.r_[k, x] for k, x in zip(kept, (hashes, ids, place), strict=True))
                row = np.r_[np.full(len(kept[0]), -1), row]
            first = _first_equal(hashes)
            # Copies of a row that went to two tasks meet themselves here.
            found = np.flatnonzero((row >= 0) & ((ids[first] != ids) | (place[first] != place)))
            if len(found):
                f, length = _stretches(found, first, ids, place)
                yield _table(ids[f], place[f], length, ids[first[f]], place[first[f]])
            last = phrase[-1]
            of_last = np.r_[np.full(len(row) - len(data), phrase[0]), np.repeat(phrase, n)] == last
            of_last &= first == np.arange(len(first))
            kept = [x[of_last] for x in (hashes, ids, place)]

    return runs.repartition("phrase").sortWithinPartitions("phrase", "id", "place").mapInArrow(find, _FIND)


def greedy_factors(finds: list[tuple[int, int, int, int]], window: int) -> list[tuple[int, int, int, int]]:
    """The factors ``start, length, source_id, source_start`` (in words) that cover what ``finds`` cover.

    A find is ``start, windows, source_id, source_start``. Finds that run on in
    their source are one stretch. From left to right, the next factor is the
    stretch that reaches furthest.
    """
    stretches: list[list] = []
    open_at: dict[tuple, list] = {}
    for start, n, source, source_start in sorted(finds, key=lambda f: f[0]):
        stretch = open_at.get((source, source_start - start))
        if stretch is None or start > stretch[0] + stretch[1]:
            stretch = open_at[source, source_start - start] = [start, 0, source, source_start]
            stretches.append(stretch)
        stretch[1] = max(stretch[1], start + n + window - 1 - stretch[0])
    factors, at, best, k = [], 0, None, 0
    reach = lambda s: s[0] + s[1]
    while k < len(stretches) or best and reach(best) > at:
        while k < len(stretches) and stretches[k][0] <= at:
            best = stretches[k] if best is None else max(best, stretches[k], key=reach)
            k += 1
        if best and reach(best) > at:
            factors.append(tuple(best))
            at = reach(best)
        elif k < len(stretches):
            at = stretches[k][0]
    return factors


def _without(text: str | None, factors: list[tuple]) -> tuple[str, int, int]:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    kept, at = [], 0
    for start, length, *_ in factors:
        kept += words[at:start]
        at = max(at, start + length)
    kept += words[at:]
    return b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Every row's text without the words of passages that stand earlier.

    A window is ``window`` consecutive words of one text (runs between ASCII
    white space, unchanged). All words of a window go if the same window also
    starts earlier: in a row with a smaller id or further ahead in the same
    text. Windows are judged on the given texts, not on what is left of them.

    Returns ``id_col``, ``text_col`` (the words that stay, joined by single
    spaces), ``n_words``, ``n_removed`` and ``factors``, the removed stretches
    with the place each is copied from. ``id_col`` is an integer. A null id
    comes before all others. Rows that repeat an id are taken in an order that
    their texts fix, and rows that repeat id and text as one document. Null,
    empty and short texts lose nothing.
    """
    version = F.xxhash64(F.coalesce(text_col, F.lit(""))).bitwiseAND(F.lit(0x7FFFFFFF))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), version.alias("version"), F.col(text_col).alias("text"))
    finds = _find_sources(_index_runs(rows, window))
    start = lambda place: place.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    by_doc = finds.groupBy(F.col("id").alias("found_id"), F.shiftright("place", 32).alias("found_version")).agg(F.collect_list(F.struct(
        start(F.col("place")).alias("start"), "n", "source_id", start(F.col("source_place")).alias("source_start"))).alias("finds"))

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            out = []
            for text, finds in zip(texts, found, strict=True):
                factors = [] if finds is None else greedy_factors([tuple(f.values()) for f in finds], window)
                out.append((*_without(text, factors), factors))
            yield pd.DataFrame(out, columns=["text", "n_words", "n_removed", "factors"])

    joined = rows.join(by_doc, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version")), "left")
    result = F.pandas_udf(cut, f"text string, n_words long, n_removed long, factors {_FACTORS}")
    return joined.select(F.col("id").alias("found_id"), result("text", "finds").alias("cut")).select(
        F.col("found_id").cast(docs.schema[id_col].dataType).alias(id_col), F.col("cut.text").alias(text_col),
        "cut.n_words", "cut.n_removed", "cut.factors")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words every document has and loses, and a digest of what stays."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
