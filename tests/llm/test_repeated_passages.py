"""Removal of repeated passages against a plain search of all windows. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from sparktally.llm import repeated_passages as rp


def plain(rows, window):
    """``n_words, n_removed, kept`` by id, from a set of all windows seen so far."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words = (text or "").encode().split()
        gone = set()
        for s in range(len(words) - window + 1):
            w = tuple(words[s:s + window])
            if w in seen:
                gone.update(range(s, s + window))
            seen.add(w)
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


def texts(rnd, n):
    """Texts that copy stretches from each other and from themselves."""
    pool, out = [], []
    for _ in range(n):
        words = []
        for _ in range(rnd.randrange(6)):
            if pool and rnd.random() < 0.6:
                source = rnd.choice(pool)
                a = rnd.randrange(len(source) + 1)
                words += source[a:a + rnd.randrange(60)]
            else:
                words += [rnd.choice(["a", "b", "wörd", "—", "x1"]) + str(rnd.randrange(9)) for _ in range(rnd.randrange(40))]
        pool.append(words)
        out.append(rnd.choice([" ", "\n", " \t"]).join(words))
    return out


@pytest.mark.parametrize(("window", "part"), [(20, 1 << 19), (20, 90), (3, 50), (7, 1 << 19)])
def test_equals_a_plain_search(spark, monkeypatch, window, part):
    monkeypatch.setattr(rp, "_PART_WORDS", part)
    rnd = random.Random(window + part)
    odd = [None, "", " \n\t", "w " * 300, "one two", "same words here " * 9, "same words here " * 9]
    rows = list(enumerate(odd + texts(rnd, 80))) + [(None, "w " * 25)]
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1, "n") for i, t in rows], "doc_id long, text string, n_words int, finds string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rp.drop_repeated_passages(docs, window=window).collect()}
    assert got == plain(rows, window)


def test_factors_name_their_source(spark):
    tale = " ".join(f"word{k}" for k in range(50))
    docs = spark.createDataFrame([(4, "first " + tale), (9, "a b c " + tale + " end"), (9, "short"), (9, "short")], "doc_id int, text string")
    rows = rp.drop_repeated_passages(docs).collect()
    assert len(rows) == 4 and rp.drop_repeated_passages(docs).schema["doc_id"].dataType.simpleString() == "int"
    copied = next(r for r in rows if r.n_removed)
    assert copied.text == "a b c end" and [tuple(f) for f in copied.factors] == [(3, 50, 4, 1)]


def test_copies_of_a_row_stay(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text)] * 6, "doc_id long, text string").repartition(6)
    assert [r.n_removed for r in rp.drop_repeated_passages(docs).collect()] == [0] * 6
    assert rp.drop_repeated_passages(docs.limit(0)).count() == 0


def test_greedy_factors_reach_furthest():
    finds = [(0, 5, 1, 0), (5, 3, 1, 5), (2, 20, 2, 7), (40, 1, 3, 0)]
    assert rp.greedy_factors(finds, 4) == [(0, 11, 1, 0), (2, 23, 2, 7), (40, 4, 3, 0)]


def test_hashes_of_phrases_depend_on_their_words_alone():
    words = np.random.default_rng(1).integers(0, 2**63, 40).astype(np.uint64)
    for size in (1, 2, 3, 7, 20, 40):
        assert (rp.phrase_hashes(words, size)[-1:] == rp.phrase_hashes(words[-size:], size)).all()
        assert (rp.smallest_within(words, size) == [words[k:k + size].min() for k in range(41 - size)]).all()
