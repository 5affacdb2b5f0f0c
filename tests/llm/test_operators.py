"""The text operators against plain restatements of what they compute.

All texts, pages and benchmark items here are made up for the tests.
"""

import base64
import collections
import hashlib
import itertools
import os
import pathlib
import random
import re

import numpy as np
import pytest

from sparktally.llm import decontamination, html_text, language_id, licenses, line_dedup, packing, quality, simhash, token_counts, warc
from sparktally.llm.components import connected_components

DOC = "doc_id long, text string, lang string, row string, id string"
TEXTS = [None, "", " \t\n", "one", "a b\n\nA B \nc", "x " * 5000, "Ünïcode — 世界 🙂\r\nline", "same text here", "same text here"]


def docs_df(spark, texts=TEXTS):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "r", "i") for i, t in enumerate(texts)], DOC)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


# -- quality ---------------------------------------------------------------

def test_quality_measurements(spark):
    rnd = random.Random(3)
    texts = TEXTS + ["".join(rnd.choice("ab#\n  ") for _ in range(rnd.randrange(200))) for _ in range(60)]
    got = by_id(quality.measure(docs_df(spark, texts)))
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        count = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_text_lines) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), len(lines))


def test_quality_ledger_and_ablation(spark):
    texts = ["too short", "# " * 40, "All of these words differ from each other in this long enough line."]
    docs = docs_df(spark, texts)
    kept = quality.filter_documents(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [2]
    rows = quality.ledger(quality.measure(docs))
    effect = {r.rule: (r.failed, r.failed_alone) for r in quality.ablation(rows, quality.STANDARD).collect()}
    assert effect["few_words"] == (1, 1) and effect["symbol_heavy"] == (1, 0) and effect["long_words"] == (0, 0)
    assert quality.filter_documents(docs.limit(0)).count() == 0


# -- lines -----------------------------------------------------------------

def test_common_lines_go_everywhere(spark):
    texts = TEXTS + ["  Footer line\t\nown %d\n\nFOOTER LINE" % i for i in range(4)] + ["a b"]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    held = collections.Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    got = by_id(line_dedup.drop_common_lines(docs_df(spark, texts), min_docs=3, batches=5))
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or held[key(line)] < 3]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_common_lines(docs_df(spark).limit(0)).count() == 0


def test_line_runs_are_compacted(spark):
    runs = line_dedup.LineRuns(spark, common_at=3, fanout=2)
    for _ in range(5):
        runs.add(spark.createDataFrame([(1,), (2,)], "line_hash long"))
    runs.add(spark.createDataFrame([(3,)], "line_hash long"))
    assert sorted(level for level, _ in runs.runs) == [1, 2]
    assert sorted(r.line_hash for r in runs.common().collect()) == [1, 2]


# -- near duplicates ---------------------------------------------------------

def test_components(spark):
    links = [(1, 2), (2, 3), (3, 3), (9, 7), (7, 9), (20, 5), (5, 30), (30, 31)] + [(i, i + 1) for i in range(100, 160)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 7, 9: 7, 20: 5, 5: 5, 30: 5, 31: 5} | {i: 100 for i in range(100, 161)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_join_all_close_fingerprints(spark, max_bits):
    rnd = random.Random(max_bits)
    centre = rnd.getrandbits(64)
    fps = {rnd.getrandbits(64) for _ in range(200)} | {centre ^ (1 << a) ^ (1 << b) for a, b in itertools.combinations(range(0, 64, 4), 2)}
    fps |= {f ^ (1 << rnd.randrange(64)) for f in list(fps)[:80]}
    signed = np.array(sorted(fps), dtype=np.uint64).view(np.int64).tolist()
    got = connected_components(simhash.link_fingerprints(spark.createDataFrame([(f,) for f in signed], "fp long"), max_bits))
    root = {f: f for f in signed}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(signed, 2):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    assert {f: f for f in signed} | {r.node: r.root for r in got.collect()} == root


def test_near_duplicates_of_odd_texts(spark):
    got = by_id(simhash.near_duplicates(docs_df(spark)))
    assert got[0].fingerprint == got[1].fingerprint == got[2].fingerprint == "0" * 16
    assert [got[i].component_id for i in (0, 1, 2, 7, 8)] == [0, 0, 0, 7, 7]
    assert simhash.near_duplicates(docs_df(spark).limit(0)).count() == 0


def test_thresholds_follow_the_pigeonhole_rule():
    assert simhash.allocate([[5, 9, 20], [5, 6, 17], [50, 60, 70]], 0) == [0, 1, -1]


# -- decontamination ---------------------------------------------------------

def test_benchmark_overlaps(spark):
    rnd = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rnd.choices(words, k=k))) for i, k in enumerate([3, 7, 9, 12, 13, 20, 40] * 3)] + [(90, None), (91, "")]
    texts = [None, ""]
    for k in range(150):
        item = items[k % 21][1].split()
        part = item[:] if k % 3 else item[rnd.randrange(len(item)):]
        for _ in range(rnd.randrange(4)):
            part[rnd.randrange(len(part))] = "other"
        texts.append(" ".join(rnd.choices(words, k=rnd.randrange(40)) + part).upper() + "!")

    def held(a, b):
        size, most = min(13, len(b)), 2 if len(b) >= 13 else 0
        return len(b) >= 7 and any(sum(x != y for x, y in zip(a[i:i + size], b[j:j + size])) <= most
                                   for i in range(len(a) - size + 1) for j in range(len(b) - size + 1))

    split = lambda t: re.findall(r"\w+", (t or "").lower())
    expected = {(d, i) for d, t in enumerate(texts) for i, u in items if held(split(t), split(u))}
    found = decontamination.benchmark_overlaps(docs_df(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and expected


def test_masks_find_every_allowed_pattern_of_substitutions():
    size, most = decontamination.OVERLAP, decontamination.SUBSTITUTED
    for changed in itertools.combinations(range(size), most):
        assert any(not {at + m for m in mask} & set(changed) for mask in decontamination.MASKS for at in range(size - max(mask)))


def test_short_items_and_scripts_without_spaces_are_searched(spark):
    items = [(1, "Who wrote it?"), (2, "水在标准大气压下的沸点是多少摄氏度"), (3, "น้ำเดือดที่อุณหภูมิกี่องศาเซลเซียส"), (4, "空はなぜ青い")]
    texts = ["who wrote IT", "But who wrote it?", "问题：水在标准大气压下的沸点是多少摄氏度？答案是一百。", "ถาม น้ำเดือดที่อุณหภูมิกี่องศาเซลเซียส ตอบ", "空はなぜ青い？", "今天天气很好，我们去公园散步吧，然后回家。"]
    found = decontamination.benchmark_overlaps(docs_df(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (2, 2), (3, 3), (4, 4)}
    assert next((r.first_word, r.last_word) for r in found if r.doc_id == 0) == (0, 2)


# -- licences ----------------------------------------------------------------

def test_licenses_are_stated_or_inherited(spark):
    files = [
        (1, "p/LICENSE", "Released under the MIT License."), (2, "p/a/b/x.txt", "nothing"), (3, "p/a/COPYING.md", "Licensed under CC BY-NC 4.0."),
        (4, "p/a/b/y.txt", "text\nThis work is licensed under the GNU General Public License, version 3."), (5, "q/z.txt", None),
        (6, None, ""), (7, "p/c/w.txt", "A license to thrill is not a notice we know of"), (7, "p/c/w.txt", "A license to thrill is not a notice we know of"),
    ]
    got = licenses.scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert len(got) == len(files)
    assert {r.doc_id: (r.license, r.basis, r.licensed_by) for r in got} == {
        1: ("MIT", "notice", None), 2: ("CC-BY-NC-4.0", "folder", "p/a"), 3: ("CC-BY-NC-4.0", "notice", None),
        4: ("GPL-3.0", "notice", None), 5: (None, "none", None), 6: (None, "none", None), 7: ("MIT", "folder", "p")}


def test_licenses_of_headers_and_whole_texts(spark):
    gnu = """# This file is part of Foo.
# Foo is free software; you can redistribute it and/or modify
# it under the terms of the GNU %s Public License as published by
# the Free Software Foundation; either version %s of the License, or
# (at your option) any later version.
import os"""
    full = {name: (pathlib.Path(licenses.__file__).with_name("license_texts") / f"{name}.txt").read_text() for name in licenses.TEXTS}
    cases = [
        ("Copyright (c) 2020 Foo Corp. Released under the MIT License.", "MIT"),
        ("Copyright 2021 Foo Inc. Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("// SPDX-License-Identifier: MIT\nint x;", "MIT"), ("/* SPDX-License-Identifier: (GPL-2.0-only OR Zlib) */", "(GPL-2.0 OR Zlib)"),
        ("We wrote this tool last winter for our own use, and it is now distributed under the MIT license, so take it and enjoy it.", "MIT"),
        ("You may use it under the\n * Apache License,\n * Version 2.0, or not at all", "Apache-2.0"), ("Licensed under the Apache License, Version 1.1.", None),
        (gnu % ("General", "2"), "GPL-2.0"), (gnu % ("General", "3"), "GPL-3.0"), (gnu % ("Lesser General", "2.1"), "LGPL-2.1"),
        ("Distributed under the GNU GPL v3.", "GPL-3.0"), ("Licensed under the LGPL version 2.1", "LGPL-2.1"), ("Licensed under the Foo License.", None),
        *((text, name) for name, text in full.items()),
        *(("Copyright (c) 2019, Foo\n\n" + text.replace("\n", "\n * ") + "\nint main() { return 0; }\n" * 300, name) for name, text in full.items()),
    ]
    files = [(i, f"{i}/x", text) for i, (text, _) in enumerate(cases)]
    got = by_id(licenses.scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")))
    assert [(text[:60], got[i].license) for i, (text, _) in enumerate(cases)] == [(text[:60], license) for text, license in cases]


# -- tokens ------------------------------------------------------------------

def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    texts = TEXTS + ["end <|endoftext|> of text"] + ["word " * n for n in range(1, 3000, 211)]
    rows = packing.pack(docs_df(spark, texts).repartition(3), path).toPandas()
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        pieces = rows[rows.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(pieces.token_ids), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert pieces.start.tolist() == [0, *pieces.length.cumsum().tolist()[:-1]] and set(pieces.doc_tokens) == {len(ids)}
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 1024


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    texts = TEXTS + ["It's <|endoftext|> ÀÉ é ΣΑΣ İstanbul don't 1234 ...", "nbsp here"]
    library = Tokenizer.from_file(path)
    got = by_id(token_counts.count_tokens(docs_df(spark, texts), path, table_words=5))
    for i, text in enumerate(texts):
        assert (got[i].n_bytes, got[i].n_tokens) == (len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids))


# -- languages ---------------------------------------------------------------

def test_language_identification(spark):
    rnd = random.Random(5)
    syllables = {"aa": ["ka", "lo", "mi", "ne"], "bb": ["stra", "cht", "üb", "ung"]}
    speak = lambda lang: " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(12))
    rows = [(i, speak(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)] + [(900, None, "aa"), (901, "12 %", "bb"), (902, speak("aa"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.filter("doc_id < 80 OR doc_id >= 900"), "doc_id", "text", "lang")
    got = by_id(language_id.identify(docs, model))
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score < 1 for i, _, lang in rows[80:120])
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901)] == [("und", 0.0)] * 2
    nothing = language_id.fit(docs.limit(0), "doc_id", "text", "lang")
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


# -- pages -------------------------------------------------------------------

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>if (a < b) "</p>"</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/b">Other</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, really.</p></div>%s
<aside><p>Read more, much more, of this.</p></aside><section id="comments"><p>First! What a text, friends.</p></section>
<form><label>Mail</label><input name=q></form><footer>&copy; us</footer></body></html>"""
STORY = """<h1>A &amp; B</h1><p>One  <b>bold</b>,\n long sentence, with marks &lt;here&gt;.<p>Short.</p><ul><li>first, of two<li>second, of two</ul>"""
TEXT = "A & B\nOne bold, long sentence, with marks <here>.\nShort.\nfirst, of two\nsecond, of two"


@pytest.mark.parametrize("page,text", [
    (PAGE % f"<article>{STORY}</article>", TEXT), (PAGE % f'<div class="story">{STORY}</div>', TEXT),
    (None, ""), ("", ""), ("<p", ""), ("<script>x", ""), ("plain &eacute; text", "plain é text"),
    ("<article><p>cut off in an &am", "cut off in an &am"),
])
def test_main_text(spark, page, text):
    assert html_text.main_text(page) == text


def test_main_text_is_chosen_by_scores_beside_and_within_articles():
    story = "<h1>Title</h1>" + "<p>A long sentence, with marks, of the story. And one more, as long as that.</p>" * 5
    text = "\n".join(["Title"] + ["A long sentence, with marks, of the story. And one more, as long as that."] * 5)
    cards = "".join(f'<article><h3><a href="/{i}">Card {i}</a></h3><p>Read it</p></article>' for i in range(4))
    links = "<ul>" + "<li><a href='/t'>Topic</a></li>" * 4 + "</ul>"
    assert html_text.main_text(f"<body><div>{story}</div><div>{cards}</div></body>") == text
    assert html_text.main_text(f"<body><main><div>{story}</div><div>{cards}</div></main></body>") == text
    assert html_text.main_text(f"<body><article>{links}{story}</article></body>") == text


def test_main_text_keeps_the_heading_of_a_single_paragraph():
    long = "A long sentence, with marks. " * 10
    assert html_text.main_text(f"<div><h1>Title of the story</h1><p>{long}</p></div>") == f"Title of the story\n{long.strip()}"


@pytest.mark.parametrize("name", ["has-sidebar", "layout with-comments", "sidebar", "comments"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_within_an_element_named_like_an_aside(name, tag):
    assert html_text.main_text(f'<body><div class="{name}"><{tag}>{STORY}</{tag}><div class="site-footer">All rights, as ever.</div></div></body>') == TEXT


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a b/", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 90_000)]
    pages += [(i, f"http://x/{i}", f"<html><body><p>page number {i}</p></body></html>" * 3) for i in range(10, 90)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        payload, refers = (html or "").encode(), {1: 2, 3: 4}.get(i)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", refers) if refers else ("response", None))
        assert refers or bytes(got[i].payload) == payload


def test_damaged_archives_are_refused():
    import zstandard

    good = warc.record(1, "u", b"abc", hashlib.sha1(b"abc").digest(), None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(good)[4] == 3
    for bad in (good.replace(b"abc", b"abd"), good[:-1], good.replace(b"WARC/1.1", b"HTTP/1.1")):
        with pytest.raises(warc.BadArchive):
            warc.parse_record(bad)
    frame = zstandard.ZstdCompressor().compress(good)
    assert list(warc.frames(frame + frame)) == [good, good]
    with pytest.raises(warc.BadArchive):
        list(warc.frames(frame + frame[:20]))
