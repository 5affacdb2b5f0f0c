"""Stages of the corpus pipeline on odd rows. All texts are made up for the tests."""

import os

import pytest

import corpus_pipeline
from sparktally.llm import html_text, language_id

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], SCHEMA)


def test_one_document_of_each_group_stays(spark):
    tale = "a heron stood in the shallow water and waited for the fish to come back to it"
    other = "seven carpenters built the long table out of oak that had dried for a decade"
    docs = _docs(spark, [(5, tale), (5, tale), (3, tale), (None, tale), (8, other), (8, other), (None, None), (None, "")])
    kept = corpus_pipeline.near_dedup(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (3, tale), (8, other)]


def test_passages_go_with_their_row_alone(spark, tmp_path):
    passage = "when the tide turned at noon the old ferry left the harbour with nine crates of salted herring aboard"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = _docs(spark, [(1, "clean"), (1, "so " + passage), (None, passage), (None, "clean"), (2, None), (3, passage), (4, "")])
    docs = docs.withColumn("row", docs["source"])
    kept = corpus_pipeline.decontamination(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "clean"), (1, "clean"), (2, ""), (4, "")]


@pytest.mark.parametrize("stage", ["quality_rules", "line_dedup", "near_dedup"])
def test_stages_take_empty_tables(spark, stage):
    docs = _docs(spark, [])
    kept = getattr(corpus_pipeline, stage)(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 0


def test_columns_of_the_caller_stay(spark):
    rows = [(i, f"shared line\nown line {i}", "en", None, 5, -1, "x", "y") for i in range(12)]
    docs = spark.createDataFrame(rows, SCHEMA + ", n_lines int, n_dropped string, found string")
    kept = corpus_pipeline.line_dedup(spark, docs, "")
    assert kept.schema["n_lines"].dataType == docs.schema["n_lines"].dataType
    assert sorted(map(tuple, kept.collect())) == [(i, f"own line {i}", "en", None, len(f"own line {i}"), -1, "x", "y") for i in range(12)]
    model = language_id.fit(docs, "doc_id", "text", "lang")
    assert {(r.found, r.lang_pred) for r in language_id.identify(docs, model).collect()} == {("y", "en")}


@pytest.mark.parametrize("stage", ["decontamination", "packing"])
def test_later_stages_take_empty_tables(spark, tmp_path, stage):
    if stage == "packing" and not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    spark.createDataFrame([(1, "one two three")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert getattr(corpus_pipeline, stage)(spark, _docs(spark, []), str(tmp_path)).count() == 0


def test_pages_keep_their_sources_and_sentences():
    prose = "<p>The heron stood in the water, waited for an hour, and then it left again.</p>" * 3
    page = f"""<nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Herons</h1>{prose}<p>Press <button>OK</button> now.</p><h2>Sources</h2>
        <ul><li><a href=/a>A book of birds</a></li><li><a href=/b>Another book</a></li></ul></article><footer><a href=/c>Contact</a></footer>"""
    assert html_text.main_text(page).split("\n")[-4:] == ["Press now.", "Sources", "A book of birds", "Another book"]
    assert html_text.main_text(page).startswith("Herons\nThe heron")
    assert html_text.main_text(None) == ""
