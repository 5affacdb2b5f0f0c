"""Token counts where few or no partitions hold words. All texts are made up for the tests."""

import os

import pytest

from sparktally.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, sketch string, part int"


@pytest.fixture
def many_partitions(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", 211)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize(("texts", "counts"), [([], []), ([None, "", " "], [(0, 0), (0, 0), (1, 0)]), (["the end", None], [(7, 2), (0, 0)])])
def test_empty_partitions(spark, many_partitions, texts, counts):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = count_tokens(docs, os.path.join(folder, "word_bpe_49k.json")).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_tokens) for r in got] == counts
