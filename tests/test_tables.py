"""Two versions of a table compared, CSV records over several lines, and intake counts. All rows are made up for the tests."""

import csv
import io
import json
import random

import pytest

from sparktally.operators.quality import ResultMismatch, assert_reconciled, reconcile
from sparktally.plans import fitness, messages
from sparktally.sources.files import read_csv_records

SCHEMA = "k string, n long, v string, side int"


def test_reconcile(spark):
    same = [(f"key{i}", i, "x", None) for i in range(300)]
    first = [("gone", 1, "a", 1), ("twice", 1, "a", 1), ("new", 1, "a", 1), ("new", 1, None, 1), (None, None, "a", 1), ("null", 1, None, None), ("many", 1, "a", 1), ("many", 1, "b", 1)]
    second = [("more", 1, "a", 1), ("twice", 1, "a", 1), ("twice", 1, "a", 1), ("new", 1, "a", 1), ("new", 1, "A", 1), (None, None, "b", 1), ("null", 1, None, None), ("many", 1, "b", 1), ("many", 1, "a", 1)]
    a, b = (spark.createDataFrame(same + rows, SCHEMA) for rows in (first, second))
    got = {r.k: tuple(r)[2:] for r in reconcile(a, b, ["k", "n"], buckets=50).collect()}
    assert got == {"gone": ("missing", 1, 0), "more": ("extra", 0, 1), "twice": ("repeated", 1, 2), "new": ("changed", 2, 2), None: ("changed", 1, 1)}
    assert {r.k: r.difference for r in reconcile(b, a, ["k", "n"]).collect()}["gone"] == "extra"
    assert reconcile(a, a, ["k"]).count() == 0
    assert_reconciled(a, a, ["k"])
    with pytest.raises(ResultMismatch):
        assert_reconciled(a, b, ["k"])


@pytest.fixture
def small_parts(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {k: spark.conf.get(k) for k in names}
    for k in names:
        spark.conf.set(k, 700)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_large_csv_files_are_read_in_parts(spark, tmp_path, small_parts):
    rnd = random.Random(4)
    value = lambda: "".join(rnd.choice(["a", "é", '"', ",", "\n", "\r\n", "\r", " ", "\\"]) for _ in range(rnd.randrange(60)))
    rows = [(str(i), value(), value()) for i in range(200)] + [("", "", "")]
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows([("id", "a", "b"), *rows])
    (tmp_path / "in.csv").write_text(out.getvalue(), newline="")
    path = str(tmp_path / "in.csv")
    assert spark.read.text(path).rdd.getNumPartitions() > 5
    got = fitness.convert_csv_file(spark, path, str(tmp_path / "out"))
    assert got.columns == ["id", "a", "b"] and sorted(map(tuple, got.collect())) == sorted(rows)
    objects = [dict(zip(("id", "a", "b"), r, strict=True)) for r in rows]
    lines = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "out/lines")).collect()]
    assert sorted(lines, key=str) == sorted(objects, key=str)
    parts = sorted((tmp_path / "out/arrays").glob("file=*/part-*"))
    assert json.loads("".join(p.read_text() for p in parts)) == objects
    assert [r.line_no for r in read_csv_records(spark, path).orderBy("line_no").collect()] == list(range(1, 203))


def test_intake_counts_add_up(spark, odd):
    rows = messages.message_intake_counts(spark, odd).collect()
    total = lambda *names: sum(r[n] for r in rows for n in names)
    assert all(r.received == sum(r[2:]) and min(r[1:]) >= 0 for r in rows) and total("redelivered") > 0
    assert total("dropped") == messages.late_dropped_events(spark, odd).count()
    assert total("on_time", "late", "dropped") == messages.ingest_game_messages(spark, odd).count()
