"""Laws of the windowed word count, and written outputs read back."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from sparktally.plans import fitness, words


def test_windowed_word_count_laws(spark, sf001):
    ww = words.windowed_word_count(spark, sf001)
    wc = {r.word: r["count"] for r in words.word_count(spark, sf001).collect()}
    rows = ww.collect()
    lo = dt.datetime(2024, 3, 4)
    hi = lo + dt.timedelta(hours=1)
    summed = {}
    for r in rows:
        assert r["count"] > 0
        assert r.window_end - r.window_start == dt.timedelta(minutes=10)
        assert r.window_start.minute % 10 == 0 and r.window_start.second == 0
        assert lo <= r.window_start < hi and lo < r.window_end <= hi
        summed[r.word] = summed.get(r.word, 0) + r["count"]
    assert summed == wc
    again = sorted((r.window_start, r.word, r["count"]) for r in words.windowed_word_count(spark, sf001).collect())
    assert again == sorted((r.window_start, r.word, r["count"]) for r in rows)


def test_windowed_files_per_window(spark, odd, tmp_path):
    out = str(tmp_path / "windows")
    words.run_windowed_word_count(spark, odd, out, shards=3)
    dirs = sorted(d for d in os.listdir(out) if d.startswith("window="))
    assert dirs and all(":" not in d for d in dirs)
    for d in dirs:
        assert len(glob.glob(os.path.join(out, d, "shard=*", "part-*"))) == 3
    text = spark.read.text(out).where(~F.col("value").rlike(r"^\p{L}+: [1-9][0-9]*$"))
    assert text.count() == 0


def test_json_arrays_read_back(spark, odd, tmp_path):
    out = str(tmp_path / "json")
    fitness.run_convert_csv_to_json(spark, odd, out)
    lines = {json.dumps(json.loads(r.value), sort_keys=True) for r in spark.read.text(out + "/lines").collect()}
    expected = fitness.convert_csv_to_json(spark, odd)
    assert len(lines) == len({json.dumps(json.loads(r.json), sort_keys=True) for r in expected.collect()})
    files = glob.glob(os.path.join(out, "arrays", "file=*"))
    assert files
    total = 0
    for f in files:
        text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(f, "part-*"))))
        arr = json.loads(text)
        assert isinstance(arr, list)
        total += len(arr)
    assert total == expected.count()
