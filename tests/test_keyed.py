"""A caller's own function with state, over a stream that is stopped and started again. All rows are made up for the test."""

import pandas as pd

from sparktally.streaming.keyed import fold_by_key


def best_so_far(state, rows):
    """Emits a user's score when it beats all earlier ones."""
    best, top = state[0] if state else None, int(rows["score"].max())
    if best is not None and top <= best:
        return (best,), pd.DataFrame({"user": [], "score": []})
    return (top,), pd.DataFrame({"user": rows["user"].iloc[:1], "score": [top]})


def test_state_outlives_a_restart(spark, tmp_path):
    found, schema = [], "user string, score long"
    for scores in ([("ann", 3), ("ann", 5), ("bo", 1)], [("ann", 4), ("bo", 2)], [("ann", 9)]):
        spark.createDataFrame(scores, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = fold_by_key(spark.readStream.schema(schema).parquet(str(tmp_path / "in")), ["user"], best_so_far, "best long", schema)
        query = stream.writeStream.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True)
        query.format("parquet").start(str(tmp_path / "out")).awaitTermination()
        found.append(sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).collect())))
    assert found == [[("ann", 5), ("bo", 1)], [("ann", 5), ("bo", 1), ("bo", 2)], [("ann", 5), ("ann", 9), ("bo", 1), ("bo", 2)]]
