"""A caller's own function with state per key, kept by Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def fold_by_key(rows: DataFrame, keys: list[str], step: Callable[[tuple | None, pd.DataFrame], tuple[tuple, pd.DataFrame]],
                state_schema: str, output_schema: str) -> DataFrame:
    """A stream of what ``step`` makes of the rows of each key.

    ``step(state, rows)`` is called with the key's state (None at first) and
    some of its new rows, in no fixed order, and returns the new state, a tuple of
    ``state_schema``, and the rows to emit, of ``output_schema``. Spark keeps
    the state with the query's checkpoint, so a restarted query goes on where it
    stopped. A key with very many new rows gets them in several calls.
    """
    def each(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        held = state.get if state.exists else None
        for batch in batches:
            held, out = step(held, batch)
            yield out
        state.update(held)

    return rows.groupBy(*keys).applyInPandasWithState(each, output_schema, state_schema, "append", "NoTimeout")
