"""sparktally: batch and streaming event analytics on Spark.

Three job families, each a set of plain functions over DataFrames:

* fitness ingest - CSV lines to typed tables, JSON conversion, file watching;
* word counts - plain, pattern-filtered, per time window and streaming;
* game analytics - score totals, hourly team scores, spam removal, sessions,
  score milestones and live leaderboards with late-data handling.

Column expressions live in :mod:`sparktally.functions`, readers in
:mod:`sparktally.sources`, writers in :mod:`sparktally.sinks`, DataFrame
operators in :mod:`sparktally.operators`, end-to-end batch jobs in
:mod:`sparktally.plans` and streaming jobs in :mod:`sparktally.streaming`.
"""

__version__ = "0.1.0"
