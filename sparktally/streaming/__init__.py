"""Structured Streaming jobs.

Stateless ingest (file watching, CSV to messages) uses Spark's file source
and sinks directly. Jobs whose rules follow the arrival order of a topic
(lateness, per-key running totals, spam per window, sessions) run through
:class:`~sparktally.streaming.batches.StatefulBatches`: each micro-batch is
joined to a small state table carried from the previous batch, so the
results are exactly those of the batch replay in
:mod:`sparktally.plans.messages`, whatever the micro-batch boundaries.
"""
