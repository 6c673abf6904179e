"""Structured Streaming jobs: the all-time counter, tiers 1 and 2, archive, dedupe and alerts.

Each job reads a topic as a stream with a fixed schema, keeps its state in a
checkpoint under the shared state root, and writes through an idempotent or
exactly-once sink, so a stop, restart or replayed micro-batch changes no
result. A ``*_job`` function processes what is available, stops
(``availableNow``) and returns the published table. Given
``trigger={"processingTime": "5 seconds"}`` it keeps the query running under
a name starting with the job's name (see ``spark.streams.active``) and
returns the table as published so far; the ``start_*`` functions return the
running query itself.
"""
