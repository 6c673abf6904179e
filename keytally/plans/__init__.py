"""Batch jobs over topic tables under a root folder: ``job(spark, root, **params) -> DataFrame``.

Time parameters left as None default to the snapshot itself (for example
"as of the newest window in the log"), computed as one scalar.
"""
