"""keytally: keyed event counting on Spark.

Extracts a client key from delimited log lines, counts it all-time and in
tiers of event-time windows, compacts the resulting changelogs and answers
lookback questions ("which clients were busiest in the last hour?"), with
replay from a point in time, late-record detection, wire codecs for topic
dumps and checkpointed streaming jobs.

Layout:
    functions/  column expressions (key extraction, time arithmetic, wire codecs)
    sources/    reading and writing topic tables, dump codecs, versioned tables
    operators/  DataFrame -> DataFrame transforms
    plans/      batch jobs of (spark, root, **params) that read topic tables
    streaming/  Structured Streaming jobs with checkpoints
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session", "schemas"]
