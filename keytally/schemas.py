"""Fixed schemas of the topic tables (no inference on read)."""

from pyspark.sql import types as T

RAW_RECORDS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

PARTIALS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("n", T.LongType()),
])

WINDOW_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("total", T.LongType()),
])

COUNT_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("total", T.LongType()),
])

TOPIC_DUMP = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

OFFSET_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_ts", T.TimestampType()),
])

# The window changelog as the broker stored it, with the time each update was published.
WINDOW_TOPIC = T.StructType([
    T.StructField("partition", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("total", T.LongType()),
])

BY_NAME = {
    "raw_records": RAW_RECORDS,
    "partials": PARTIALS,
    "window_log": WINDOW_LOG,
    "count_log": COUNT_LOG,
    "topic_dump": TOPIC_DUMP,
    "offset_commits": OFFSET_COMMITS,
    "window_topic": WINDOW_TOPIC,
}

# Compacted current state of the changelogs: one row per key, with the winning seq.
WINDOW_STATE = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("seq", T.LongType()),
])

COUNT_STATE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("seq", T.LongType()),
])
