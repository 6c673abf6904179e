"""Publishing stored tables back to a topic, so that what reads the topic can start over."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators.changelog import latest_count_per_key
from keytally.plans._common import table
from keytally.session import run_folder
from keytally.sources import fs
from keytally.sources.dump import encode_records
from keytally.sources.topics import in_topic_order, write_kafka

WIRE_RECORDS = "partition int, offset bigint, timestamp timestamp, key binary, value binary"


def archive_republish_job(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """Publish the ingest archive to a new topic as the producer sent it: text bytes, own time, old order.

    Every record is published once, also one that names no client. ``topic`` is a location that does not
    exist yet; it appears as a whole when the job is done, so a run that failed can be repeated. Returns the
    published records.
    """
    topic = topic or f"{run_folder(spark, 'archive_republish')}/lines"
    records = in_topic_order(table(spark, root, "raw_records").select("partition", "offset", "ts", "key", "value"))
    encode_records(records, "string", value="value").write.parquet(topic)
    return spark.read.schema(WIRE_RECORDS).parquet(topic)


RESTORED = "timestamp timestamp, key binary, value binary"


def topics_to_restore(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Wire records (timestamp, key, value) of the four topics from their stored tables.

    The ingest topic and the partial counts come back whole, in the order of their offsets, each record once.
    Of the changelogs only the newest update of every key counts, so only that is sent; all-time counts
    have no stored time.
    """
    lines = in_topic_order(table(spark, root, "raw_records").select("partition", "offset", "ts", "key", "value"))
    partials = in_topic_order(table(spark, root, "partials").select("partition", "offset", "ts", "key", "n"))
    newest = F.max_by(F.struct("total", "publish_ts"), F.struct("publish_ts", "offset", "partition"))
    windows = (table(spark, root, "window_topic").groupBy("window_start", "key").agg(newest.alias("u"))
               .select("window_start", "key", "u.total", "u.publish_ts"))
    counts = latest_count_per_key(table(spark, root, "count_log")).withColumn("ts", F.lit(None).cast("timestamp"))
    wire = {
        "lines": encode_records(lines, "string", value="value"),
        "partials": encode_records(partials, "long"),
        "windows": encode_records(windows, "windowed", value="total", time_col="publish_ts"),
        "counts": encode_records(counts, "long", value="total"),
    }
    return {name: records.select("timestamp", "key", "value") for name, records in wire.items()}


def broker_restore_job(spark: SparkSession, root: str, topics: str | None = None, servers: str | None = None) -> DataFrame:
    """Restore all topics into the folder ``topics``, and to the Kafka brokers ``servers`` if given.

    A topic appears in its folder as a whole. A run that stopped halfway can be repeated with the same
    folder: topics that are there already are left alone, so no record is published twice. Brokers are sent a
    topic before its folder appears; a repeated run sends them again only the topic at which it stopped.
    Returns the restored records with their topic.
    """
    topics = topics or f"{run_folder(spark, 'broker_restore')}/topics"
    for name, records in topics_to_restore(spark, root).items():
        if not fs.exists(spark, f"{topics}/{name}"):
            aside = f"{topics}/_aside/{uuid.uuid4().hex}"
            records.write.parquet(aside)
            if servers:
                write_kafka(spark.read.schema(RESTORED).parquet(aside), servers, name)
            fs.move_folder(spark, aside, f"{topics}/{name}")
    restored = [spark.read.schema(RESTORED).parquet(f"{topics}/{name}").select(F.lit(name).alias("topic"), "key", "value", "timestamp")
                for name in ("lines", "partials", "windows", "counts")]
    return reduce(DataFrame.unionAll, restored)


# Reference SQL (DuckDB) stating what is published.
ARCHIVE_REPUBLISH_JOB_SQL = """SELECT DISTINCT "partition", "offset", ts AS "timestamp", encode(key) AS key,
  encode(value) AS value FROM raw_records"""


_BIG_ENDIAN = "unhex(lpad(hex(CAST({} AS BIGINT)), 16, '0'))"
BROKER_RESTORE_JOB_SQL = f"""SELECT 'lines' AS topic, encode(key) AS key, encode(value) AS value, ts AS "timestamp"
  FROM (SELECT DISTINCT "partition", "offset", ts, key, value FROM raw_records)
UNION ALL SELECT 'partials', encode(key), {_BIG_ENDIAN.format("n")}, ts
  FROM (SELECT DISTINCT "partition", "offset", ts, key, n FROM partials)
UNION ALL SELECT 'windows', encode(key) || {_BIG_ENDIAN.format("epoch_ms(window_start)")}, {_BIG_ENDIAN.format("total")}, publish_ts
  FROM (SELECT DISTINCT ON (window_start, key) * FROM window_topic
        ORDER BY window_start, key, publish_ts DESC, "offset" DESC, "partition" DESC)
UNION ALL SELECT 'counts', encode(key), {_BIG_ENDIAN.format("max_by(total, seq)")}, NULL FROM count_log GROUP BY key"""
