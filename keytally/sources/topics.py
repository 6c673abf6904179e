"""Topic tables as batch or streaming DataFrames, read with fixed schemas.

A topic is a Parquet location: a directory of files (the normal layout at
scale, optionally partitioned by ``dt``) or a single file. Streams read a
directory; a single file is streamed through its directory with a glob
filter, since a file stream source watches folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally import schemas
from keytally.functions.timefmt import utc_date
from keytally.functions.wire import bytes_to_long, long_to_bytes
from keytally.session import use_utc
from keytally.sources import fs
from keytally.sources.dump import encode_records


def table_path(root: str, name: str) -> str:
    """Location of topic table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_topic(spark: SparkSession, location: str, schema: T.StructType,
               streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed records of a topic location, as a batch or a streaming DataFrame."""
    use_utc(spark)
    if not streaming:
        return spark.read.schema(schema).parquet(location)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_file(spark, location):
        folder, _, name = location.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(location)


def read_table(spark: SparkSession, root: str, name: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic table ``name`` under ``root`` with its fixed schema."""
    return read_topic(spark, table_path(root, name), schemas.BY_NAME[name], streaming,
                      max_files_per_trigger)


def append_topic(df: DataFrame, location: str, time_col: str = "ts") -> None:
    """Append keyed records to a topic location, partitioned by the UTC date of ``time_col``.

    Each record keeps its own event time column; nothing is stamped at write time.
    """
    (df.withColumn("dt", utc_date(time_col))
       .write.mode("append").partitionBy("dt").parquet(location))


def read_kafka(spark: SparkSession, servers: str, topic: str, streaming: bool = True,
               starting: str = "earliest") -> DataFrame:
    """A Kafka topic as ingest records (partition, offset, ts, key, value); needs the Kafka connector.

    Offsets start at the beginning unless ``starting`` says otherwise.
    """
    use_utc(spark)
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
                .option("startingOffsets", starting).load())
    return df.selectExpr("partition", "offset", "timestamp AS ts", "CAST(key AS STRING) AS key",
                         "CAST(value AS STRING) AS value")


def topic_sink(df: DataFrame, location: str, layout: str | None = None, key: str = "key", value: str = "n",
               time_col: str = "ts") -> None:
    """Append records to a topic location with their own event time, optionally in wire form.

    With ``layout`` 'string', 'long' or 'windowed' keys and values are written as that layout's bytes, with
    ``timestamp`` and ``dt`` from ``time_col``; without one the typed columns are written as they are.
    """
    if layout is None:
        append_topic(df, location, time_col)
    else:
        append_topic(encode_records(df, layout, key, value, time_col), location, "timestamp")


def in_topic_order(records: DataFrame) -> DataFrame:
    """Each record once, in ranges of (partition, offset) that follow each other, each sorted.

    Written as files, the ranges keep the order of every topic partition, and one that holds most records
    is spread over many tasks. Copies of a record meet in its range, so one shuffle does both.
    """
    return (records.repartitionByRange("partition", "offset").distinct()
                   .sortWithinPartitions("partition", "offset"))


def kafka_rows(wire: DataFrame) -> DataFrame:
    """Records in wire form (timestamp, key, value) as rows for Spark's Kafka sink.

    The sink can't set a record's time, so the event time travels in the header ``event_time``, as epoch
    milliseconds in 8 bytes. :func:`event_time` reads it.
    """
    header = F.struct(F.lit("event_time").alias("key"), long_to_bytes(F.unix_millis("timestamp")).alias("value"))
    return wire.select("key", "value", F.array(header).alias("headers"))


def event_time(headers: str = "headers") -> Column:
    """Event time from the headers of a Kafka record read with ``includeHeaders``; null if there is none."""
    found = F.filter(F.col(headers), lambda h: h["key"] == "event_time")
    return F.timestamp_millis(bytes_to_long(F.get(found, 0)["value"]))


def write_kafka(wire: DataFrame, servers: str, topic: str) -> None:
    """Publish records in wire form to a Kafka topic; needs the Kafka connector and is untested without one.

    Records of one key go to one topic partition. Tasks publish side by side, so only records of one task
    keep their order.
    """
    (kafka_rows(wire).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
