"""Pass each record of an at-least-once topic on once, however late its copies arrive.

What has been seen is kept as ranges of offsets per topic partition. A topic's offsets are nearly
contiguous, so a few ranges stand for all its records, and nothing has to expire.

Layout under an output folder::

    records/seq=<batch>/   the records that a micro-batch saw first
    seen/seq=<batch>/      ranges of all offsets seen up to and including that batch

A batch's records are written aside and renamed into place as a whole, after its ranges. A replay of a
batch that was published leaves it alone; a replay of one that was not starts from the ranges before it.
The rename is atomic on HDFS and local disks; stores that copy on rename can show a reader part of a batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.operators.records import RECORD_ID, spread
from keytally.sources import fs
from keytally.streaming.common import BatchState, run, state_before

SEEN = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("first", T.LongType()),
                     T.StructField("last", T.LongType())])
# Offsets are compared with ranges in chunks of so many, which bounds what one key of the join holds.
_CHUNK = 1 << 20
# Ranges are first found in smaller pieces, which spreads the sorting evenly over the tasks.
_PIECE = 1 << 15


def _chunk(offset: str, size: int = _CHUNK):
    return F.floor(F.col(offset) / F.lit(size)).cast("long")


def _outside(records: DataFrame, seen: DataFrame) -> DataFrame:
    """Records, copies included, whose offset lies in none of the ``seen`` ranges."""
    pieces = seen.select(F.col("partition").alias("_p"), "first", "last",
                         F.explode(F.sequence(_chunk("first"), _chunk("last"))).alias("_c"))
    known = ((F.col("partition") == F.col("_p")) & (_chunk("offset") == F.col("_c"))
             & F.col("offset").between(F.col("first"), F.col("last")))
    return records.join(pieces, known, "left_anti")


def unseen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """One copy of each record whose offset lies in none of the ``seen`` ranges."""
    return _outside(records, seen).dropDuplicates(["partition", "offset"])


def first_seen(batch: DataFrame, batch_id: int, seen: BatchState, tasks: int | None = None) -> DataFrame:
    """The records that micro-batch ``batch_id`` saw first, of which only the ranges of offsets are stored.

    ``tasks`` is how many tasks find the ranges and collapse the copies within the batch.
    """
    before = seen.before(batch.sparkSession, batch_id)
    seen.replace(merge_ranges(before.unionByName(offset_ranges(batch, tasks))).coalesce(1), batch_id)
    return spread(_outside(batch, before), tasks, *RECORD_ID).distinct()


def offset_ranges(records: DataFrame, tasks: int | None = None) -> DataFrame:
    """Ranges of consecutive offsets of records, cut at pieces; copies change nothing."""
    in_order = Window.partitionBy("partition", "_c").orderBy("offset")
    pieces = records.select("partition", "offset", _chunk("offset", _PIECE).alias("_c"))
    return (spread(pieces, tasks, "partition", "_c")
                   .where(F.col("partition").isNotNull() & F.col("offset").isNotNull())
                   .withColumn("_run", F.col("offset") - F.dense_rank().over(in_order))
                   .groupBy("partition", "_c", "_run").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
                   .select("partition", "first", "last"))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible: those that touch or overlap become one."""
    in_order = Window.partitionBy("partition").orderBy("first", "last")
    reach = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (ranges.withColumn("_new", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
                  .withColumn("_range", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                  .groupBy("partition", "_range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                  .select("partition", "first", "last"))


def publish_unseen(batch: DataFrame, batch_id: int, folder: str, by: str | None = None) -> DataFrame:
    """Publish the records that micro-batch ``batch_id`` saw first, and return them.

    ``by`` names a column to partition the files by.
    """
    spark = batch.sparkSession
    target = f"{folder}/records/seq={batch_id}"
    if not fs.exists(spark, target):
        seen = state_before(spark, f"{folder}/seen", batch_id, SEEN)
        aside = f"{folder}/_aside/{batch_id}-{uuid.uuid4().hex}"
        fresh = unseen(batch, seen)
        writer = fresh.hint("rebalance", by).write.partitionBy(by) if by else fresh.write
        writer.parquet(aside)
        ranges = offset_ranges(spark.read.schema(batch.schema).parquet(aside))
        (merge_ranges(seen.unionByName(ranges)).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/seen/seq={batch_id}"))
        fs.move_folder(spark, aside, target)
    return spark.read.schema(batch.schema).parquet(target)


def start_unseen(stream: DataFrame, folder: str, checkpoint: str, by: str | None = None,
                 trigger: dict | None = None, name: str | None = None):
    """Publish each record of ``stream`` once under ``folder``."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_unseen(batch, batch_id, folder, by)

    return run(stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint), trigger, name)


def read_unseen(spark: SparkSession, folder: str, schema: T.StructType, streaming: bool = False) -> DataFrame:
    """The records published under ``folder``: as a table, or as a stream of new ones if not partitioned by a column."""
    fs.make_folder(spark, f"{folder}/records")
    if not streaming:
        return spark.read.schema(schema).parquet(f"{folder}/records").select(*schema.fieldNames())
    # A stream that starts on an empty folder must be told of the batch folders.
    stored = T.StructType(schema.fields + [T.StructField("seq", T.LongType())])
    return spark.readStream.schema(stored).parquet(f"{folder}/records").select(*schema.fieldNames())
