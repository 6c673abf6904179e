"""Visits: a client's records grouped by the silence between them.

One client may send a large share of all records, so no step sorts a client's records in one place:

1. Records of a client within one slot as long as the gap belong together whatever lies between them. They
   are counted per slot, map-side first, which leaves at most one row per client and slot.
2. Slots are joined into visits within chunks of ``chunk`` slots.
3. Only the first and the last visit of a chunk can go on in another chunk; these are joined per client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.timefmt import parse_duration


def _join_near(spans: DataFrame, within: list[str], gap_us: int) -> DataFrame:
    """Number the runs of ``spans`` (first, last) that follow each other by at most the gap, from 1 as ``visit``."""
    order = Window.partitionBy(*within).orderBy("first")
    apart = F.col("first") - F.lag("last").over(order) > gap_us
    return (spans.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("long"))
                 .withColumn("visit", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0))))


def _spans():
    return F.min("first").alias("first"), F.max("last").alias("last"), F.sum("records").alias("records")


def client_visits(keyed: DataFrame, gap: str = "30 minutes", chunk: int = 4096) -> DataFrame:
    """One row per visit: key, session_start, session_end and records.

    ``keyed`` holds one row per record with ``ts`` and ``key``, in any order. A record at most ``gap`` after
    the one before it belongs to the same visit. ``chunk`` bounds what is sorted together; results do not
    depend on it.
    """
    gap_us = parse_duration(gap)
    at = F.unix_micros("ts")
    slots = (keyed.groupBy("key", F.floor(at / F.lit(max(gap_us, 1))).alias("slot"))
                  .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("records"))
                  .withColumn("chunk", F.floor(F.col("slot") / F.lit(chunk))))
    in_chunk = Window.partitionBy("key", "chunk")
    parts = (_join_near(slots, ["key", "chunk"], gap_us).withColumn("visits", F.max("visit").over(in_chunk))
             .groupBy("key", "chunk", "visits", "visit").agg(*_spans()))
    inside = (F.col("visit") > 1) & (F.col("visit") < F.col("visits"))
    ends = parts.select("key", F.when(inside, F.col("chunk")).alias("chunk"), "first", "last", "records")
    return (_join_near(ends, ["key", "chunk"], gap_us).groupBy("key", "chunk", "visit").agg(*_spans())
            .select("key", F.timestamp_micros("first").alias("session_start"),
                    F.timestamp_micros("last").alias("session_end"), "records"))
