"""Synthetic ingest traffic for load tests, as a Spark job (batch) or a rate stream.

Each record's key is its send time in epoch milliseconds and its value is
two letters joined by the delimiter, such as ``q|c``. A letter is
``chr(97 + (u % 122) % 26)`` for ``u`` uniform on 0..121 (taken from a hash
of the seed, the row and the letter's slot), which gives a-r probability
5/122 each and s-z 4/122 each, like the original producer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.timefmt import parse_duration, to_utc_datetime
from keytally.session import use_utc


def _letter(seed: int, row: Column, slot: int) -> Column:
    u = F.pmod(F.xxhash64(F.lit(seed), row, F.lit(slot)), F.lit(122))
    return F.chr(F.lit(97) + u % F.lit(26))


def _records(df: DataFrame, row: Column, ts: Column, seed: int, partitions: int, delimiter: str) -> DataFrame:
    return df.select(
        F.pmod(row, F.lit(partitions)).cast("int").alias("partition"),
        F.floor(row / F.lit(partitions)).cast("long").alias("offset"),
        ts.alias("ts"),
        F.unix_millis(ts).cast("string").alias("key"),
        F.concat(_letter(seed, row, 0), F.lit(delimiter), _letter(seed, row, 1)).alias("value"))


def generate_events(spark: SparkSession, rows: int, start="2024-01-01T00:00:00", step: str = "1 second",
                    seed: int = 0, partitions: int = 1, delimiter: str = "|") -> DataFrame:
    """A batch ingest table of ``rows`` records, one every ``step`` from ``start``."""
    use_utc(spark)
    step_us = parse_duration(step)
    start_us = int((to_utc_datetime(start) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
                   / dt.timedelta(microseconds=1))
    ids = spark.range(rows)
    ts = F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(step_us))
    return _records(ids, F.col("id"), ts, seed, partitions, delimiter)


def generate_stream(spark: SparkSession, rows_per_second: int = 1, seed: int = 0, partitions: int = 1,
                    delimiter: str = "|") -> DataFrame:
    """The same records as a stream from Spark's rate source, stamped with their generation time."""
    use_utc(spark)
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    return _records(rate, F.col("value"), F.col("timestamp"), seed, partitions, delimiter)
