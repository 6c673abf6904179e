"""Repairing a stored window changelog from the ingest topic.

A changelog can't be edited, but its newest update counts. Corrections are therefore published as one more
batch, with a ``seq`` above all others, and whoever compacts the changelog reads the right totals.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally import schemas
from keytally.functions.timefmt import datetime_of, micros_of, shift_micros
from keytally.operators.leaderboard import prune_dates
from keytally.operators.records import keyed_records
from keytally.operators.rollup import window_count
from keytally.plans._common import table
from keytally.plans._sql import KEYED_RECORDS, floor_ms
from keytally.session import run_folder
from keytally.sources import fs
from keytally.streaming.common import read_changelog

MINUTE_US = 60_000_000
_COLUMNS = ["window_start", "window_end", "key", "total"]


def _period(df: DataFrame, column: str, start, stop) -> DataFrame:
    """Rows whose one-minute window starts in [start, stop); the bounds reach the scan."""
    # The first whole minute at or after a bound parts the windows before and after it.
    start, stop = (t if t is None else datetime_of(-(-micros_of(t) // MINUTE_US) * MINUTE_US) for t in (start, stop))
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start))
    if stop is not None:
        df = df.where(F.col(column) < F.lit(stop))
    if start is not None and stop is not None:
        df = prune_dates(df, start.date(), stop.date())
    return df


def corrections(raw: DataFrame, log: DataFrame, start=None, stop=None) -> DataFrame:
    """Updates (window_start, window_end, key, total) for every total of ``log`` that ``raw`` contradicts.

    Covers one-minute windows that start in [start, stop), all by default. A client without lines in a
    window that the changelog counts gets a total of 0.
    """
    right = window_count(keyed_records(_period(raw, "ts", start, stop), "ts"))
    stored = _period(log, "window_start", start, stop)
    # Both sides in one grouping: a window's count and all its updates meet in a single shuffle.
    none = F.lit(None).cast("long")
    both = right.select("window_start", "key", F.col("count").alias("right"), none.alias("seq"), none.alias("total")).union(
        stored.select("window_start", "key", none, "seq", "total"))
    totals = both.groupBy("window_start", "key").agg(
        F.coalesce(F.sum("right"), F.lit(0)).alias("right"), F.coalesce(F.max_by("total", "seq"), F.lit(0)).alias("stored"))
    return totals.where("right <> stored").select(
        "window_start", shift_micros("window_start", MINUTE_US).alias("window_end"), "key", F.col("right").alias("total"))


def stored_changelog(spark: SparkSession, root: str, published: str) -> DataFrame:
    """The window changelog with the correction batches published under ``published``."""
    log = table(spark, root, "window_log").select(*schemas.WINDOW_LOG.fieldNames())
    return log.union(read_changelog(spark, published, schemas.WINDOW_LOG))


def window_log_repair_job(spark: SparkSession, root: str, start=None, stop=None, published: str | None = None) -> DataFrame:
    """Publish what makes the window changelog agree with the ingest topic; return the published updates.

    The corrections of a run are one batch, ``<published>/seq=<batch>``, which appears as a whole or not at
    all; ``stored_changelog`` reads it with the rest. Called again with the same ``published`` folder, the
    job finds nothing to correct and publishes nothing. Of two runs at the same time one fails.
    """
    published = published or f"{run_folder(spark, 'window_log_repair')}/published"
    log = stored_changelog(spark, root, published)
    aside = f"{published}/_aside/{uuid.uuid4().hex}"
    corrections(table(spark, root, "raw_records"), log, start, stop).write.parquet(aside)
    wrong = spark.read.schema(schemas.WINDOW_LOG).parquet(aside).select(*_COLUMNS)
    if wrong.isEmpty():
        return spark.createDataFrame([], schemas.WINDOW_LOG)
    seq = (log.agg(F.max("seq")).first()[0] or 0) + 1
    fs.move_folder(spark, aside, f"{published}/seq={seq}")
    return read_changelog(spark, published, schemas.WINDOW_LOG).where(F.col("seq") == seq)


# Reference SQL (DuckDB) of the corrections with default parameters.
WINDOW_LOG_REPAIR_JOB_SQL = f"""WITH counted AS (
  SELECT {floor_ms("ts", 60000)} AS window_start, key, count(*) AS total FROM ({KEYED_RECORDS}) GROUP BY ALL),
stored AS (SELECT window_start, key, max_by(total, seq) AS total FROM window_log GROUP BY ALL)
SELECT (SELECT coalesce(max(seq), 0) + 1 FROM window_log) AS seq, window_start,
  window_start + INTERVAL 1 MINUTE AS window_end, key, coalesce(c.total, 0) AS total
FROM counted c FULL JOIN stored s USING (window_start, key) WHERE coalesce(c.total, 0) <> coalesce(s.total, 0)"""
