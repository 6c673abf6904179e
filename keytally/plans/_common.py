"""Helpers shared by the batch jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.keys import DELIMITER
from keytally.functions.timefmt import datetime_of
from keytally.operators.records import keyed_records, task_count
from keytally.session import use_utc
from keytally.sources.topics import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Topic table ``name`` under ``root``; a ``dt`` partition column is kept if the table has one."""
    use_utc(spark)
    return read_table(spark, root, name)


def keyed_lines(spark: SparkSession, root: str, *cols: str, delimiter: str = DELIMITER) -> DataFrame:
    """Distinct keyed records of the ingest topic, collapsed by as many tasks as its size needs."""
    raw = table(spark, root, "raw_records")
    return keyed_records(raw, *cols, delimiter=delimiter, tasks=task_count(raw))


def _edge_partition(df: DataFrame, pick) -> DataFrame:
    """On a table partitioned by ``dt`` (the UTC date of its time column), only the newest or
    oldest date partition can hold the extreme time, so only it is scanned."""
    if "dt" not in df.columns:
        return df
    edge = df.agg(pick("dt")).first()[0]
    return df if edge is None else df.where(F.col("dt") == F.lit(edge))


def latest(df: DataFrame, col: str) -> dt.datetime | None:
    """The largest value of a timestamp column as a UTC datetime (one scalar to the driver).

    Taken as epoch microseconds, so the driver's local time zone plays no part.
    """
    value = _edge_partition(df, F.max).agg(F.max(F.unix_micros(col))).first()[0]
    return None if value is None else datetime_of(value)


def earliest(df: DataFrame, col: str) -> dt.datetime | None:
    """The smallest value of a timestamp column as a UTC datetime."""
    value = _edge_partition(df, F.min).agg(F.min(F.unix_micros(col))).first()[0]
    return None if value is None else datetime_of(value)
