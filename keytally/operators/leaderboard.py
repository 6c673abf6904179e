"""Lookback questions over the window changelog: "which clients were busiest lately?".

Range: ``end`` is ``as_of`` floored to ``unit`` and ``start = end - n * unit``;
a window is in range when ``start <= window_start <= end`` (``< end`` without
the current window). Bounds are literals on a stored column, so they reach
the Parquet scan. Ties are broken by key in code-point order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.timefmt import (
    datetime_of,
    floor_micros,
    micros_of,
    parse_duration,
    utc_date,
)
from keytally.operators.changelog import latest_count_per_key, latest_per_window

HOUR_US = 3_600_000_000


@dataclass(frozen=True)
class Lookback:
    """Bounds of a lookback range, in epoch microseconds."""

    start_us: int
    end_us: int
    include_current: bool

    @classmethod
    def of(cls, as_of, n: int = 60, unit: str = "1 minute", include_current: bool = True):
        unit_us = parse_duration(unit)
        end = floor_micros(micros_of(as_of), unit_us)
        return cls(end - n * unit_us, end, include_current)

    @property
    def start(self) -> dt.datetime:
        return datetime_of(self.start_us)

    @property
    def end(self) -> dt.datetime:
        return datetime_of(self.end_us)

    def contains(self, c: Column) -> Column:
        """Predicate: the window starting at ``c`` is in range."""
        upper = c <= F.lit(self.end) if self.include_current else c < F.lit(self.end)
        return (c >= F.lit(self.start)) & upper

    def dates(self, extra_us: int = 0) -> tuple[dt.date, dt.date]:
        """UTC dates from the range start to its end (plus ``extra_us``), for partition pruning."""
        return self.start.date(), datetime_of(self.end_us + extra_us).date()


def prune_dates(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Restrict a table stored partitioned by ``dt`` to the dates that can hold the range.

    Spark does not derive a ``dt`` predicate from one on a time column, so
    it is added explicitly; tables without ``dt`` are returned unchanged.
    """
    if "dt" not in df.columns:
        return df
    return df.where(F.col("dt").between(F.lit(first), F.lit(last)))


def order_by_total(df: DataFrame, limit: int | None = None, col: str = "total") -> DataFrame:
    """Rows by ``col`` descending, then key ascending; the first ``limit`` if given."""
    out = df.orderBy(F.col(col).desc(), F.col("key").asc())
    return out.limit(limit) if limit is not None else out


def lookback_filter(log: DataFrame, lb: Lookback) -> DataFrame:
    """Changelog rows whose window is in range; no compaction.

    On a changelog stored partitioned by ``dt`` (the date of window_start)
    only the dates of the range are read.
    """
    return prune_dates(log, *lb.dates()).where(lb.contains(F.col("window_start")))


def lookback_leaderboard(log: DataFrame, lb: Lookback, limit: int | None = None) -> DataFrame:
    """Keys by their total over the compacted windows in range.

    A late update to a window outside the range has no effect, whatever its seq.
    """
    compacted = latest_per_window(lookback_filter(log, lb))
    totals = compacted.groupBy("key").agg(F.sum("total").alias("total"))
    return order_by_total(totals, limit)


def alltime_leaderboard(count_log: DataFrame, limit: int | None = None) -> DataFrame:
    """Keys by their latest all-time total."""
    return order_by_total(latest_count_per_key(count_log).select("key", "total"), limit)


def _rank_within(df: DataFrame, group: str, k: int, value: str = "total") -> DataFrame:
    """Top ``k`` rows per ``group`` by ``value`` desc, key asc, with rank 1..k.

    ``row_number() <= k`` lets Spark limit each group before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col("key").asc())
    return (df.withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= k)
              .withColumn("rank", F.col("rank").cast("int")))


def per_window_top_keys(compacted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest keys of each window."""
    return _rank_within(compacted, "window_start", k).select("window_start", "rank", "key", "total")


def daily_top_keys(compacted: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` keys with the highest window totals that day."""
    per_day = compacted.groupBy(utc_date("window_start").alias("day"), "key").agg(
        F.sum("total").alias("total"))
    return _rank_within(per_day, "day", k).select("day", "rank", "key", "total")


def leaderboard_movers(compacted_log: DataFrame, as_of, n: int = 60, unit: str = "1 minute") -> DataFrame:
    """Per key: totals of the lookback range and of the equally long range before it."""
    unit_us = parse_duration(unit)
    cur = Lookback.of(as_of, n, unit, True)
    prev_start = datetime_of(cur.start_us - (n + 1) * unit_us)
    ws = F.col("window_start")
    in_cur = cur.contains(ws)
    in_prev = (ws >= F.lit(prev_start)) & (ws <= F.lit(datetime_of(cur.start_us - unit_us)))
    near = prune_dates(compacted_log, prev_start.date(), cur.end.date())
    rows = latest_per_window(near.where(in_cur | in_prev))
    totals = rows.groupBy("key").agg(
        F.sum(F.when(in_cur, F.col("total")).otherwise(F.lit(0))).alias("current_total"),
        F.sum(F.when(in_prev, F.col("total")).otherwise(F.lit(0))).alias("previous_total"))
    return (totals.withColumn("change", F.col("current_total") - F.col("previous_total"))
                  .orderBy(F.col("change").desc(), F.col("key").asc()))


def hourly_leaderboard_series(compacted: DataFrame, start, stop, k: int = 10, n: int = 60,
                              unit: str = "1 minute", include_current: bool = True) -> DataFrame:
    """Top ``k`` of the lookback leaderboard asked at every whole UTC hour in [start, stop].

    Each compacted window is sent to the hours whose range holds it (about
    ``n * unit`` / 1 hour + 1 of them), so every hour's board is one grouped
    sum and no hour is computed on the driver.
    """
    unit_us = parse_duration(unit)
    first_h = -(-micros_of(start) // HOUR_US) * HOUR_US
    last_h = micros_of(stop) // HOUR_US * HOUR_US
    if last_h < first_h:
        return compacted.sparkSession.createDataFrame(
            [], "as_of timestamp, rank int, key string, total bigint")
    span = n * unit_us
    w_us = F.unix_micros("window_start")
    lo = F.greatest(F.lit(first_h), (F.ceil((w_us) / F.lit(HOUR_US)) * F.lit(HOUR_US)).cast("long"))
    hi = F.least(F.lit(last_h), (F.floor((w_us + F.lit(span + unit_us)) / F.lit(HOUR_US)) * F.lit(HOUR_US)).cast("long"))
    hours_of = F.when(lo <= hi, F.sequence(lo, hi, F.lit(HOUR_US))).otherwise(
        F.array().cast("array<bigint>"))
    hours = (compacted.where(F.col("window_start") >= F.lit(datetime_of(first_h - span - unit_us)))
                      .where(F.col("window_start") <= F.lit(datetime_of(last_h)))
                      .select("key", "total", "window_start", F.explode(hours_of).alias("_h")))
    end = F.col("_h") - F.pmod(F.col("_h"), F.lit(unit_us))
    upper = (w_us <= end) if include_current else (w_us < end)
    in_range = (w_us >= end - F.lit(span)) & upper
    boards = (hours.where(in_range)
                   .groupBy(F.timestamp_micros("_h").alias("as_of"), "key")
                   .agg(F.sum("total").alias("total")))
    return _rank_within(boards, "as_of", k).select("as_of", "rank", "key", "total")


__all__ = [
    "Lookback", "prune_dates", "order_by_total", "lookback_filter", "lookback_leaderboard", "alltime_leaderboard",
    "per_window_top_keys", "daily_top_keys", "leaderboard_movers", "hourly_leaderboard_series",
]
