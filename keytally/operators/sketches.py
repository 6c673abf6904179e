"""Bounded-memory summaries with stated error.

* Distinct keys: Spark's HyperLogLog sketches of 2**log_size registers, with a
  relative standard error of about 1/sqrt(2**log_size). Up to some hundred keys
  are counted exactly. Sketches of any periods can be united.
* Heavy hitters: Misra-Gries summaries of at most ``ceil(1/eps)`` counters
  per task, merged by a grouped sum. Each estimate undercounts by at most
  eps * N and never overcounts.
* Quantiles of per-client activity: Spark's ``percentile_approx``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.timefmt import floor_time, parse_duration
from keytally.session import ship_by_value

ship_by_value(__name__)

LOG_SIZE = 14
HOUR_US = 3_600_000_000


def distinct_sketches(keyed: DataFrame, size: str = "1 minute", log_size: int = LOG_SIZE) -> DataFrame:
    """Per window, a mergeable summary of its keys; copies of a record change nothing."""
    # Hashes, as a sketch ignores the empty text, which is a key like others.
    return keyed.groupBy(floor_time("ts", parse_duration(size)).alias("window_start")).agg(
        F.hll_sketch_agg(F.xxhash64("key"), log_size).alias("sketch"))


def approx_distinct_per_window(keyed: DataFrame, size: str = "1 minute", log_size: int = LOG_SIZE) -> DataFrame:
    """Per window, the estimated number of distinct keys."""
    return distinct_sketches(keyed, size, log_size).select(
        "window_start", F.hll_sketch_estimate("sketch").alias("approx_keys"))


def distinct_over_lookbacks(hourly: DataFrame, lookbacks=(1, 24, 168)) -> DataFrame:
    """Distinct keys of the last hours, from hourly sketches (window_start, sketch).

    One row (as_of, hours, approx_keys) per lookback for the end of every hour that has a sketch. Each
    sketch is sent to the ends whose lookback holds it, and united there, in each task first.
    """
    end = F.unix_micros("window_start") + HOUR_US
    asked = hourly.select(end.alias("end"))
    spans = F.explode(F.array(*(F.lit(n).cast("long") for n in sorted(set(lookbacks)))))
    sent = hourly.select("sketch", end.alias("first"), spans.alias("hours")).withColumn(
        "end", F.explode(F.sequence("first", F.col("first") + (F.col("hours") - 1) * HOUR_US, F.lit(HOUR_US))))
    return (sent.join(asked, "end", "left_semi").groupBy("end", "hours")
                .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_keys"))
                .select(F.timestamp_micros("end").alias("as_of"), "hours", "approx_keys"))


def _misra_gries(capacity: int):
    """Per-task Misra-Gries summary over the ``key`` column of arrow batches.

    Each batch is counted exactly, merged with the running summary, and cut
    back to ``capacity`` counters by subtracting the (capacity+1)-th largest
    count. A last row with a null key carries the task's record count.
    """

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += len(pdf)
            merged = summary.add(pdf["key"].value_counts(), fill_value=0).astype("int64")
            if len(merged) > capacity:
                top = merged.nlargest(capacity + 1)
                merged = top.iloc[:capacity] - int(top.iloc[capacity])
            summary = merged
        yield pd.DataFrame({"key": list(summary.index) + [None],
                            "cnt": list(summary.values.astype("int64")) + [total]})

    return summarize


def heavy_hitter_summary(keyed: DataFrame, eps: float = 0.001) -> DataFrame:
    """(key, est) from Misra-Gries summaries of each task; the row without a key has the number of records N.

    Estimates never exceed the true count and fall short by at most eps * N.
    """
    capacity = math.ceil(1.0 / eps)
    summaries = keyed.select("key").mapInPandas(_misra_gries(capacity), "key string, cnt long")
    return summaries.groupBy("key").agg(F.sum("cnt").alias("est"))


def heavy_hitters(keyed: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Every key with share >= phi and none below phi - eps, with est_count within eps * N."""
    summary = heavy_hitter_summary(keyed, eps)
    # Both conditions look at the sums, so that N and the estimates come from one pass over the records.
    n = summary.agg(F.max(F.when(F.col("key").isNull(), F.col("est")))).scalar()
    return (summary.where(F.when(F.col("key").isNotNull(), F.col("est")) >= F.lit(phi - eps) * n)
                   .select("key", F.col("est").cast("long").alias("est_count")))


def approx_top_k(keyed: DataFrame, k: int = 10, eps: float = 0.001) -> DataFrame:
    """The k keys with the highest Misra-Gries estimates (est_total within eps * M).

    Each task keeps at least k counters, so k keys are returned if there are so many.
    """
    estimates = heavy_hitter_summary(keyed, min(eps, 1.0 / max(k, 1))).where(F.col("key").isNotNull())
    return (estimates.orderBy(F.col("est").desc(), F.col("key").asc()).limit(k)
                     .select("key", F.col("est").cast("long").alias("est_total")))


def activity_quantiles(counts: DataFrame, probabilities=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000,
                       col: str = "count") -> DataFrame:
    """Approximate quantiles of a per-key count column (rank error about 1/accuracy)."""
    probs = [float(p) for p in probabilities]
    values = counts.agg(F.percentile_approx(col, probs, accuracy).alias("_v"))
    return (values.select(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"),
                                       F.col("_v").alias("value")).alias("_z"))
                  .select(F.explode("_z").alias("_z"))
                  .select(F.col("_z.q").cast("double").alias("q"), F.col("_z.value").cast("long").alias("value")))
