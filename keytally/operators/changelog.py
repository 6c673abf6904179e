"""Changelog compaction: each update replaces the previous one for its key.

The update with the highest ``seq`` wins. Compaction is an aggregate with
``max_by`` (fixed-width buffers, so a hash aggregate with map-side combine);
repeated rows are identical and change nothing, and compacting twice is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_update(log: DataFrame, keys: list[str], values: list[str], order: str = "seq") -> DataFrame:
    """Compact any changelog: per ``keys``, the ``values`` of the update with the highest ``order``."""
    return (log.groupBy(*keys)
               .agg(*[F.max_by(v, order).alias(v) for v in values], F.max(order).alias(order)))


def latest_per_window(log: DataFrame) -> DataFrame:
    """Last update per (window_start, key) of a window changelog."""
    return (latest_update(log, ["window_start", "key"], ["window_end", "total"])
            .select("window_start", "window_end", "key", "total", "seq"))


def latest_count_per_key(log: DataFrame) -> DataFrame:
    """Last update per key of the all-time count changelog."""
    return latest_update(log, ["key"], ["total"])


def sum_across_windows(compacted: DataFrame) -> DataFrame:
    """Per key: sum of compacted window totals and the number of windows."""
    return compacted.groupBy("key").agg(F.sum("total").alias("total"),
                                        F.count(F.lit(1)).alias("windows"))


def merge_latest(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: per key the row with the higher seq of the current state and the updates.

    An older update never replaces a newer row, and merging the same
    updates again changes nothing.
    """
    cols = [c for c in current.columns if c not in keys and c != "seq"]
    both = current.unionByName(updates.select(*current.columns))
    return latest_update(both, keys, cols).select(*current.columns)


def window_revisions(log: DataFrame) -> DataFrame:
    """Per window: clients updated, updates, clients revised more than once, and revision span.

    Copies of an update (same window, key and seq) count once. ``seq_span``
    is the largest gap in batches between a client's first and last update
    of the window: how long after first publication the window still changed.
    """
    per_key = (log.select("window_start", "key", "seq").distinct()
                  .groupBy("window_start", "key")
                  .agg(F.count(F.lit(1)).alias("_u"), (F.max("seq") - F.min("seq")).alias("_span")))
    return per_key.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("_u").alias("updates"),
        F.sum((F.col("_u") >= 2).cast("long")).alias("revised_keys"),
        F.max("_u").alias("max_updates"), F.max("_span").alias("seq_span"))
