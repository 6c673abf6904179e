"""Counting tiers: all-time counts, tier-1 buckets, tier-2 windows, and per-client summaries.

Every aggregate here is a plain ``groupBy`` so Spark combines map-side
before the shuffle: a hot client costs one row per map task, not one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.keys import normal_form
from keytally.functions.timefmt import floor_time, parse_duration, shift_micros, utc_date
from keytally.operators.records import spread, unique_records

TIER1_US = 30_000_000
STAMP_OFFSET_US = 100_000
LEVELS = [("30s", "30 seconds"), ("1m", "1 minute"), ("1h", "1 hour"), ("1d", "1 day")]


def count_by_key(keyed: DataFrame) -> DataFrame:
    """All-time count per key of distinct keyed records (partition, offset, key)."""
    return keyed.groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def bucket_count(keyed: DataFrame, size: str = "30 seconds") -> DataFrame:
    """Tier 1: records per key in epoch-aligned buckets, stamped at bucket start + 100 ms.

    ``keyed`` holds one row per record with ``ts`` and ``key``. A record goes
    to the bucket of its own ts whatever its arrival order; empty buckets
    give no row.
    """
    size_us = parse_duration(size)
    stamp = shift_micros(floor_time("ts", size_us), STAMP_OFFSET_US).alias("ts")
    return keyed.groupBy(stamp, "key").agg(F.count(F.lit(1)).alias("n"))


def check_window_size(size: str, tier1: str = "30 seconds") -> int:
    """The window size in microseconds; it must be a whole multiple of the tier-1 bucket."""
    size_us, tier1_us = parse_duration(size), parse_duration(tier1)
    if size_us <= 0 or size_us % tier1_us:
        raise ValueError(f"window size {size!r} is not a whole multiple of {tier1!r}")
    return size_us


def window_sum(partials: DataFrame, size: str = "1 minute") -> DataFrame:
    """Tier 2: sum of partial counts per key in tumbling windows of ``size``.

    Copies of a partials record count once; distinct records of one bucket add.
    """
    size_us = check_window_size(size)
    parts = unique_records(partials, "ts", "key", "n")
    start = floor_time("ts", size_us).alias("window_start")
    return (parts.groupBy(start, "key").agg(F.sum("n").alias("total"))
                 .select("window_start", shift_micros("window_start", size_us).alias("window_end"),
                         "key", "total"))


def window_count(keyed: DataFrame, size: str = "1 minute") -> DataFrame:
    """Records per key per tumbling window, straight from keyed records (both tiers in one step)."""
    size_us = parse_duration(size)
    start = floor_time("ts", size_us).alias("window_start")
    return (keyed.groupBy(start, "key").agg(F.count(F.lit(1)).alias("count"))
                 .select("window_start", shift_micros("window_start", size_us).alias("window_end"),
                         "key", "count"))


def multi_level_rollup(keyed: DataFrame, levels: list[tuple[str, str]] = LEVELS,
                       tasks: int | None = None) -> DataFrame:
    """Counts per key at several nested grains from one pass over the records.

    Records are counted once at the finest grain; each of those counts is
    then sent to its window at every level and summed in one grouped
    aggregate, so the records are shuffled once. ``tasks`` is how many tasks
    count at the finest grain; the levels get as many each. No group is large
    then: a key's lines of one finest window, or its finest windows in a larger one.
    """
    sizes = [(name, parse_duration(size)) for name, size in levels]
    finest = min(s for _, s in sizes)
    if any(s % finest for _, s in sizes):
        raise ValueError("every level must be a multiple of the finest one")
    lines = spread(keyed.select(floor_time("ts", finest).alias("_w"), "key"), tasks, "_w", "key")
    base = lines.groupBy("_w", "key").agg(F.count(F.lit(1)).alias("_n"))
    per_level = F.array(*[F.struct(F.lit(name).alias("level"), floor_time("_w", size_us).alias("window_start"))
                          for name, size_us in sizes])
    exploded = base.select("key", "_n", F.explode(per_level).alias("_l")).select("_l.*", "key", "_n")
    group = ["level", "window_start", "key"]
    return spread(exploded, tasks and tasks * len(sizes), *group).groupBy(*group).agg(F.sum("_n").alias("count"))


def distinct_keys_per_window(keyed: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per window: distinct keys and keyed records."""
    size_us = parse_duration(size)
    per_key = keyed.groupBy(floor_time("ts", size_us).alias("window_start"), "key").agg(
        F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("n").alias("records"))


def key_first_last_seen(keyed: DataFrame) -> DataFrame:
    """Per key: first and last ts, records, and partitions it appeared in.

    Aggregated per (key, partition) first, so counting partitions needs no
    distinct-aggregate expansion.
    """
    per_part = keyed.groupBy("key", "partition").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"))
    return per_part.groupBy("key").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("partitions"))


def new_keys_per_day(key_days: DataFrame) -> DataFrame:
    """Per UTC day: keys seen for the first time and keys active, from (key, ts) rows.

    Copies do not matter: only distinct (key, day) pairs are used.
    """
    kd = key_days.select("key", utc_date("ts").alias("day")).distinct()
    active = kd.groupBy("day").agg(F.count(F.lit(1)).alias("active_keys"))
    first = kd.groupBy("key").agg(F.min("day").alias("day"))
    new = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_keys"))
    return (active.join(new, "day", "left")
                  .select("day", F.coalesce("new_keys", F.lit(0)).cast("long").alias("new_keys"),
                          "active_keys"))


def hot_key_share(keyed: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Keys whose share of all distinct keyed records is at least ``threshold``."""
    counts = count_by_key(keyed)
    total = counts.agg(F.sum("count")).scalar()
    return (counts.where(F.col("count") >= F.lit(threshold) * total)
                  .select("key", F.col("count").alias("records"),
                          (F.col("count") / total).cast("double").alias("share")))


def key_variants(keyed: DataFrame) -> DataFrame:
    """Normal forms (trimmed, lower-cased) that cover two or more exact keys."""
    per_key = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return (per_key.groupBy(normal_form("key").alias("norm_key"))
                   .agg(F.count(F.lit(1)).alias("_spellings"),
                        F.sort_array(F.collect_list("key")).alias("spellings"),
                        F.sum("n").alias("records"))
                   .where(F.col("_spellings") >= 2)
                   .select("norm_key", "spellings", "records"))
