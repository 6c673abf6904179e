"""Approximate jobs over the ingest topic: distinct keys, heavy hitters, top-k and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytally.functions.keys import DELIMITER, last_field, names_client
from keytally.operators import leaderboard as lb
from keytally.operators import rollup, sketches
from keytally.plans._common import keyed_lines, latest, table
from keytally.plans.leaderboards import in_lookback


def approx_distinct_keys_per_window(spark: SparkSession, root: str, size: str = "1 minute",
                                    log_size: int = sketches.LOG_SIZE, delimiter: str = DELIMITER) -> DataFrame:
    """Approximate distinct clients per window, exact for windows with few clients."""
    raw = table(spark, root, "raw_records")
    rows = raw.where(names_client("value", delimiter)).select("ts", last_field("value", delimiter).alias("key"))
    return sketches.approx_distinct_per_window(rows, size, log_size)


def approx_heavy_hitters(spark: SparkSession, root: str, phi: float = 0.01, eps: float = 0.001,
                         delimiter: str = DELIMITER) -> DataFrame:
    """Clients with at least phi of all lines (none below phi - eps), counts within eps * N."""
    return sketches.heavy_hitters(keyed_lines(spark, root, delimiter=delimiter), phi, eps)


def approx_lookback_top_k(spark: SparkSession, root: str, as_of=None, n: int = 60, unit: str = "1 minute",
                          include_current: bool = True, k: int = 10, eps: float = 0.001,
                          delimiter: str = DELIMITER) -> DataFrame:
    """Approximate k busiest clients of the lookback range, from the ingest topic."""
    raw = table(spark, root, "raw_records")
    rng = lb.Lookback.of(latest(raw, "ts") if as_of is None else as_of, n, unit, include_current)
    recs = (in_lookback(raw, rng).where(names_client("value", delimiter))
               .select("partition", "offset", last_field("value", delimiter).alias("key"))
               .distinct())
    return sketches.approx_top_k(recs, k, eps)


def client_activity_quantiles(spark: SparkSession, root: str, probabilities=(0.5, 0.9, 0.99, 0.999),
                              delimiter: str = DELIMITER) -> DataFrame:
    """Approximate quantiles of distinct lines per client."""
    counts = rollup.count_by_key(keyed_lines(spark, root, delimiter=delimiter))
    return sketches.activity_quantiles(counts, probabilities)
