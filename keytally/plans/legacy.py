"""Jobs reproducing the original counters' answers exactly, to compare with ours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytally.functions.keys import DELIMITER
from keytally.operators import legacy
from keytally.plans._common import keyed_lines, latest, table


def legacy_clock_bucket_count(spark: SparkSession, root: str, interval: str = "30 seconds",
                              chunk: int = legacy.DEFAULT_CHUNK, delimiter: str = DELIMITER) -> DataFrame:
    """Tier-1 partial counts as the legacy per-partition bucket clock emitted them."""
    keyed = keyed_lines(spark, root, "ts", delimiter=delimiter)
    return legacy.legacy_clock_bucket_count(keyed, interval, chunk)


def legacy_leaderboard(spark: SparkSession, root: str, as_of=None, n: int = 60, unit: str = "1 minute",
                       limit: int | None = None) -> DataFrame:
    """The original lookback answer: seek by time, late updates counted, stop at a newer window."""
    log = table(spark, root, "window_log")
    return legacy.legacy_leaderboard(log, latest(log, "window_start") if as_of is None else as_of, n, unit, limit)
