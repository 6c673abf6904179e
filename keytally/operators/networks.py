"""Load by network: blocks of addresses that send much beyond what their busiest members explain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUMBER = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Four decimal numbers up to 255 without leading zeros.
ADDRESS = rf"\A{_NUMBER}(\.{_NUMBER}){{3}}\z"


def busy_networks(counts: DataFrame, one_in: int = 100) -> DataFrame:
    """Blocks (block, bits, records, rest) whose rest is at least one in ``one_in`` of all addresses' records.

    ``counts`` has key and count; keys that are no address are ignored. From single addresses up to blocks
    with the same first number, ``rest`` is what a block sends outside the smaller blocks already reported.
    Each level sums up the one below, so records are counted once.
    """
    level = counts.where(F.col("key").rlike(ADDRESS)).select(
        F.col("key").alias("block"), F.col("count").alias("records"), F.col("count").alias("rest"))
    total, found = level.agg(F.sum("records")).scalar(), []
    busy = F.col("rest") * one_in >= total
    for numbers in (4, 3, 2, 1):
        if numbers < 4:
            carried = F.when(busy, 0).otherwise(F.col("rest"))
            level = level.groupBy(F.substring_index("block", ".", numbers).alias("block")).agg(
                F.sum("records").alias("records"), F.sum(carried).alias("rest"))
        found.append(level.where(busy).select("block", F.lit(8 * numbers).cast("long").alias("bits"), "records", "rest"))
    return reduce(DataFrame.unionAll, found)
