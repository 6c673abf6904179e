"""Disagreements between a published table and the same numbers recomputed from its source.

Both sides are aggregated on the comparison key, so the full outer join
reuses their hash partitioning; a row is reported when the values differ or
one side is missing (shown as null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def disagreements(left: DataFrame, right: DataFrame, keys: list[str], left_col: str, right_col: str) -> DataFrame:
    """Rows of ``keys`` where ``left_col`` and ``right_col`` differ or one is absent."""
    joined = left.join(right, keys, "full_outer")
    return (joined.where(~F.col(left_col).eqNullSafe(F.col(right_col)))
                  .select(*keys, left_col, right_col))
