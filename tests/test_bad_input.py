"""Input that once stopped a job or gave too few or too many rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keytally.functions.keys import normal_form
from keytally.operators.sketches import approx_top_k
from keytally.plans.ingest import malformed_line_quarantine
from keytally.sources.dump import decode_windows


def test_window_key_without_a_start_decodes_to_null_bounds(spark):
    # Made up: a client address where the window start is missing.
    row = [("windows", 0, 0, dt.datetime(2026, 3, 2), bytearray(b"10.0.0.15"), bytearray(8))]
    dump = spark.createDataFrame(row, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    got = decode_windows(dump).first()
    assert got.window_start is None and got.window_end is None and got.value == 0


def test_top_k_returns_k_rows_beyond_the_error_bound(spark):
    keyed = spark.range(5000).select(F.col("id").cast("string").alias("key")).coalesce(1)
    assert approx_top_k(keyed, k=1500).count() == 1500


def test_sigma_has_one_lower_case(spark):
    df = spark.createDataFrame([("ΟΔΟΣ",), ("οδοσ",), (" İx",), ("ix",)], "key string")
    assert df.select(normal_form("key").alias("k")).distinct().count() == 2


def test_quarantine_runs_do_not_add_up(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    first, second = (malformed_line_quarantine(spark, root, str(tmp_path)).count() for _ in range(2))
    passed = spark.read.parquet(f"{tmp_path}/run=*/passed").count()
    assert first == second and passed + first + second == 2 * spark.read.parquet(f"{root}/raw_records.parquet").count()
