"""Leaderboards over ranges read only the dates of a changelog partitioned by date."""

from __future__ import annotations

import datetime as dt
import tempfile

from keytally.plans import leaderboards

DAY = dt.datetime(2024, 1, 10)


def test_ranges_read_only_their_dates(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/window_log"
    rows = [(DAY + dt.timedelta(days=d, minutes=m), DAY + dt.timedelta(days=d, minutes=m + 1), "a", 1, 10 * d + m,
             (DAY + dt.timedelta(days=d)).date()) for d in range(5) for m in (0, 30)]
    spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, key string, total long, seq long, dt date") \
         .write.partitionBy("dt").parquet(folder)
    monkeypatch.setattr(leaderboards, "_window_log", lambda spark, root: spark.read.parquet(folder))
    noon = DAY + dt.timedelta(days=2, hours=1)
    movers = leaderboards.leaderboard_movers(spark, "", as_of=noon, n=60)
    series = leaderboards.hourly_leaderboard_series(spark, "", start=noon, stop=noon, n=60)
    for df in (movers, series):
        files = [line for line in df._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).splitlines()
            if "PartitionFilters" in line]
        assert files and all("dt" in line for line in files)
    assert [(r.key, r.current_total, r.previous_total) for r in movers.collect()] == [("a", 2, 0)]
    assert [(r.as_of, r.key, r.total) for r in series.collect()] == [(noon, "a", 2)]
