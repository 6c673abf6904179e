"""Busy networks by hand."""

from __future__ import annotations

from keytally.operators.networks import busy_networks


def test_a_block_counts_what_its_reported_members_leave(spark):
    counts = [("10.1.1.1", 40), ("10.1.1.2", 9), ("10.1.1.3", 9), ("10.1.2.1", 9), ("10.2.0.0", 5), ("10.3.0.255", 5), ("9.9.9.9", 23),
              ("10.1.1.256", 99), ("10.1.1.01", 99), ("10.1.1", 99), ("10.1.1.1\n", 99), ("", 99), ("-", 99)]
    got = busy_networks(spark.createDataFrame(counts, "key string, count long"), one_in=10).collect()
    # of 100 records; 10.1.2 leaves 9 to 10.1, which with 10.2 and 10.3 make 19 for 10
    assert sorted(map(tuple, got)) == [("10", 8, 77, 19), ("10.1.1", 24, 58, 18), ("10.1.1.1", 32, 40, 40), ("9.9.9.9", 32, 23, 23)]


def test_no_address(spark):
    assert busy_networks(spark.createDataFrame([("a", 1)], "key string, count long")).count() == 0
