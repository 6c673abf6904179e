"""Visits by hand, and against a plain loop for any chunk size."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from keytally.operators.visits import client_visits

T0 = dt.datetime(2024, 1, 1)


def _visits(spark, records, **options):
    rows = [(key, T0 + dt.timedelta(seconds=s)) for key, s in records]
    got = client_visits(spark.createDataFrame(rows, "key string, ts timestamp"), **options)
    return sorted((r.key, (r.session_start - T0).total_seconds(), (r.session_end - T0).total_seconds(), r.records)
                  for r in got.collect())


def test_silence_up_to_the_gap_joins(spark):
    # a: exactly the gap of 60 s after 10, then 60.001 s of silence; equal times are one visit; order does not matter
    records = [("a", 130.001), ("a", 10), ("a", 70), ("b", 5), ("b", 5), ("", 0)]
    assert _visits(spark, records, gap="60 seconds") == [("", 0, 0, 1), ("a", 10, 70, 2), ("a", 130.001, 130.001, 1), ("b", 5, 5, 2)]


def test_no_records(spark):
    assert _visits(spark, []) == []


def _plain(records, gap):
    found = []
    for key, s in sorted(records):
        if found and found[-1][0] == key and s - found[-1][2] <= gap:
            found[-1][2:] = [s, found[-1][3] + 1]
        else:
            found.append([key, s, s, 1])
    return [tuple(v) for v in found]


@pytest.mark.parametrize("chunk", [1, 2, 3, 1000])
def test_results_do_not_depend_on_the_chunk(spark, chunk):
    rng = random.Random(5)
    records = [(rng.choice("aaab"), float(rng.randrange(6000))) for _ in range(500)]
    records += [("steady", float(s)) for s in range(0, 3000, 20)]  # one visit over many chunks
    assert _visits(spark, records, gap="20 seconds", chunk=chunk) == _plain(records, 20)
    assert _visits(spark, records, gap="0 seconds", chunk=chunk) == _plain(records, 0)
