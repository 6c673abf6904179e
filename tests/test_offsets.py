"""Positions in a topic, worked out by hand, and the plans of the joins that use them."""

from __future__ import annotations

import datetime as dt

import pytest

from keytally import schemas
from keytally.operators import offsets

T0 = dt.datetime(2024, 1, 1)


def at(second):
    return T0 + dt.timedelta(seconds=second)


@pytest.fixture(scope="module")
def raw(spark):
    # partition 0: offsets 0, 1, 2, 5 (3 and 4 missing; 1 delivered twice; 2 older than 1); partition 1: 0 and 1
    rows = [(0, 0, at(0)), (0, 1, at(50)), (0, 1, at(50)), (0, 2, at(10)), (0, 5, at(60)), (1, 0, at(5)), (1, 1, at(6))]
    return spark.createDataFrame([(*r, None, "x|a") for r in rows], schemas.RAW_RECORDS)


@pytest.fixture(scope="module")
def commits(spark):
    # g at partition 0: 5, then back to 1, tied with 2; beyond the end of partition 1; on partition 2, which is empty
    rows = [("g", 0, 5, at(1)), ("g", 0, 1, at(9)), ("g", 0, 2, at(9)), ("g", 1, 7, at(3)), ("g", 2, 0, at(3)), ("h", 0, 0, at(1))]
    return spark.createDataFrame(rows, "group_id string, partition int, committed_offset long, commit_ts timestamp")


def test_replay_keeps_older_records_behind_the_first(raw):
    got = sorted((r.partition, r.offset) for r in offsets.replay_from_time(raw, at(40)).collect())
    assert got == [(0, 1), (0, 2), (0, 5)]


def test_resume_from_commits(raw, commits):
    assert sorted((r.partition, r.offset) for r in offsets.resume_from_commits(raw, commits, "g").collect()) == [(0, 2), (0, 5)]
    # h never committed partition 1
    assert offsets.resume_from_commits(raw, commits, "h").count() == 6


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 17])
def test_consumer_lag(raw, commits, monkeypatch, chunk):
    monkeypatch.setattr(offsets, "_CHUNK", chunk)
    got = sorted(tuple(r) for r in offsets.consumer_lag(raw, commits).collect())
    assert got == [("g", 0, 2, 6, 4, 2), ("g", 1, 7, 2, -5, 0), ("g", 2, 0, 0, 0, 0), ("h", 0, 0, 6, 6, 4)]


def test_resets(raw, commits):
    got = [(r.group_id, r.partition, r.previous_offset, r.committed_offset, r.reread)
           for r in offsets.offset_resets(commits).collect()]
    assert got == [("g", 0, 5, 1, 4)]


def test_records_are_not_shuffled_to_find_their_position(spark, raw, commits):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # stands in for a large topic
    try:
        for df in (offsets.replay_from_time(raw, at(40)), offsets.resume_from_commits(raw, commits, "g")):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
