"""The broker service: both published changelogs equal plain counts, also after a restart and while it runs."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest

from keytally import schemas
from keytally.sources.topics import table_path
from keytally.streaming import service

T0 = dt.datetime(2024, 1, 1)


def _client(value):
    """Last field of a line, None if it names no client."""
    if value is None:
        return None
    text = bytes(value).decode("utf-8", "replace")
    return text.rstrip("|").split("|")[-1] if text == "" or text.strip("|") else None


def _number(n):
    return n.to_bytes(8, "big", signed=True)


def _plain(records):
    """Both changelogs from (partition, offset, time, value): counts, and windows of closed buckets."""
    unique = {r[:2]: r for r in records}.values()
    newest = max(r[2] for r in unique)
    found = Counter()
    for _, _, at, value in unique:
        client = _client(value)
        if client is not None:
            ms = round((at - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
            found["counts", client.encode()] += 1
            if at - dt.timedelta(milliseconds=ms % 30000) + dt.timedelta(seconds=30) <= newest:
                found["windows", client.encode() + _number(ms - ms % 60000)] += 1
    return {key: _number(n) for key, n in found.items()}


def _totals(df):
    return {(r.topic, bytes(r.key)): bytes(r.value) for r in df.collect()}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_equals_plain_counts(spark, data_root, size):
    dump = spark.read.parquet(f"{data_root}/{size}/topic_dump.parquet").where("topic = 'lines'")
    records = [(r.partition, r.offset, r.timestamp, r.value) for r in dump.collect()]
    assert _totals(service.broker_service_job(spark, f"{data_root}/{size}")) == _plain(records)


def _land(spark, root, records):
    rows = [("lines", p, o, t, None, v) for p, o, t, v in records] + [("counts", 0, 0, T0 + dt.timedelta(days=9), b"a", b"")]
    spark.createDataFrame(rows, schemas.TOPIC_DUMP).coalesce(1).write.mode("append").parquet(table_path(root, "topic_dump"))


def _line(offset, seconds, value):
    return 0, offset, T0 + dt.timedelta(seconds=seconds), value


def test_restart_counts_nothing_twice(spark):
    root, folder = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    first = [_line(0, 0, b"x|a"), _line(1, 10, b"x|\xff|"), _line(2, 65, b"|"), _line(3, 70, b"")]
    then = [_line(4, 95, b"a"), _line(5, 200, b"x|a"), _line(6, 5, b"late|a")]
    _land(spark, root, first)
    assert _totals(service.broker_service_job(spark, root, folder=folder)) == _plain(first)
    _land(spark, root, then + first)  # with copies of all earlier lines
    want = _plain(first + then)
    # the line of second 5 came after its bucket had closed; it counts all-time only
    want["windows", b"a" + _number(1704067200000)] = _number(1)
    for _ in range(2):
        assert _totals(service.broker_service_job(spark, root, folder=folder)) == want


def test_leaderboard_can_be_read_while_it_runs(spark):
    root, folder = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    _land(spark, root, [_line(0, 0, b"x|a"), _line(1, 120, b"x|b")])
    queries = service.broker_service_job(spark, root, folder=folder, trigger={"processingTime": "1 second"})
    try:
        assert len(queries) == 4 and all(q.isActive for q in queries)
        boards = []
        for lines in ([], [_line(2, 150, b"x|b"), _line(3, 400, b"x|c")]):
            if lines:
                _land(spark, root, lines)
            for query in queries:
                query.processAllAvailable()
            boards.append({r.key: r.total for r in service.service_leaderboard(spark, folder).collect()})
    finally:
        for query in queries:
            query.stop()
    assert boards == [{"a": 1}, {"a": 1, "b": 2}]
