"""Leaderboards as they stood at a moment, and the delay of publishing, by hand."""

from __future__ import annotations

import datetime as dt

from keytally import schemas
from keytally.operators import settling


def _at(text):
    return dt.datetime.fromisoformat(f"2024-01-01T{text}")


def _topic(spark, *updates):
    """Updates (publish time, window, key, total) in the order of their offsets."""
    rows = [(0, i, _at(p), _at(w), _at(w) + dt.timedelta(minutes=1), k, t) for i, (p, w, k, t) in enumerate(updates)]
    return spark.createDataFrame(rows, schemas.WINDOW_TOPIC)


def test_a_late_update_changes_only_the_final_board(spark):
    topic = _topic(spark, ("10:31:05", "10:30", "a", 3), ("10:40:10", "10:30", "a", 5), ("10:59:30", "10:59", "b", 4),
                   ("11:20:00", "10:30", "a", 1), ("12:30:00", "11:00", "c", 9))
    topic = topic.union(topic.limit(1))  # a copy of the first update
    got = {r.as_of: tuple(r)[1:] for r in settling.settling_report(topic, k=2).collect()}
    # at 11:00: a 5, b 4; in the end c 9, b 4, a 1; the window of 11:00 is also in the range of 12:00
    assert got == {_at("11:00"): (9, 14, 1, _at("12:30")), _at("12:00"): (0, 9, 0, _at("12:30"))}


def test_ties_and_short_ranges(spark):
    topic = _topic(spark, ("10:58:00", "10:57", "b", 2), ("10:58:00", "10:57", "b", 1), ("11:00:00", "10:58", "a", 1),
                   ("10:20:00", "10:10", "z", 50))
    # of updates published together the higher offset wins; one published at the hour is seen then; 10:10 is in no range
    got = [tuple(r) for r in settling.settling_report(topic, n=5, k=1).collect()]
    assert got == [(_at("11:00"), 2, 2, 1, _at("11:00"))]


def test_delay_after_the_window_closed(spark):
    topic = _topic(spark, ("10:00:40", "10:00", "a", 1), ("10:03:05.250", "10:00", "b", 1), ("10:01:30", "10:01", "a", 1))
    got = {r.window_start: r.delay_seconds for r in settling.publish_delay(topic).collect()}
    assert got == {_at("10:00"): 125.25, _at("10:01"): -30.0}
