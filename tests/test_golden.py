"""Worked cases on small rows built here, including odd ones (nulls, copies, late and boundary times)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keytally import schemas
from keytally.functions.keys import last_field, malformed_reason, normal_form
from keytally.operators import changelog as cl
from keytally.operators import lateness as late
from keytally.operators import leaderboard as lb
from keytally.operators import offsets as off
from keytally.operators import records as rec
from keytally.operators import rollup

T0 = dt.datetime(2024, 1, 1)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


LAST_FIELD_CASES = [
    ("a|b", "b"), ("a|b|c", "c"), ("abc", "abc"), ("a|b|", "b"), ("a||", "a"), ("|b", "b"),
    ("a||b", "b"), ("a| ", " "), ("a|B", "B"), ("", ""), ("|", None), ("|||", None), (None, None),
    (" 10.0.0.1\t", " 10.0.0.1\t"), ("x|" + "z" * 5000, "z" * 5000),
]


def test_last_field(spark):
    df = spark.createDataFrame([(v,) for v, _ in LAST_FIELD_CASES], "value string")
    got = [r[0] for r in df.select(last_field("value")).collect()]
    assert got == [k for _, k in LAST_FIELD_CASES]


def test_last_field_other_delimiter(spark):
    df = spark.createDataFrame([("a;b;;",), ("a::b::",), (";;",)], "value string")
    assert [r[0] for r in df.select(last_field("value", ";")).collect()] == ["b", "a::b::", None]
    assert [r[0] for r in df.select(last_field("value", "::")).collect()] == ["a;b;;", "b", ";;"]


def test_malformed_reason_and_normal_form(spark):
    df = spark.createDataFrame([(None,), ("|",), ("",), (" | ",), ("a",)], "value string")
    assert [r[0] for r in df.select(malformed_reason("value")).collect()] == [
        "null_value", "only_delimiters", None, None, None]
    keys = spark.createDataFrame([(" AbC\t",), ("FE80::1",)], "key string")
    assert [r[0] for r in keys.select(normal_form("key")).collect()] == ["abc", "fe80::1"]


def _raw(spark, rows):
    """(partition, offset, seconds, value) rows as an ingest table."""
    data = [(p, o, at(s), str(o), v) for p, o, s, v in rows]
    return spark.createDataFrame(data, schemas.RAW_RECORDS)


def test_bucket_count_boundary_and_late(spark):
    # arrival order a@1 b@31 a@5 b@40 a@6 c@61, with a copy of the second record
    raw = _raw(spark, [(0, 0, 1, "x|a"), (0, 1, 31, "x|b"), (0, 1, 31, "x|b"), (0, 2, 5, "x|a"),
                       (0, 3, 40, "x|b"), (0, 4, 6, "x|a"), (0, 5, 61, "x|c"), (0, 6, 30, "x|a")])
    keyed = rec.keyed_records(raw, "ts")
    got = sorted((r.ts, r.key, r.n) for r in rollup.bucket_count(keyed).collect())
    ms100 = dt.timedelta(milliseconds=100)
    assert got == [(at(0) + ms100, "a", 3), (at(30) + ms100, "a", 1), (at(30) + ms100, "b", 2),
                   (at(60) + ms100, "c", 1)]
    assert sorted((r.key, r["count"]) for r in rollup.count_by_key(keyed).collect()) == [
        ("a", 4), ("b", 2), ("c", 1)]


def test_late_split_flags_per_partition(spark):
    raw = _raw(spark, [(0, 0, 1, "a"), (0, 1, 31, "b"), (0, 2, 5, "a"), (0, 3, 40, "b"), (0, 4, 6, "a"),
                       (1, 0, 5, "z"), (1, 1, 2, "z")])
    got = {(r.partition, r.offset): r.is_late for r in late.late_record_split(raw).collect()}
    assert got == {(0, 0): False, (0, 1): False, (0, 2): True, (0, 3): False, (0, 4): True,
                   (1, 0): False, (1, 1): False}


@pytest.mark.parametrize("chunk", [1, 2, 3, 7, 1000])
def test_history_same_for_any_chunk(spark, sf, chunk):
    from keytally.sources.topics import read_table

    raw = read_table(spark, sf, "raw_records").where(F.col("partition") < 2)
    base = late.partition_history(raw, chunk=1 << 20)
    other = late.partition_history(raw, chunk=chunk)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_offsets_for_time_and_replay(spark):
    raw = _raw(spark, [(0, 0, 10, "a"), (0, 1, 70, "b"), (0, 2, 20, "c"), (0, 3, 80, "d"),
                       (1, 0, 5, "e"), (1, 1, 15, "f"), (0, 2, 20, "c")])
    got = sorted(tuple(r) for r in off.offsets_for_time(raw, at(60)).collect())
    assert got == [(0, 1), (1, None)]
    replay = sorted((r.partition, r.offset) for r in off.replay_from_time(raw, at(60)).collect())
    assert replay == [(0, 1), (0, 2), (0, 3)]


def _log(spark, rows):
    data = [(seq, at(ws), at(ws + 60), key, total) for seq, ws, key, total in rows]
    return spark.createDataFrame(data, schemas.WINDOW_LOG)


LOOKBACK_LOG = [(0, 0, "a", 9), (1, 60, "a", 2), (2, 60, "b", 4), (3, 60, "a", 5), (4, 120, "a", 1),
                (5, 0, "a", 10), (6, 120, "c", 6), (7, 180, "b", 3), (8, 240, "a", 7), (2, 60, "b", 4)]


def test_lookback_leaderboard(spark):
    log = _log(spark, LOOKBACK_LOG)
    rng = lb.Lookback.of(at(200), n=2)
    assert [tuple(r) for r in lb.lookback_leaderboard(log, rng).collect()] == [("b", 7), ("a", 6), ("c", 6)]
    rng = lb.Lookback.of(at(200), n=2, include_current=False)
    assert [tuple(r) for r in lb.lookback_leaderboard(log, rng).collect()] == [("a", 6), ("c", 6), ("b", 4)]
    assert [tuple(r) for r in lb.lookback_leaderboard(log, lb.Lookback.of(at(200), 2), limit=1).collect()] == [
        ("b", 7)]


def test_older_update_changes_nothing(spark):
    log = _log(spark, LOOKBACK_LOG)
    older = _log(spark, LOOKBACK_LOG + [(-1, 60, "a", 1000)])
    rng = lb.Lookback.of(at(200), 2)
    assert lb.lookback_leaderboard(log, rng).collect() == lb.lookback_leaderboard(older, rng).collect()


def test_compaction_is_idempotent(spark):
    log = _log(spark, LOOKBACK_LOG)
    once = cl.latest_per_window(log)
    twice = cl.latest_per_window(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_merge_latest_keeps_newer(spark):
    cur = spark.createDataFrame([("a", 5, 10), ("b", 1, 3)], "key string, total long, seq long")
    upd = spark.createDataFrame([("a", 4, 9), ("b", 2, 4), ("c", 7, 1)], "key string, total long, seq long")
    once = cl.merge_latest(cur, upd, ["key"])
    twice = cl.merge_latest(once, upd, ["key"])
    assert sorted(tuple(r) for r in once.collect()) == [("a", 5, 10), ("b", 2, 4), ("c", 7, 1)]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_window_sum_rejects_bad_size(spark):
    parts = spark.createDataFrame([], schemas.PARTIALS)
    with pytest.raises(ValueError):
        rollup.window_sum(parts, "45 seconds")
    rollup.window_sum(parts, "90 seconds")


def test_per_window_top_keys_ranks_without_ties(spark):
    log = _log(spark, [(1, 0, "b", 5), (1, 0, "a", 5), (1, 0, "c", 1), (1, 60, "z", 2)])
    got = [tuple(r) for r in lb.per_window_top_keys(cl.latest_per_window(log), k=2)
           .orderBy("window_start", "rank").collect()]
    assert got == [(at(0), 1, "a", 5), (at(0), 2, "b", 5), (at(60), 1, "z", 2)]


def test_hourly_series_matches_single_boards(spark, sf):
    from keytally.sources.topics import read_table

    log = read_table(spark, sf, "window_log")
    compacted = cl.latest_per_window(log)
    start, stop = dt.datetime(2026, 3, 3, 5), dt.datetime(2026, 3, 3, 8)
    series = lb.hourly_leaderboard_series(compacted, start, stop, k=5, n=90).collect()
    for h in range(5, 9):
        as_of = dt.datetime(2026, 3, 3, h)
        board = lb.lookback_leaderboard(log, lb.Lookback.of(as_of, 90), limit=5).collect()
        assert [(r.key, r.total) for r in board] == [(r.key, r.total) for r in series if r.as_of == as_of]


def test_generated_events(spark):
    from keytally.sources.generate import generate_events

    df = generate_events(spark, 20000, step="1 second", seed=7, partitions=4)
    rows = df.collect()
    assert len(rows) == 20000 and {r.partition for r in rows} == {0, 1, 2, 3}
    assert all(len(r.value) == 3 and r.value[1] == "|" and r.key == str(int(r.ts.replace(
        tzinfo=dt.timezone.utc).timestamp() * 1000)) for r in rows[:50])
    letters = [c for r in rows for c in (r.value[0], r.value[2])]
    share_a = letters.count("a") / len(letters)
    share_z = letters.count("z") / len(letters)
    assert abs(share_a - 5 / 122) < 0.006 and abs(share_z - 4 / 122) < 0.006
    again = generate_events(spark, 20000, step="1 second", seed=7, partitions=4).collect()
    assert rows == again


def test_quarantine_writes_side_table_and_counts(spark, sf, tmp_path):
    from keytally.plans import ingest
    from keytally.sources.topics import read_table

    folder = str(tmp_path / "q")
    rows = ingest.malformed_line_quarantine(spark, sf, quarantine=folder)
    counts = {r.reason: r.rows for r in spark.read.parquet(f"{folder}/run=*/counts").collect()}
    assert counts == {r.reason: r["count"] for r in rows.groupBy("reason").count().collect()}
    good, _ = rec.split_malformed(read_table(spark, sf, "raw_records"), str(tmp_path / "q2"))
    assert good.count() + rows.count() == read_table(spark, sf, "raw_records").count()


def test_topic_sink_wire_round_trip(spark, tmp_path):
    from keytally.functions import wire
    from keytally.sources.topics import topic_sink

    parts = spark.createDataFrame([(0, 0, at(0.1), "a", 3), (0, 1, at(30.1), "é", -1)], schemas.PARTIALS)
    topic_sink(parts, str(tmp_path / "t"), layout="long")
    back = spark.read.parquet(str(tmp_path / "t"))
    got = sorted((r.partition, r.offset, r.timestamp, r.k, r.n) for r in back.select(
        "partition", "offset", "timestamp", wire.utf8_text("key").alias("k"), wire.bytes_to_long("value").alias("n")
    ).collect())
    assert got == [(0, 0, at(0.1), "a", 3), (0, 1, at(30.1), "é", -1)]


def test_compaction_write_is_idempotent_and_versioned(spark, sf, tmp_path):
    from keytally.plans import state_tables as st
    from keytally.sources import tables as vt
    from keytally.sources.topics import read_table

    target = str(tmp_path / "state")
    log = read_table(spark, sf, "window_log")
    first = sorted(st.compact_window_log(log, target).collect())
    version, parts = vt.current_version(spark, target)
    second = sorted(st.compact_window_log(log, target).collect())
    assert first == second == sorted(cl.latest_per_window(log).collect())
    assert vt.current_version(spark, target)[0] == version + 1
    # the folders of the earlier version stay readable for a reader that started before
    old = spark.read.parquet(*[f"{target}/{p}" for p in parts.values()])
    assert sorted(old.select(*st.WINDOW_STATE.fieldNames()).collect()) == first
    assert all(p.startswith("20") for p in parts)


def test_generated_stream(spark, tmp_path):
    from keytally.sources.generate import generate_stream

    stream = generate_stream(spark, rows_per_second=50, seed=1, partitions=2)
    query = (stream.writeStream.format("memory").queryName("generated_under_test")
                   .option("checkpointLocation", str(tmp_path / "ck")).trigger(processingTime="1 second").start())
    try:
        # a rate source never runs dry, so let it run a few triggers and stop it
        query.awaitTermination(5)
    finally:
        query.stop()
    rows = spark.sql("SELECT * FROM generated_under_test").collect()
    assert rows and {r.partition for r in rows} <= {0, 1}
    assert all(len(r.value) == 3 and r.value[1] == "|" for r in rows)
