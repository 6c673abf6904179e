"""Publishing records in every wire layout, in order, and repairing a stored changelog."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from keytally import schemas
from keytally.functions import wire
from keytally.operators import changelog as cl
from keytally.operators.rollup import count_by_key, window_count
from keytally.operators.records import keyed_records
from keytally.plans import repair, republish
from keytally.sources import topics
from keytally.sources.dump import decode_windows, encode_records
from tests.conftest import assert_same_rows, duck_for

T0 = dt.datetime(2024, 1, 1)


def _new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_every_layout_survives_a_write_and_a_decode(spark):
    rows = [(0, 0, T0, "é|a", "x|é|a ", 5), (0, 1, T0, "", "", -1), (1, 0, T0, None, None, 2 ** 40)]
    df = spark.createDataFrame(rows, "partition int, offset long, ts timestamp, key string, line string, n long")
    df = df.withColumn("window_start", F.col("ts"))
    folder = _new_folder()
    for layout, value in (("string", "line"), ("long", "n"), ("windowed", "n")):
        topics.topic_sink(df, f"{folder}/{layout}", layout, value=value)
    text = spark.read.parquet(f"{folder}/string").select("partition", "offset", "timestamp", wire.utf8_text("key"), wire.utf8_text("value"))
    assert sorted(map(tuple, text.collect())) == sorted(r[:5] for r in rows)
    numbers = spark.read.parquet(f"{folder}/long").select("partition", "offset", wire.utf8_text("key"), wire.bytes_to_long("value"))
    assert sorted(map(tuple, numbers.collect())) == sorted((*r[:2], r[3], r[5]) for r in rows)
    windows = decode_windows(spark.read.parquet(f"{folder}/windowed").withColumn("topic", F.lit("windows")))
    got = {(r.key, r.window_start, r.value) for r in windows.collect()}
    assert got == {("é|a", T0, 5), ("", T0, -1), (None, None, 2 ** 40)}
    with pytest.raises(ValueError):
        topics.topic_sink(df, f"{folder}/none", "other")


def test_event_time_travels_in_a_header(spark):
    df = spark.createDataFrame([(T0, "a", 3)], "ts timestamp, key string, n long")
    row = topics.kafka_rows(encode_records(df, "long")).withColumn("at", topics.event_time()).first()
    assert (bytes(row.key), bytes(row.value), row.at) == (b"a", (3).to_bytes(8, "big"), T0)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_archive_republished_in_order(spark, data_root, size):
    root, topic = f"{data_root}/{size}", f"{_new_folder()}/lines"
    published = republish.archive_republish_job(spark, root, topic)
    assert_same_rows(published, duck_for(root), republish.ARCHIVE_REPUBLISH_JOB_SQL)
    # files in the order of their names hold one ascending run of records
    placed = published.select("partition", "offset", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"))
    rows = sorted(placed.collect(), key=lambda r: (r.file, r.at))
    assert [r[:2] for r in rows] == sorted(r[:2] for r in rows)
    # counting the published lines gives the archive's totals
    lines = published.select("partition", "offset", wire.utf8_text("value").alias("value"))
    want = count_by_key(keyed_records(topics.read_table(spark, root, "raw_records")))
    assert sorted(count_by_key(keyed_records(lines)).collect()) == sorted(want.collect())


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_a_repaired_changelog_equals_the_counts(spark, data_root, size):
    root, published = f"{data_root}/{size}", f"{_new_folder()}/published"
    batch = repair.window_log_repair_job(spark, root, published=published)
    assert_same_rows(batch, duck_for(root), repair.WINDOW_LOG_REPAIR_JOB_SQL)
    log = repair.stored_changelog(spark, root, published)
    now = cl.latest_per_window(log).where("total <> 0").select("window_start", "window_end", "key", "total")
    right = window_count(keyed_records(topics.read_table(spark, root, "raw_records"), "ts"))
    assert sorted(now.collect()) == sorted(right.collect())
    assert repair.window_log_repair_job(spark, root, published=published).count() == 0


def test_repair_of_a_period(spark):
    # lines: a twice at 10:00, a once at 10:01, b once at 10:02; the log has a wrong, c too many and b late
    at = lambda minute, second=0: T0 + dt.timedelta(hours=10, minutes=minute, seconds=second)
    root = _new_folder()
    lines = [(0, i, t, None, f"x|{k}") for i, (t, k) in enumerate([(at(0), "a"), (at(0, 59), "a"), (at(1), "a"), (at(2), "b")])]
    spark.createDataFrame(lines + lines[:1], schemas.RAW_RECORDS).write.parquet(topics.table_path(root, "raw_records"))
    log = [(3, at(0), at(1), "a", 2), (7, at(0), at(1), "a", 1), (5, at(1), at(2), "c", 4), (5, at(1), at(2), "a", 1)]
    spark.createDataFrame(log + log[:1], schemas.WINDOW_LOG).write.parquet(topics.table_path(root, "window_log"))
    published = f"{root}/published"
    runs = [repair.window_log_repair_job(spark, root, start, stop, published).collect()
            for start, stop in ((at(0, 1), at(2)), (None, at(2)), (None, None), (None, None))]
    assert [sorted(map(tuple, r)) for r in runs] == [
        [(8, at(1), at(2), "c", 0)], [(9, at(0), at(1), "a", 2)], [(10, at(2), at(3), "b", 1)], []]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_restored_topics(spark, data_root, size):
    root = f"{data_root}/{size}"
    assert_same_rows(republish.broker_restore_job(spark, root), duck_for(root), republish.BROKER_RESTORE_JOB_SQL)


def test_a_restore_that_stopped_halfway_repeats_no_record(spark, data_root, monkeypatch):
    root, folder = f"{data_root}/sf0.001", f"{_new_folder()}/topics"
    move, moved = republish.fs.move_folder, []

    def interrupted(session, source, target):
        if len(moved) == 2:
            moved.append("stopped")
            raise OSError("stopped")
        moved.append(target)
        move(session, source, target)

    monkeypatch.setattr(republish.fs, "move_folder", interrupted)
    with pytest.raises(OSError, match="stopped"):
        republish.broker_restore_job(spark, root, folder)
    again = republish.broker_restore_job(spark, root, folder)
    assert len(moved) == 5
    assert_same_rows(again, duck_for(root), republish.BROKER_RESTORE_JOB_SQL)
    # key 'a' and a window start of 2024-01-01 as bytes
    window = spark.createDataFrame([("a", T0, 1)], "key string, window_start timestamp, n long")
    assert encode_records(window, "windowed", time_col="window_start").first().key.hex().upper() == "610000018CC251F400"
