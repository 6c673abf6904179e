"""Dump decoders against a Python decoding of the same bytes, and wire round trips."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from keytally.functions import wire
from keytally.plans import dumps
from tests.conftest import assert_same_rows, duck_rows

EPOCH = dt.datetime(1970, 1, 1)


def _long(b):
    return None if b is None or len(b) != 8 else int.from_bytes(b, "big", signed=True)


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def test_decode_lines_matches_python(spark, sf, duck):
    want = {(p, o): (_text(k), _text(v), None if v is None else _is_utf8(v))
            for p, o, k, v in duck.execute(
                "SELECT \"partition\", \"offset\", key, value FROM topic_dump WHERE topic = 'lines'").fetchall()}
    got = {(r.partition, r.offset): (r.key, r.value, r.valid) for r in dumps.decode_lines_dump(spark, sf).collect()}
    assert got == want


def _is_utf8(b):
    try:
        bytes(b).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_decode_counts_matches_python(spark, sf, duck):
    want = {(t, p, o): (_text(k), _long(v)) for t, p, o, k, v in duck.execute(
        "SELECT topic, \"partition\", \"offset\", key, value FROM topic_dump WHERE topic IN ('partials','counts')"
    ).fetchall()}
    got = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in dumps.decode_counts_dump(spark, sf).collect()}
    assert got == want


def test_decode_windows_matches_python(spark, sf, duck):
    want = {}
    for p, o, k, v in duck.execute(
            "SELECT \"partition\", \"offset\", key, value FROM topic_dump WHERE topic = 'windows'").fetchall():
        if k is None or len(k) < 8:
            want[(p, o)] = (None, None, None, _long(v))
        else:
            start = EPOCH + dt.timedelta(milliseconds=_long(k[-8:]))
            want[(p, o)] = (_text(k[:-8]), start, start + dt.timedelta(minutes=1), _long(v))
    got = {(r.partition, r.offset): (r.key, r.window_start, r.window_end, r.value)
           for r in dumps.decode_windows_dump(spark, sf).collect()}
    assert got == want


def test_decode_valid_rows_match_sql(spark, sf, duck):
    valid = dumps.decode_counts_dump(spark, sf).where(~F.col("key").contains("�") | F.col("key").isNull())
    assert_same_rows(valid, duck, dumps.DECODE_COUNTS_VALID_SQL)


def test_wire_values(spark):
    # Worked values of the layouts: longs, windowed keys with ASCII and non-ASCII clients.
    start = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(3, "a", start), (-1, "é", start)], "n long, k string, s timestamp")
    rows = df.select(F.hex(wire.long_to_bytes("n")).alias("n"),
                     F.hex(wire.window_key_bytes("k", "s")).alias("w")).collect()
    assert [tuple(r) for r in rows] == [("0000000000000003", "610000018CC251F400"),
                                        ("FFFFFFFFFFFFFFFF", "C3A90000018CC251F400")]


def test_wire_round_trip(spark, sf):
    parts = dumps.encode_partials_wire(spark, sf)
    back = parts.select("partition", "offset", wire.utf8_text("key").alias("key"), wire.bytes_to_long("value").alias("n"))
    from keytally.sources.topics import read_table

    orig = read_table(spark, sf, "partials").select("partition", "offset", "key", "n").distinct()
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_window_changelog_round_trip(spark, sf):
    from keytally.sources.topics import read_table

    log = read_table(spark, sf, "window_log")
    enc = dumps.encode_window_changelog_wire(spark, sf)
    back = enc.select("seq", wire.utf8_text(wire.window_key_client("key")).alias("key"),
                      F.timestamp_millis(wire.window_key_start_ms("key")).alias("window_start"),
                      wire.bytes_to_long("value").alias("total"))
    orig = log.select("seq", "key", "window_start", "total")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_bad_long_widths_decode_to_null(spark):
    df = spark.createDataFrame([(bytes(4),), (None,), (bytes(9),), (bytes(8),)], "b binary")
    assert [r[0] for r in df.select(wire.bytes_to_long("b")).collect()] == [None, None, None, 0]


def test_corrupt_reasons_cover_dump(spark, sf, duck):
    reasons = {r[0] for r in dumps.corrupt_record_report(spark, sf).select("reason").distinct().collect()}
    assert reasons <= {"null_key", "tombstone", "invalid_utf8", "bad_long", "short_window_key"}
    assert duck_rows(duck, "SELECT count(*) FROM topic_dump WHERE value IS NULL")[0][0] == \
        dumps.corrupt_record_report(spark, sf).where("reason = 'tombstone'").count()


def test_topic_decode_by_layout(spark, sf):
    from keytally.sources import dump
    from keytally.sources.topics import read_table

    raw = read_table(spark, sf, "topic_dump")
    assert sorted(dump.topic_decode(raw, "long", "counts").collect()) == sorted(
        dump.decode_counts(raw, ("counts",)).collect())
    assert sorted(dump.topic_decode(raw, "windowed", "windows").collect()) == sorted(
        dump.decode_windows(raw).collect())
    lines = dump.topic_decode(raw, "string", "lines")
    assert lines.columns == ["partition", "offset", "timestamp", "key", "value", "valid"]
    assert lines.count() == raw.where("topic = 'lines'").count()
    with pytest.raises(ValueError):
        dump.topic_decode(raw, "avro", "lines")
