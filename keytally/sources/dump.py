"""Binary topic dumps: decode each topic's wire layout into typed rows, and back.

A dump row is (topic, partition, offset, timestamp, key BINARY, value BINARY).
Layouts: ``lines`` string/string; ``partials`` and ``counts`` string/long;
``windows`` windowed-string/long (client bytes + 8-byte window start in ms).
Decoding never fails on bad bytes: text is repaired with U+FFFD and a long
of the wrong width decodes to null, and :func:`corrupt_records` says why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.timefmt import parse_duration, shift_micros
from keytally.functions.wire import (
    bytes_to_long,
    long_to_bytes,
    utf8_text,
    utf8_valid,
    window_key_bytes,
    window_key_client,
    window_key_start_ms,
)

LAYOUTS = ("string", "long", "windowed")


# 0001-01-01 to 9999-12-31, in epoch milliseconds.
_TIME_RANGE_MS = (-62_135_596_800_000, 253_402_214_400_000)


def decode_lines(dump: DataFrame) -> DataFrame:
    """Typed text records of the ``lines`` topic, with ``valid`` for the value's UTF-8."""
    return (dump.where(F.col("topic") == "lines")
                .select("partition", "offset", "timestamp",
                        utf8_text("key").alias("key"), utf8_text("value").alias("value"),
                        utf8_valid("value").alias("valid")))


def decode_counts(dump: DataFrame, topics=("partials", "counts")) -> DataFrame:
    """Typed (client, long) records of the string/long topics."""
    return (dump.where(F.col("topic").isin(*topics))
                .select("topic", "partition", "offset", "timestamp",
                        utf8_text("key").alias("key"), bytes_to_long("value").alias("value")))


def decode_windows(dump: DataFrame, size: str = "1 minute", topic: str = "windows") -> DataFrame:
    """Typed rows of the windowed changelog topic: client, window bounds and total.

    A key whose last eight bytes are no time from year 1 to 9999 has null bounds.
    """
    size_us = parse_duration(size)
    millis = window_key_start_ms("key")
    start = F.when(millis.between(*_TIME_RANGE_MS), F.timestamp_millis(millis))
    return (dump.where(F.col("topic") == topic)
                .select("partition", "offset", "timestamp",
                        utf8_text(window_key_client("key")).alias("key"),
                        start.alias("window_start"), shift_micros(start, size_us).alias("window_end"),
                        bytes_to_long("value").alias("value")))


def topic_decode(dump: DataFrame, layout: str, topic: str, window_size: str = "1 minute") -> DataFrame:
    """Decode one topic of a dump under ``layout`` ('string', 'long' or 'windowed')."""
    if layout == "string":
        return decode_lines(dump.where(F.col("topic") == topic).withColumn("topic", F.lit("lines")))
    if layout == "long":
        return decode_counts(dump, (topic,))
    if layout == "windowed":
        return decode_windows(dump, window_size, topic)
    raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")


def corrupt_records(dump: DataFrame) -> DataFrame:
    """One row per (record, reason) for dump records that do not decode cleanly."""
    t, k, v = F.col("topic"), F.col("key"), F.col("value")
    long_topic = t.isin("partials", "counts", "windows")
    text_key = F.when(t == "windows", window_key_client(k)).otherwise(k)
    checks = [
        ("null_key", k.isNull()),
        ("tombstone", v.isNull()),
        ("invalid_utf8",
         (t.isin("lines", "partials", "counts", "windows") & (utf8_valid(text_key) == F.lit(False)))
         | ((t == "lines") & (utf8_valid(v) == F.lit(False)))),
        ("bad_long", long_topic & v.isNotNull() & (F.length(v) != 8)),
        ("short_window_key", (t == "windows") & k.isNotNull() & (F.length(k) < 8)),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda x: x.isNotNull())
    return (dump.select("topic", "partition", "offset", F.explode(reasons).alias("reason")))


def dump_partition_summary(dump: DataFrame) -> DataFrame:
    """Per (topic, partition): records, offset range, missing offsets, tombstones, time range."""
    per_offset = dump.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.col("value").isNull().cast("long")).alias("_tomb"),
        F.min("timestamp").alias("_min"), F.max("timestamp").alias("_max"))
    return (per_offset.groupBy("topic", "partition").agg(
                F.sum("_rows").alias("records"), F.min("offset").alias("first_offset"),
                F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("_distinct"),
                F.sum("_tomb").alias("tombstones"), F.min("_min").alias("min_ts"),
                F.max("_max").alias("max_ts"))
            .select("topic", "partition", "records", "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_distinct")).alias("missing"),
                    "tombstones", "min_ts", "max_ts"))


def encode_records(df: DataFrame, layout: str, key: str = "key", value: str = "n", time_col: str = "ts",
                   window: str = "window_start") -> DataFrame:
    """Wire form (key, value, timestamp) of records under ``layout``, with their position if they have one.

    Each record keeps its own event time. 'windowed' takes the start of the window from ``window``.
    """
    forms = {
        "string": lambda: (F.encode(F.col(key), "UTF-8"), F.encode(F.col(value), "UTF-8")),
        "long": lambda: (F.encode(F.col(key), "UTF-8"), long_to_bytes(value)),
        "windowed": lambda: (window_key_bytes(key, window), long_to_bytes(value)),
    }
    if layout not in forms:
        raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
    key_bytes, value_bytes = forms[layout]()
    return df.select(*[c for c in ("partition", "offset") if c in df.columns], F.col(time_col).alias("timestamp"),
                     key_bytes.alias("key"), value_bytes.alias("value"))


def encode_string_long(df: DataFrame, key: str = "key", value: str = "n", time_col: str = "ts") -> DataFrame:
    """Wire form of string/long records, keeping each record's own event time."""
    return encode_records(df, "long", key, value, time_col)


def encode_window_changelog(log: DataFrame) -> DataFrame:
    """Windowed wire form of window changelog updates: key = client + start, value = total."""
    return log.select("seq", window_key_bytes("key", "window_start").alias("key"),
                      long_to_bytes("total").alias("value"))
