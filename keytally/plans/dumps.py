"""Jobs over binary topic dumps: decoding each layout, corruption and completeness reports,
and encoding tables back to wire form for publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytally.operators.records import unique_records
from keytally.plans._common import table
from keytally.sources import dump as wire


def decode_lines_dump(spark: SparkSession, root: str) -> DataFrame:
    """The ``lines`` topic of the dump as text records, with UTF-8 validity of the value."""
    return wire.decode_lines(table(spark, root, "topic_dump"))


def decode_counts_dump(spark: SparkSession, root: str) -> DataFrame:
    """The ``partials`` and ``counts`` topics of the dump as (client, long) records."""
    return wire.decode_counts(table(spark, root, "topic_dump"))


def decode_windows_dump(spark: SparkSession, root: str, size: str = "1 minute") -> DataFrame:
    """The ``windows`` topic of the dump as client, window bounds and total."""
    return wire.decode_windows(table(spark, root, "topic_dump"), size)


def corrupt_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Dump records that do not decode cleanly under their topic's layout, with reasons."""
    return wire.corrupt_records(table(spark, root, "topic_dump"))


def dump_partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per dumped (topic, partition): records, offset range, missing offsets, tombstones, time range."""
    return wire.dump_partition_summary(table(spark, root, "topic_dump"))


def encode_partials_wire(spark: SparkSession, root: str) -> DataFrame:
    """Distinct partial counts in the string/long wire layout, keeping their event times."""
    parts = unique_records(table(spark, root, "partials"), "ts", "key", "n")
    return wire.encode_string_long(parts, "key", "n", "ts")


def encode_window_changelog_wire(spark: SparkSession, root: str) -> DataFrame:
    """Window changelog updates in the windowed wire layout."""
    return wire.encode_window_changelog(table(spark, root, "window_log"))


# Reference SQL (DuckDB) stating what each job returns.

def _long_of(col: str) -> str:
    """8-byte big-endian two's-complement long of a blob; NULL unless exactly 8 bytes."""
    return (f"(CASE WHEN octet_length({col}) = 8 THEN CAST(CAST(('0x' || hex({col})) AS UBIGINT)::HUGEINT"
            f" - CASE WHEN hex({col}) >= '8' THEN 18446744073709551616::HUGEINT ELSE 0 END AS BIGINT) END)")


def _bytes_of(col: str) -> str:
    """8-byte big-endian blob of a BIGINT."""
    return f"unhex(lpad(hex(CAST({col} AS BIGINT)), 16, '0'))"


_WKEY = "(CASE WHEN octet_length(key) >= 8 THEN unhex(substr(hex(key), 1, 2 * octet_length(key) - 16)) END)"
_WSTART = "(CASE WHEN octet_length(key) >= 8 THEN unhex(substr(hex(key), 2 * octet_length(key) - 15, 16)) END)"

DUMP_PARTITION_SUMMARY_SQL = """SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset,
  max("offset") AS last_offset, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
  count(*) FILTER (WHERE value IS NULL) AS tombstones, min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM topic_dump GROUP BY 1, 2"""

CORRUPT_RECORD_REPORT_SQL = f"""SELECT topic, "partition", "offset", reason FROM (
  SELECT topic, "partition", "offset", 'null_key' AS reason FROM topic_dump WHERE key IS NULL
  UNION ALL SELECT topic, "partition", "offset", 'tombstone' FROM topic_dump WHERE value IS NULL
  UNION ALL SELECT topic, "partition", "offset", 'invalid_utf8' FROM topic_dump
    WHERE (topic IN ('lines', 'partials', 'counts') AND key IS NOT NULL AND try(decode(key)) IS NULL)
       OR (topic = 'windows' AND {_WKEY} IS NOT NULL AND try(decode({_WKEY})) IS NULL)
       OR (topic = 'lines' AND value IS NOT NULL AND try(decode(value)) IS NULL)
  UNION ALL SELECT topic, "partition", "offset", 'bad_long' FROM topic_dump
    WHERE topic IN ('partials', 'counts', 'windows') AND value IS NOT NULL AND octet_length(value) <> 8
  UNION ALL SELECT topic, "partition", "offset", 'short_window_key' FROM topic_dump
    WHERE topic = 'windows' AND key IS NOT NULL AND octet_length(key) < 8)"""

ENCODE_PARTIALS_WIRE_SQL = f"""SELECT "partition", "offset", ts AS "timestamp", encode(key) AS key, {_bytes_of("n")} AS value
FROM (SELECT DISTINCT "partition", "offset", ts, key, n FROM partials)"""

ENCODE_WINDOW_CHANGELOG_WIRE_SQL = f"""SELECT seq, encode(key) || {_bytes_of("epoch_ms(window_start)")} AS key,
  {_bytes_of("total")} AS value FROM window_log"""

# Decoding with replacement of invalid bytes has no DuckDB counterpart; these state the
# rows whose bytes are valid UTF-8, which tests compare against the decoded output.
DECODE_COUNTS_VALID_SQL = f"""SELECT topic, "partition", "offset", "timestamp", decode(key) AS key, {_long_of("value")} AS value
FROM topic_dump WHERE topic IN ('partials', 'counts') AND (key IS NULL OR try(decode(key)) IS NOT NULL)"""

DECODE_WINDOWS_VALID_SQL = f"""SELECT "partition", "offset", "timestamp", decode({_WKEY}) AS key,
  make_timestamptz({_long_of(_WSTART)} * 1000) AS window_start,
  make_timestamptz({_long_of(_WSTART)} * 1000 + 60000000) AS window_end, {_long_of("value")} AS value
FROM topic_dump WHERE topic = 'windows' AND ({_WKEY} IS NULL OR try(decode({_WKEY})) IS NOT NULL)"""
