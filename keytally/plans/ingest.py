"""Jobs over the ingest topic: keys, copies, quarantine, audit listings and rollups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.keys import DELIMITER, last_field, names_client
from keytally.operators import records as rec
from keytally.operators import rollup
from keytally.operators import networks, visits
from keytally.operators.lateness import DEFAULT_CHUNK, late_record_split as _late_split
from keytally.plans._common import keyed_lines, table
from keytally.session import run_folder
from keytally.plans._sql import KEYED_RECORDS, floor_ms, key_of, plus_ms, utc_day, utc_text


def key_by_last_field(spark: SparkSession, root: str, delimiter: str = DELIMITER) -> DataFrame:
    """Ingest records with the key replaced by the client of the line's last field."""
    return rec.key_by_last_field(table(spark, root, "raw_records"), delimiter)


def malformed_line_quarantine(spark: SparkSession, root: str, quarantine: str | None = None,
                              delimiter: str = DELIMITER) -> DataFrame:
    """Divert ingest rows whose line names no client to a quarantine table; return that table.

    Each run writes a folder of its own below ``quarantine``, with ``rows`` (the
    diverted rows with their reason, partitioned by reason), ``counts`` (rows per
    reason) and ``passed`` (all other rows, unchanged), and returns its own rows.
    """
    folder = f"{quarantine}/run={uuid.uuid4().hex}" if quarantine else run_folder(spark, "quarantine")
    good, counts = rec.split_malformed(table(spark, root, "raw_records"), f"{folder}/rows", delimiter)
    counts.write.parquet(f"{folder}/counts")
    good.write.parquet(f"{folder}/passed")
    schema = "partition int, offset bigint, ts timestamp, key string, value string, reason string"
    return spark.read.schema(schema).parquet(f"{folder}/rows")


def redelivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per ingest record with its number of delivered copies."""
    return rec.redelivery_dedup(table(spark, root, "raw_records"))


def record_audit_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered ingest record with formatted time and epoch ms."""
    return rec.record_listing(table(spark, root, "raw_records"))


def partials_audit_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered partial count with formatted bucket time and epoch ms."""
    return rec.partials_listing(table(spark, root, "partials"))


def window_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every window changelog update with formatted start and ms bounds."""
    return rec.window_listing(table(spark, root, "window_log"))


def count_by_key(spark: SparkSession, root: str, delimiter: str = DELIMITER) -> DataFrame:
    """All-time number of distinct ingest records per client."""
    return rollup.count_by_key(keyed_lines(spark, root, delimiter=delimiter))


def bucket_count(spark: SparkSession, root: str, size: str = "30 seconds") -> DataFrame:
    """Tier 1 in batch: records per client per bucket, stamped at bucket start + 100 ms."""
    return rollup.bucket_count(keyed_lines(spark, root, "ts"), size)


def window_sum(spark: SparkSession, root: str, size: str = "1 minute") -> DataFrame:
    """Tier 2 in batch: published partial counts summed per client per window."""
    return rollup.window_sum(table(spark, root, "partials"), size)


def raw_window_count(spark: SparkSession, root: str, size: str = "1 minute") -> DataFrame:
    """Records per client per window straight from the ingest topic."""
    return rollup.window_count(keyed_lines(spark, root, "ts"), size)


def multi_level_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Records per client at 30 s, 1 min, 1 h and 1 day grains."""
    raw = table(spark, root, "raw_records")
    tasks = rec.task_count(raw)
    return rollup.multi_level_rollup(rec.keyed_records(raw, "ts", tasks=tasks), tasks=tasks)


def distinct_keys_per_window(spark: SparkSession, root: str, size: str = "1 minute") -> DataFrame:
    """Distinct clients and keyed records per window."""
    return rollup.distinct_keys_per_window(keyed_lines(spark, root, "ts"), size)


def key_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per client: first and last time seen, records and partitions."""
    return rollup.key_first_last_seen(keyed_lines(spark, root, "ts"))


def new_keys_per_day(spark: SparkSession, root: str, delimiter: str = DELIMITER) -> DataFrame:
    """Per UTC day: clients seen for the first time and clients active."""
    raw = table(spark, root, "raw_records")
    rows = raw.where(names_client("value", delimiter)).select(last_field("value", delimiter).alias("key"), "ts")
    return rollup.new_keys_per_day(rows)


def hot_key_share(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Clients sending at least ``threshold`` of all distinct keyed records."""
    return rollup.hot_key_share(keyed_lines(spark, root), threshold)


def key_variant_report(spark: SparkSession, root: str) -> DataFrame:
    """Clients seen under several spellings that differ only in case or surrounding blanks."""
    return rollup.key_variants(keyed_lines(spark, root))


def on_time_bucket_count(spark: SparkSession, root: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Tier-1 counts as the legacy counter keeps them: 30 s buckets without late records."""
    raw = table(spark, root, "raw_records")
    keyed = raw.select("partition", "offset", "ts", last_field("value").alias("key"))
    flagged = _late_split(keyed, "30 seconds", cols=("key",), chunk=chunk)
    kept = flagged.where(F.col("key").isNotNull() & ~F.col("is_late"))
    return rollup.bucket_count(kept, "30 seconds")


def client_sessions(spark: SparkSession, root: str, gap: str = "30 minutes") -> DataFrame:
    """Each client's records grouped into visits that ``gap`` of silence separates."""
    return visits.client_visits(keyed_lines(spark, root, "ts"), gap)


def busy_network_report(spark: SparkSession, root: str, one_in: int = 100) -> DataFrame:
    """Networks that send a large share of all lines beyond what their busiest members explain."""
    return networks.busy_networks(rollup.count_by_key(keyed_lines(spark, root)), one_in)


# Reference SQL (DuckDB) stating what each job returns.

KEY_BY_LAST_FIELD_SQL = f"""SELECT "partition", "offset", ts, {key_of()} AS key, value
FROM raw_records WHERE {key_of()} IS NOT NULL"""

MALFORMED_LINE_QUARANTINE_SQL = """SELECT "partition", "offset", ts, key, value,
  CASE WHEN value IS NULL THEN 'null_value' ELSE 'only_delimiters' END AS reason
FROM raw_records WHERE value IS NULL OR (value <> '' AND rtrim(value, '|') = '')"""

REDELIVERY_DEDUP_SQL = """SELECT "partition", "offset", any_value(ts) AS ts, any_value(key) AS key,
  any_value(value) AS value, count(*) AS copies
FROM raw_records GROUP BY 1, 2"""

RECORD_AUDIT_LISTING_SQL = f"""SELECT "partition", "offset", {utc_text("ts")} AS time_text,
  epoch_ms(ts) AS epoch_ms, key, value FROM raw_records"""

PARTIALS_AUDIT_LISTING_SQL = f"""SELECT "partition", "offset", {utc_text("ts")} AS time_text,
  epoch_ms(ts) AS epoch_ms, key, n FROM partials"""

WINDOW_LISTING_SQL = f"""SELECT seq, key, {utc_text("window_start")} AS start_text,
  epoch_ms(window_start) AS start_ms, epoch_ms(window_end) AS end_ms, total FROM window_log"""

COUNT_BY_KEY_SQL = f"""SELECT key, count(*) AS count FROM ({KEYED_RECORDS}) GROUP BY key"""

BUCKET_COUNT_SQL = f"""SELECT {plus_ms(floor_ms("ts", 30000), 100)} AS ts, key, count(*) AS n
FROM ({KEYED_RECORDS}) GROUP BY ALL"""

WINDOW_SUM_SQL = f"""SELECT {floor_ms("ts", 60000)} AS window_start,
  {plus_ms(floor_ms("ts", 60000), 60000)} AS window_end, key, CAST(sum(n) AS BIGINT) AS total
FROM (SELECT DISTINCT "partition", "offset", ts, key, n FROM partials) GROUP BY ALL"""

RAW_WINDOW_COUNT_SQL = f"""SELECT {floor_ms("ts", 60000)} AS window_start,
  {plus_ms(floor_ms("ts", 60000), 60000)} AS window_end, key, count(*) AS count
FROM ({KEYED_RECORDS}) GROUP BY ALL"""

MULTI_LEVEL_ROLLUP_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS level, {floor_ms("ts", ms)} AS window_start, key, count(*) AS count
FROM ({KEYED_RECORDS}) GROUP BY ALL"""
    for name, ms in [("30s", 30000), ("1m", 60000), ("1h", 3600000), ("1d", 86400000)])

DISTINCT_KEYS_PER_WINDOW_SQL = f"""SELECT {floor_ms("ts", 60000)} AS window_start,
  count(DISTINCT key) AS keys, count(*) AS records FROM ({KEYED_RECORDS}) GROUP BY ALL"""

KEY_FIRST_LAST_SEEN_SQL = f"""SELECT key, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS records,
  count(DISTINCT "partition") AS partitions FROM ({KEYED_RECORDS}) GROUP BY key"""

NEW_KEYS_PER_DAY_SQL = f"""WITH kd AS (SELECT DISTINCT key, {utc_day("ts")} AS day FROM ({KEYED_RECORDS})),
first AS (SELECT key, min(day) AS day FROM kd GROUP BY key)
SELECT a.day, coalesce(f.new_keys, 0) AS new_keys, a.active_keys
FROM (SELECT day, count(*) AS active_keys FROM kd GROUP BY day) a
LEFT JOIN (SELECT day, count(*) AS new_keys FROM first GROUP BY day) f USING (day)"""

HOT_KEY_SHARE_SQL = f"""WITH c AS (SELECT key, count(*) AS records FROM ({KEYED_RECORDS}) GROUP BY key)
SELECT key, records, records / (SELECT sum(records) FROM c) AS share FROM c
WHERE records >= 0.01 * (SELECT sum(records) FROM c)"""

KEY_VARIANT_REPORT_SQL = f"""WITH c AS (SELECT key, count(*) AS n FROM ({KEYED_RECORDS}) GROUP BY key)
SELECT lower(regexp_replace(key, '^[ \t]+|[ \t]+$', '', 'g')) AS norm_key,
  list_sort(list(key)) AS spellings, CAST(sum(n) AS BIGINT) AS records
FROM c GROUP BY 1 HAVING count(*) >= 2"""

ON_TIME_BUCKET_COUNT_SQL = f"""WITH r AS (SELECT DISTINCT "partition", "offset", ts, value FROM raw_records),
h AS (SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM r)
SELECT {plus_ms(floor_ms("ts", 30000), 100)} AS ts, {key_of()} AS key, count(*) AS n FROM h
WHERE {key_of()} IS NOT NULL
  AND NOT coalesce(epoch_ms(ts) // 30000 < epoch_ms(prev_max) // 30000, false)
GROUP BY ALL"""

CLIENT_SESSIONS_SQL = f"""WITH r AS (SELECT key, ts, ts - lag(ts) OVER (PARTITION BY key ORDER BY ts) AS silence
  FROM ({KEYED_RECORDS})),
v AS (SELECT key, ts, count(*) FILTER (WHERE silence IS NULL OR silence > INTERVAL 30 MINUTE)
  OVER (PARTITION BY key ORDER BY ts) AS visit FROM r)
SELECT key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS records FROM v GROUP BY key, visit"""

_BYTE = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_BUSY = "rest * 100 >= (SELECT sum(records) FROM b4)"


def _wider_blocks(numbers: int) -> str:
    """Blocks with so many numbers, without what the level below has reported."""
    return f"""b{numbers} AS (SELECT array_to_string(string_split(block, '.')[:{numbers}], '.') AS block,
  sum(records) AS records, sum(CASE WHEN {_BUSY} THEN 0 ELSE rest END) AS rest FROM b{numbers + 1} GROUP BY 1)"""


BUSY_NETWORK_REPORT_SQL = (
    f"WITH b4 AS (SELECT key AS block, count(*) AS records, count(*) AS rest FROM ({KEYED_RECORDS}) "
    f"WHERE regexp_full_match(key, '{_BYTE}([.]{_BYTE}){{3}}') GROUP BY key), {', '.join(map(_wider_blocks, (3, 2, 1)))} "
    + " UNION ALL ".join(f"SELECT block, CAST({8 * n} AS BIGINT) AS bits, CAST(records AS BIGINT) AS records, "
                         f"CAST(rest AS BIGINT) AS rest FROM b{n} WHERE {_BUSY}" for n in (4, 3, 2, 1)))
