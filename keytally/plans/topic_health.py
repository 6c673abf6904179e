"""Topic health jobs: seeking by time, lateness, offset gaps, idle gaps, commits and lag.

``start=None`` replays the newest day: the newest record time minus one day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.keys import DELIMITER, last_field
from keytally.operators import lateness as late
from keytally.operators import offsets as off
from keytally.plans._common import latest, table
from keytally.plans._sql import key_of


def _raw(spark, root):
    return table(spark, root, "raw_records")


def _start(raw, start):
    return latest(raw, "ts") - dt.timedelta(days=1) if start is None else start


def offsets_for_time(spark: SparkSession, root: str, start=None) -> DataFrame:
    """Per ingest partition, the first offset at or after ``start`` (null if none)."""
    raw = _raw(spark, root)
    return off.offsets_for_time(raw, _start(raw, start))


def replay_from_time(spark: SparkSession, root: str, start=None) -> DataFrame:
    """Distinct ingest records from each partition's first offset at or after ``start``."""
    raw = _raw(spark, root)
    return off.replay_from_time(raw, _start(raw, start))


def late_record_split(spark: SparkSession, root: str, size: str = "30 seconds",
                      chunk: int = late.DEFAULT_CHUNK, late_location: str | None = None) -> DataFrame:
    """Distinct ingest records flagged ``is_late`` (older than the newest bucket opened before them).

    With ``late_location`` the late records are also appended to that side table.
    """
    flagged = late.late_record_split(_raw(spark, root), size, chunk=chunk)
    if late_location:
        late.write_late_records(flagged, late_location)
    return flagged


def partition_summary(spark: SparkSession, root: str, chunk: int = late.DEFAULT_CHUNK) -> DataFrame:
    """Per ingest partition: rows, records, offsets, missing offsets, time range and late records."""
    return late.partition_summary(_raw(spark, root), chunk=chunk)


def offset_gap_report(spark: SparkSession, root: str, chunk: int = late.DEFAULT_CHUNK) -> DataFrame:
    """Runs of offsets missing inside each ingest partition."""
    return late.offset_gaps(_raw(spark, root), chunk=chunk)


def idle_gap_report(spark: SparkSession, root: str, threshold: str = "30 seconds",
                    chunk: int = late.DEFAULT_CHUNK) -> DataFrame:
    """Consecutive records of a partition further apart in time than ``threshold``."""
    return late.idle_gaps(_raw(spark, root), threshold, chunk=chunk)


def watermark_delay_loss(spark: SparkSession, root: str, delays_seconds=(0, 60, 300, 3600, 21600),
                         chunk: int = late.DEFAULT_CHUNK) -> DataFrame:
    """Records a per-partition watermark would drop, for each candidate delay."""
    return late.watermark_delay_loss(_raw(spark, root), delays_seconds, chunk=chunk)


def late_records_by_key(spark: SparkSession, root: str, chunk: int = late.DEFAULT_CHUNK,
                        delimiter: str = DELIMITER) -> DataFrame:
    """Per client with late records: late records, all records and their share."""
    raw = _raw(spark, root).select("partition", "offset", "ts", last_field("value", delimiter).alias("key"))
    flagged = late.late_record_split(raw, "30 seconds", cols=("key",), chunk=chunk)
    per_key = (flagged.where(F.col("key").isNotNull())
                      .groupBy("key").agg(F.sum(F.col("is_late").cast("long")).alias("late"),
                                          F.count(F.lit(1)).alias("records")))
    return (per_key.where(F.col("late") > 0)
                   .select("key", "late", "records", (F.col("late") / F.col("records")).cast("double").alias("share")))


def late_lag_quantiles(spark: SparkSession, root: str, probabilities=(0.5, 0.9, 0.99, 1.0),
                       chunk: int = late.DEFAULT_CHUNK) -> DataFrame:
    """Quantiles of how far behind late ingest records arrive, for sizing watermark delays."""
    return late.late_lag_quantiles(_raw(spark, root), probabilities=probabilities, chunk=chunk)


def offset_reset_report(spark: SparkSession, root: str) -> DataFrame:
    """Consumer-group commits that moved a partition's position backwards."""
    return off.offset_resets(table(spark, root, "offset_commits"))


def resume_from_commits(spark: SparkSession, root: str, group: str = "bucketer") -> DataFrame:
    """Ingest records a consumer group has not processed yet, from its current commits."""
    return off.resume_from_commits(_raw(spark, root), table(spark, root, "offset_commits"), group)


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per consumer group and partition: committed position, topic end, lag and pending records."""
    return off.consumer_lag(_raw(spark, root), table(spark, root, "offset_commits"))


# Reference SQL (DuckDB) stating what each job returns, with default parameters.

_DAY_BEFORE_END = "(SELECT max(ts) - INTERVAL 1 DAY FROM raw_records)"

OFFSETS_FOR_TIME_SQL = f"""SELECT "partition", min(CASE WHEN ts >= {_DAY_BEFORE_END} THEN "offset" END) AS first_offset
FROM raw_records GROUP BY 1"""

REPLAY_FROM_TIME_SQL = f"""WITH f AS ({OFFSETS_FOR_TIME_SQL})
SELECT DISTINCT r."partition", r."offset", r.ts, r.key, r.value FROM raw_records r JOIN f
  ON r."partition" = f."partition" AND r."offset" >= f.first_offset"""

_HISTORY = """(SELECT *, max(ts) OVER w AS prev_max, lag(ts) OVER (PARTITION BY "partition" ORDER BY "offset") AS prev_ts,
  lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev_offset
FROM (SELECT DISTINCT "partition", "offset", ts, value FROM raw_records)
WINDOW w AS (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

_IS_LATE = "coalesce(epoch_ms(ts) // 30000 < epoch_ms(prev_max) // 30000, false)"

LATE_RECORD_SPLIT_SQL = f"""SELECT "partition", "offset", ts, {_IS_LATE} AS is_late FROM {_HISTORY}"""

PARTITION_SUMMARY_SQL = f"""WITH c AS (SELECT "partition", count(*) AS rows FROM raw_records GROUP BY 1)
SELECT h."partition", c.rows, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
  max("offset") - min("offset") + 1 - count(*) AS missing, min(ts) AS min_ts, max(ts) AS max_ts,
  CAST(sum(CASE WHEN {_IS_LATE} THEN 1 ELSE 0 END) AS BIGINT) AS late
FROM {_HISTORY} h JOIN c USING ("partition") GROUP BY h."partition", c.rows"""

OFFSET_GAP_REPORT_SQL = f"""SELECT "partition", prev_offset + 1 AS gap_start, "offset" - 1 AS gap_end,
  "offset" - prev_offset - 1 AS missing FROM {_HISTORY} WHERE "offset" - prev_offset > 1"""

IDLE_GAP_REPORT_SQL = f"""SELECT "partition", prev_offset AS from_offset, "offset" AS to_offset, prev_ts AS from_ts,
  ts AS to_ts, (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS gap_seconds
FROM {_HISTORY} WHERE epoch_us(ts) - epoch_us(prev_ts) > 30000000"""

WATERMARK_DELAY_LOSS_SQL = f"""SELECT d AS delay_seconds,
  CAST(sum(CASE WHEN epoch_us(ts) < epoch_us(prev_max) - d * 1000000 THEN 1 ELSE 0 END) AS BIGINT) AS dropped,
  dropped / count(*) AS share
FROM {_HISTORY}, (SELECT unnest([0, 60, 300, 3600, 21600]::BIGINT[]) AS d) GROUP BY d"""

LATE_RECORDS_BY_KEY_SQL = f"""SELECT key, CAST(sum(CASE WHEN is_late THEN 1 ELSE 0 END) AS BIGINT) AS late,
  count(*) AS records, late / records AS share
FROM (SELECT {key_of()} AS key, {_IS_LATE} AS is_late FROM {_HISTORY}) WHERE key IS NOT NULL
GROUP BY key HAVING sum(CASE WHEN is_late THEN 1 ELSE 0 END) > 0"""

OFFSET_RESET_REPORT_SQL = """SELECT group_id, "partition", commit_ts, previous_offset, committed_offset,
  previous_offset - committed_offset AS reread FROM (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, "partition" ORDER BY commit_ts, committed_offset)
    AS previous_offset FROM (SELECT DISTINCT * FROM offset_commits))
WHERE committed_offset < previous_offset"""

_CURRENT_COMMITS = """SELECT group_id, "partition", arg_max(committed_offset, (commit_ts, committed_offset))
  AS committed_offset FROM offset_commits GROUP BY 1, 2"""

RESUME_FROM_COMMITS_SQL = f"""WITH c AS ({_CURRENT_COMMITS})
SELECT DISTINCT r."partition", r."offset", r.ts, r.key, r.value FROM raw_records r
LEFT JOIN (SELECT * FROM c WHERE group_id = 'bucketer') c ON r."partition" = c."partition"
WHERE c.committed_offset IS NULL OR r."offset" >= c.committed_offset"""

CONSUMER_LAG_SQL = f"""WITH c AS ({_CURRENT_COMMITS}),
o AS (SELECT DISTINCT "partition", "offset" FROM raw_records),
e AS (SELECT "partition", max("offset") + 1 AS end_offset FROM o GROUP BY 1)
SELECT c.group_id, c."partition", c.committed_offset, coalesce(e.end_offset, 0) AS end_offset,
  coalesce(e.end_offset, 0) - c.committed_offset AS lag,
  (SELECT count(*) FROM o WHERE o."partition" = c."partition" AND o."offset" >= c.committed_offset) AS pending
FROM c LEFT JOIN e ON c."partition" = e."partition\""""
