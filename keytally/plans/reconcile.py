"""Reconciliation jobs: published tiers against counts recomputed from their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.keys import DELIMITER
from keytally.operators import changelog as cl
from keytally.operators import rollup
from keytally.operators.reconcile import disagreements
from keytally.operators.records import unique_records
from keytally.plans._common import keyed_lines, table
from keytally.functions.timefmt import utc_date
from keytally.plans._sql import KEYED_RECORDS, floor_ms, plus_ms, utc_day


def partials_reconcile(spark: SparkSession, root: str, delimiter: str = DELIMITER) -> DataFrame:
    """Published partial counts per (ts, client) against 30 s buckets recomputed from the ingest topic."""
    published = (unique_records(table(spark, root, "partials"), "ts", "key", "n")
                 .groupBy("ts", "key").agg(F.sum("n").alias("published")))
    recomputed = (rollup.bucket_count(keyed_lines(spark, root, "ts", delimiter=delimiter))
                  .withColumnRenamed("n", "recomputed"))
    return disagreements(published, recomputed, ["ts", "key"], "published", "recomputed")


def partials_coverage_by_day(spark: SparkSession, root: str, delimiter: str = DELIMITER) -> DataFrame:
    """Per UTC day of the bucket: lines recomputed from the ingest topic against lines published
    as partials, and (bucket, client) pairs only one side has.

    A day whose published total falls short, or that has missing pairs, lost
    records between the topic and tier 1.
    """
    published = (unique_records(table(spark, root, "partials"), "ts", "key", "n")
                 .groupBy("ts", "key").agg(F.sum("n").alias("published")))
    recomputed = (rollup.bucket_count(keyed_lines(spark, root, "ts", delimiter=delimiter))
                  .withColumnRenamed("n", "recomputed"))
    both = published.join(recomputed, ["ts", "key"], "full_outer")
    return (both.groupBy(utc_date("ts").alias("day"))
                .agg(F.coalesce(F.sum("recomputed"), F.lit(0)).cast("long").alias("recomputed"),
                     F.coalesce(F.sum("published"), F.lit(0)).cast("long").alias("published"),
                     F.sum(F.col("published").isNull().cast("long")).alias("missing_pairs"),
                     F.sum(F.col("recomputed").isNull().cast("long")).alias("extra_pairs")))


def window_log_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Compacted window changelog totals against 1-minute window sums of the partials."""
    log_total = (cl.latest_per_window(table(spark, root, "window_log"))
                 .select("window_start", "key", F.col("total").alias("log_total")))
    partial_total = (rollup.window_sum(table(spark, root, "partials"), "1 minute")
                     .select("window_start", "key", F.col("total").alias("partial_total")))
    return disagreements(log_total, partial_total, ["window_start", "key"], "log_total", "partial_total")


def count_log_reconcile(spark: SparkSession, root: str, delimiter: str = DELIMITER) -> DataFrame:
    """Compacted all-time count changelog against counts recomputed from the ingest topic."""
    log_total = (cl.latest_count_per_key(table(spark, root, "count_log"))
                 .select("key", F.col("total").alias("log_total")))
    raw_total = (rollup.count_by_key(keyed_lines(spark, root, delimiter=delimiter))
                 .select("key", F.col("count").alias("raw_total")))
    return disagreements(log_total, raw_total, ["key"], "log_total", "raw_total")


# Reference SQL (DuckDB) stating what each job returns.

PARTIALS_RECONCILE_SQL = f"""WITH p AS (SELECT ts, key, CAST(sum(n) AS BIGINT) AS published
    FROM (SELECT DISTINCT "partition", "offset", ts, key, n FROM partials) GROUP BY ALL),
r AS (SELECT {plus_ms(floor_ms("ts", 30000), 100)} AS ts, key, count(*) AS recomputed FROM ({KEYED_RECORDS}) GROUP BY ALL)
SELECT coalesce(p.ts, r.ts) AS ts, coalesce(p.key, r.key) AS key, published, recomputed
FROM p FULL OUTER JOIN r ON p.ts = r.ts AND p.key = r.key WHERE published IS DISTINCT FROM recomputed"""

WINDOW_LOG_RECONCILE_SQL = f"""WITH l AS (SELECT window_start, key, arg_max(total, seq) AS log_total FROM window_log GROUP BY ALL),
p AS (SELECT {floor_ms("ts", 60000)} AS window_start, key, CAST(sum(n) AS BIGINT) AS partial_total
    FROM (SELECT DISTINCT "partition", "offset", ts, key, n FROM partials) GROUP BY ALL)
SELECT coalesce(l.window_start, p.window_start) AS window_start, coalesce(l.key, p.key) AS key, log_total, partial_total
FROM l FULL OUTER JOIN p ON l.window_start = p.window_start AND l.key = p.key
WHERE log_total IS DISTINCT FROM partial_total"""

COUNT_LOG_RECONCILE_SQL = f"""WITH l AS (SELECT key, arg_max(total, seq) AS log_total FROM count_log GROUP BY key),
r AS (SELECT key, count(*) AS raw_total FROM ({KEYED_RECORDS}) GROUP BY key)
SELECT coalesce(l.key, r.key) AS key, log_total, raw_total FROM l FULL OUTER JOIN r ON l.key = r.key
WHERE log_total IS DISTINCT FROM raw_total"""

PARTIALS_COVERAGE_BY_DAY_SQL = f"""WITH p AS (SELECT ts, key, CAST(sum(n) AS BIGINT) AS published
    FROM (SELECT DISTINCT "partition", "offset", ts, key, n FROM partials) GROUP BY ALL),
r AS (SELECT {plus_ms(floor_ms("ts", 30000), 100)} AS ts, key, count(*) AS recomputed FROM ({KEYED_RECORDS}) GROUP BY ALL),
j AS (SELECT coalesce(p.ts, r.ts) AS ts, published, recomputed FROM p FULL OUTER JOIN r ON p.ts = r.ts AND p.key = r.key)
SELECT {utc_day("ts")} AS day, CAST(coalesce(sum(recomputed), 0) AS BIGINT) AS recomputed,
  CAST(coalesce(sum(published), 0) AS BIGINT) AS published,
  count(*) FILTER (WHERE published IS NULL) AS missing_pairs, count(*) FILTER (WHERE recomputed IS NULL) AS extra_pairs
FROM j GROUP BY 1"""
