"""Jobs over the published window changelog: how far and how soon its answers can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytally.operators import settling
from keytally.plans._common import table


def leaderboard_settling_report(spark: SparkSession, root: str, n: int = 60, k: int = 10) -> DataFrame:
    """Per whole hour, the lookback leaderboard as it stood when asked against its final state."""
    return settling.settling_report(table(spark, root, "window_topic"), n, k)


def tier_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """Per one-minute window, how long after it closed its last update was published."""
    return settling.publish_delay(table(spark, root, "window_topic"))


# Reference SQL (DuckDB) stating what each job returns: it rebuilds every board from the updates known then.

LEADERBOARD_SETTLING_REPORT_SQL = """WITH hours AS (
  SELECT DISTINCT unnest(generate_series(time_bucket(INTERVAL 1 HOUR, window_start),
    time_bucket(INTERVAL 1 HOUR, window_start) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h FROM window_topic),
asked AS (SELECT h, w.* FROM hours JOIN window_topic w
  ON w.window_start BETWEEN h - INTERVAL 60 MINUTE AND h),
final AS (SELECT h, key, sum(total) AS total FROM (
    SELECT h, key, window_start, max_by(total, (publish_ts, "offset", "partition")) AS total FROM asked GROUP BY ALL)
  GROUP BY ALL),
seen AS (SELECT h, key, sum(total) AS total FROM (
    SELECT h, key, window_start, max_by(total, (publish_ts, "offset", "partition")) AS total FROM asked
    WHERE publish_ts <= h GROUP BY ALL)
  GROUP BY ALL),
top AS (SELECT h, key FROM (SELECT *, row_number() OVER (PARTITION BY h ORDER BY total DESC, key) AS r FROM final)
    WHERE r <= 10
  INTERSECT
  SELECT h, key FROM (SELECT *, row_number() OVER (PARTITION BY h ORDER BY total DESC, key) AS r FROM seen)
    WHERE r <= 10)
SELECT h AS as_of, CAST(coalesce((SELECT sum(total) FROM seen s WHERE s.h = a.h), 0) AS BIGINT) AS seen_total,
  CAST((SELECT sum(total) FROM final f WHERE f.h = a.h) AS BIGINT) AS final_total,
  (SELECT count(*) FROM top t WHERE t.h = a.h) AS top_kept, max(publish_ts) AS settled_ts
FROM asked a GROUP BY h"""

TIER_DELAY_REPORT_SQL = """SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
  max(publish_ts) AS last_publish_ts,
  (epoch_us(max(publish_ts)) - epoch_us(window_start + INTERVAL 1 MINUTE)) / 1000000 AS delay_seconds
FROM window_topic GROUP BY window_start"""
