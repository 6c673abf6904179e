"""Lookback and leaderboard jobs over the changelogs, partials and the ingest topic.

``as_of=None`` means "now" of the snapshot: the newest window start in the
window changelog, or the newest record time in the topic read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.keys import DELIMITER, last_field, names_client
from keytally.functions.timefmt import floor_time
from keytally.operators import changelog as cl
from keytally.operators import leaderboard as lb
from keytally.operators.records import unique_records
from keytally.plans._common import earliest, latest, table
from keytally.plans._sql import KEYED_RECORDS, utc_day

MINUTE_US = 60_000_000


def _window_log(spark, root):
    return table(spark, root, "window_log")


def _as_of(df, col, as_of):
    return latest(df, col) if as_of is None else as_of


def lookback_leaderboard(spark: SparkSession, root: str, as_of=None, n: int = 60, unit: str = "1 minute",
                         include_current: bool = True, limit: int | None = None) -> DataFrame:
    """Clients by their total over the last n+1 windows, from the compacted window changelog."""
    log = _window_log(spark, root)
    rng = lb.Lookback.of(_as_of(log, "window_start", as_of), n, unit, include_current)
    return lb.lookback_leaderboard(log, rng, limit)


def lookback_filter(spark: SparkSession, root: str, as_of=None, n: int = 60, unit: str = "1 minute",
                    include_current: bool = True) -> DataFrame:
    """Window changelog rows whose window is in the lookback range, uncompacted."""
    log = _window_log(spark, root)
    rng = lb.Lookback.of(_as_of(log, "window_start", as_of), n, unit, include_current)
    return lb.lookback_filter(log, rng).select("seq", "window_start", "window_end", "key", "total")


def latest_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Compacted window changelog: last update per (window, client)."""
    return cl.latest_per_window(_window_log(spark, root))


def sum_across_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per client: compacted window totals added over all windows."""
    return cl.sum_across_windows(cl.latest_per_window(_window_log(spark, root)))


def latest_count_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Compacted all-time count changelog: last total per client."""
    return cl.latest_count_per_key(table(spark, root, "count_log"))


def alltime_leaderboard(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Clients by their latest all-time total."""
    return lb.alltime_leaderboard(table(spark, root, "count_log"), limit)


def per_window_top_keys(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k busiest clients of each window."""
    return lb.per_window_top_keys(cl.latest_per_window(_window_log(spark, root)), k)


def daily_top_keys(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per UTC day, the k clients with the highest window totals."""
    return lb.daily_top_keys(cl.latest_per_window(_window_log(spark, root)), k)


def leaderboard_movers(spark: SparkSession, root: str, as_of=None, n: int = 60,
                       unit: str = "1 minute") -> DataFrame:
    """Clients whose lookback totals changed most against the previous equal period."""
    log = _window_log(spark, root)
    return lb.leaderboard_movers(log, _as_of(log, "window_start", as_of), n, unit)


def hourly_leaderboard_series(spark: SparkSession, root: str, start=None, stop=None, k: int = 10,
                              n: int = 60, unit: str = "1 minute", include_current: bool = True) -> DataFrame:
    """Top k of the lookback leaderboard at every whole hour in [start, stop] (default: the log's span)."""
    log = _window_log(spark, root)
    start = earliest(log, "window_start") if start is None else start
    stop = latest(log, "window_start") if stop is None else stop
    first = lb.Lookback.of(start, n + 1, unit)
    near = lb.prune_dates(log, first.start.date(), lb.Lookback.of(stop, 0, unit).end.date())
    return lb.hourly_leaderboard_series(cl.latest_per_window(near), start, stop, k, n, unit, include_current)


def window_revision_report(spark: SparkSession, root: str) -> DataFrame:
    """Per window of the changelog: clients, updates, clients revised, and how long revisions went on."""
    return cl.window_revisions(_window_log(spark, root))


def _minute_in_range(rng: lb.Lookback, ts: str = "ts"):
    """A record is in range when its one-minute window is; a ts prefilter reaches the scan."""
    pre = (F.col(ts) >= F.lit(rng.start)) & (F.col(ts) < F.lit(lb.datetime_of(rng.end_us + MINUTE_US)))
    return pre & rng.contains(floor_time(ts, MINUTE_US))


def in_lookback(df: DataFrame, rng: lb.Lookback, ts: str = "ts") -> DataFrame:
    """Records whose one-minute window is in range, reading only the dates that can hold them."""
    return lb.prune_dates(df, *rng.dates(MINUTE_US)).where(_minute_in_range(rng, ts))


def raw_lookback_leaderboard(spark: SparkSession, root: str, as_of=None, n: int = 60, unit: str = "1 minute",
                             include_current: bool = True, limit: int | None = None,
                             delimiter: str = DELIMITER) -> DataFrame:
    """Busiest clients over the lookback range, counted straight from the ingest topic."""
    raw = table(spark, root, "raw_records")
    rng = lb.Lookback.of(_as_of(raw, "ts", as_of), n, unit, include_current)
    recs = (in_lookback(raw, rng).where(names_client("value", delimiter))
               .select("partition", "offset", last_field("value", delimiter).alias("key"))
               .distinct())
    return lb.order_by_total(recs.groupBy("key").agg(F.count(F.lit(1)).alias("total")), limit)


def partials_lookback_leaderboard(spark: SparkSession, root: str, as_of=None, n: int = 60,
                                  unit: str = "1 minute", include_current: bool = True,
                                  limit: int | None = None) -> DataFrame:
    """Busiest clients over the lookback range, from the published partial counts."""
    parts = table(spark, root, "partials")
    rng = lb.Lookback.of(_as_of(parts, "ts", as_of), n, unit, include_current)
    recs = unique_records(in_lookback(parts, rng), "key", "n")
    return lb.order_by_total(recs.groupBy("key").agg(F.sum("n").alias("total")), limit)


def lookback_distinct_keys(spark: SparkSession, root: str, as_of=None, n: int = 60, unit: str = "1 minute",
                           include_current: bool = True, delimiter: str = DELIMITER) -> DataFrame:
    """Exact distinct clients and keyed records in the lookback range of the ingest topic."""
    raw = table(spark, root, "raw_records")
    rng = lb.Lookback.of(_as_of(raw, "ts", as_of), n, unit, include_current)
    recs = (in_lookback(raw, rng).where(names_client("value", delimiter))
               .select("partition", "offset", last_field("value", delimiter).alias("key"))
               .distinct())
    per_key = recs.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count(F.lit(1)).alias("keys"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("records"))


# Reference SQL (DuckDB) stating what each job returns, with default parameters.

_LATEST_PER_WINDOW = """SELECT window_start, arg_max(window_end, seq) AS window_end, key,
  arg_max(total, seq) AS total, max(seq) AS seq FROM window_log GROUP BY window_start, key"""

_LOG_END_MS = "(SELECT max(epoch_ms(window_start)) // 60000 * 60000 FROM window_log)"

LATEST_PER_WINDOW_SQL = _LATEST_PER_WINDOW

LOOKBACK_FILTER_SQL = f"""SELECT seq, window_start, window_end, key, total FROM window_log
WHERE epoch_ms(window_start) BETWEEN {_LOG_END_MS} - 3600000 AND {_LOG_END_MS}"""

LOOKBACK_LEADERBOARD_SQL = f"""SELECT key, CAST(sum(total) AS BIGINT) AS total FROM ({_LATEST_PER_WINDOW})
WHERE epoch_ms(window_start) BETWEEN {_LOG_END_MS} - 3600000 AND {_LOG_END_MS}
GROUP BY key ORDER BY total DESC, key"""

SUM_ACROSS_WINDOWS_SQL = f"""SELECT key, CAST(sum(total) AS BIGINT) AS total, count(*) AS windows
FROM ({_LATEST_PER_WINDOW}) GROUP BY key"""

LATEST_COUNT_PER_KEY_SQL = """SELECT key, arg_max(total, seq) AS total, max(seq) AS seq
FROM count_log GROUP BY key"""

ALLTIME_LEADERBOARD_SQL = """SELECT key, arg_max(total, seq) AS total FROM count_log GROUP BY key
ORDER BY total DESC, key"""

PER_WINDOW_TOP_KEYS_SQL = f"""SELECT window_start, CAST(rank AS INTEGER) AS rank, key, total FROM (
  SELECT window_start, key, total,
    row_number() OVER (PARTITION BY window_start ORDER BY total DESC, key) AS rank
  FROM ({_LATEST_PER_WINDOW})) WHERE rank <= 10"""

DAILY_TOP_KEYS_SQL = f"""SELECT day, CAST(rank AS INTEGER) AS rank, key, total FROM (
  SELECT day, key, total, row_number() OVER (PARTITION BY day ORDER BY total DESC, key) AS rank
  FROM (SELECT {utc_day("window_start")} AS day, key, CAST(sum(total) AS BIGINT) AS total
        FROM ({_LATEST_PER_WINDOW}) GROUP BY ALL)) WHERE rank <= 10"""

LEADERBOARD_MOVERS_SQL = f"""WITH c AS (SELECT epoch_ms(window_start) AS ws, key, total FROM ({_LATEST_PER_WINDOW})),
b AS (SELECT {_LOG_END_MS} AS e)
SELECT key,
  CAST(sum(CASE WHEN ws BETWEEN e - 3600000 AND e THEN total ELSE 0 END) AS BIGINT) AS current_total,
  CAST(sum(CASE WHEN ws BETWEEN e - 3600000 - 61 * 60000 AND e - 3600000 - 60000 THEN total ELSE 0 END) AS BIGINT)
    AS previous_total,
  current_total - previous_total AS change
FROM c, b WHERE ws BETWEEN e - 3600000 - 61 * 60000 AND e GROUP BY key ORDER BY change DESC, key"""

HOURLY_LEADERBOARD_SERIES_SQL = f"""WITH c AS (SELECT epoch_ms(window_start) AS ws, key, total FROM ({_LATEST_PER_WINDOW})),
h AS (SELECT unnest(range(
        (SELECT (min(epoch_ms(window_start)) + 3599999) // 3600000 * 3600000 FROM window_log),
        (SELECT max(epoch_ms(window_start)) // 3600000 * 3600000 FROM window_log) + 1, 3600000)) AS h),
boards AS (SELECT h, key, CAST(sum(total) AS BIGINT) AS total FROM h JOIN c
             ON c.ws BETWEEN h.h - 3600000 AND h.h GROUP BY h, key)
SELECT to_timestamp(h // 1000) AS as_of, CAST(rank AS INTEGER) AS rank, key, total FROM (
  SELECT h, key, total, row_number() OVER (PARTITION BY h ORDER BY total DESC, key) AS rank FROM boards)
WHERE rank <= 10"""

_RAW_END_MS = "(SELECT max(epoch_ms(ts)) // 60000 * 60000 FROM raw_records)"

RAW_LOOKBACK_LEADERBOARD_SQL = f"""SELECT key, count(*) AS total FROM ({KEYED_RECORDS})
WHERE epoch_ms(ts) // 60000 * 60000 BETWEEN {_RAW_END_MS} - 3600000 AND {_RAW_END_MS}
GROUP BY key ORDER BY total DESC, key"""

_PARTIALS_END_MS = "(SELECT max(epoch_ms(ts)) // 60000 * 60000 FROM partials)"

PARTIALS_LOOKBACK_LEADERBOARD_SQL = f"""SELECT key, CAST(sum(n) AS BIGINT) AS total
FROM (SELECT DISTINCT "partition", "offset", ts, key, n FROM partials)
WHERE epoch_ms(ts) // 60000 * 60000 BETWEEN {_PARTIALS_END_MS} - 3600000 AND {_PARTIALS_END_MS}
GROUP BY key ORDER BY total DESC, key"""

LOOKBACK_DISTINCT_KEYS_SQL = f"""SELECT count(DISTINCT key) AS keys, count(*) AS records FROM ({KEYED_RECORDS})
WHERE epoch_ms(ts) // 60000 * 60000 BETWEEN {_RAW_END_MS} - 3600000 AND {_RAW_END_MS}"""

WINDOW_REVISION_REPORT_SQL = """SELECT window_start, count(*) AS keys, CAST(sum(u) AS BIGINT) AS updates,
  CAST(sum(CASE WHEN u >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS revised_keys, max(u) AS max_updates,
  max(span) AS seq_span
FROM (SELECT window_start, key, count(*) AS u, max(seq) - min(seq) AS span
      FROM (SELECT DISTINCT window_start, key, seq FROM window_log) GROUP BY ALL)
GROUP BY window_start"""
