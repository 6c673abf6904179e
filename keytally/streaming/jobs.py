"""Streaming jobs over the topic tables.

A record is one (partition, offset); at-least-once delivery repeats some. The
jobs remember ranges of seen offsets (see :mod:`keytally.streaming.once`), so a
copy is recognised however late it comes. The windowed tiers and the alert keep
their counts in tables beside the checkpoint, so memory does not limit them.

With the default trigger a job processes all input and returns its table.
Given another ``trigger`` it keeps running and returns its streaming queries.
Called again with the same ``output``, a job takes in what is new since its
last run: the checkpoint lies in the output folder unless one is given.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keytally import schemas
from keytally.functions.keys import DELIMITER, last_field
from keytally.functions.timefmt import floor_time, micros_of, parse_duration, shift_micros, utc_date
from keytally.operators import changelog as cl
from keytally.operators import lateness as late
from keytally.operators import leaderboard as lb
from keytally.operators.records import spread, task_count
from keytally.operators.rollup import STAMP_OFFSET_US, check_window_size
from keytally.plans import ingest as ingest_plans
from keytally.plans import leaderboards as leaderboard_plans
from keytally.plans import state_tables as state_plans
from keytally.plans import topic_health as topic_health_plans
from keytally.plans._common import latest
from keytally.plans._sql import KEYED_RECORDS, floor_ms, plus_ms, utc_day
from keytally.plans.state_tables import WINDOW_STATE, _window_part, upsert
from keytally.session import run_folder
from keytally.sources import fs
from keytally.sources import tables as vt
from keytally.sources.topics import read_table, table_path
from keytally.streaming.common import (
    BatchState,
    Folders,
    per_batch_changelog,
    publish_once,
    read_changelog,
    run,
    state_before,
    topic_stream,
)
from keytally.streaming.once import SEEN, first_seen, publish_unseen, read_unseen, start_unseen

COUNT_CHANGELOG = T.StructType([T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()),
                                T.StructField("total", T.LongType())])
SKIPPED_CHANGELOG = T.StructType([T.StructField("seq", T.LongType()), T.StructField("skipped", T.LongType())])
WINDOW_CHANGELOG = schemas.WINDOW_LOG
TIER1_OUT = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("key", T.StringType()),
                          T.StructField("n", T.LongType())])
# Partials as a stream finds them: the columns of the folders must be named before there are any.
STORED_PARTIALS = T.StructType(TIER1_OUT.fields + [T.StructField("seq", T.LongType()), T.StructField("dt", T.DateType())])


def _raw_stream(spark, root, max_files_per_trigger):
    return topic_stream(spark, table_path(root, "raw_records"), schemas.RAW_RECORDS, max_files_per_trigger)


def _running(*queries: StreamingQuery | None) -> list[StreamingQuery]:
    return [q for q in queries if q is not None]


# ---- all-time count -------------------------------------------------------------------------

def running_counts(records: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Unbounded count of records per key (null key: records naming no client), for update mode."""
    return records.select(last_field("value", delimiter).alias("key")).groupBy("key").agg(
        F.count(F.lit(1)).alias("total"))


def start_alltime_count(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                        delimiter: str = DELIMITER, name: str | None = None) -> list[StreamingQuery]:
    """Count distinct records per key and publish changed totals per micro-batch.

    One query publishes each record once under ``<out>``, another counts what
    it published into ``<out>/changelog/seq=<batch>`` (key, total) and
    ``<out>/skipped/seq=<batch>`` (running count of records without a key).
    Returns the running queries; with the default trigger, none are left.
    """
    spark = stream.sparkSession
    changelog = per_batch_changelog(f"{out}/changelog", ["key", "total"])
    skipped = per_batch_changelog(f"{out}/skipped", [F.col("total").alias("skipped")])

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            changelog(batch.where(F.col("key").isNotNull()), batch_id)
            skipped(batch.where(F.col("key").isNull()), batch_id)
        finally:
            batch.unpersist()

    values = stream.select("partition", "offset", "value")
    first = start_unseen(values, out, f"{checkpoint}/records", None, trigger, name and f"{name}-records")
    totals = running_counts(read_unseen(spark, out, values.schema, streaming=True), delimiter)
    writer = (totals.writeStream.outputMode("update").foreachBatch(publish)
                    .option("checkpointLocation", f"{checkpoint}/totals"))
    return _running(first, run(writer, trigger, name))


def alltime_totals(spark: SparkSession, out: str) -> DataFrame:
    """The published all-time changelog read back and compacted: latest total per key."""
    log = read_changelog(spark, f"{out}/changelog", COUNT_CHANGELOG)
    return cl.latest_count_per_key(log).select("key", "total")


def skipped_total(spark: SparkSession, out: str) -> int:
    """Records so far that named no client, from the latest skipped-count update (0 if none)."""
    log = read_changelog(spark, f"{out}/skipped", SKIPPED_CHANGELOG)
    value = log.agg(F.max_by("skipped", "seq")).first()[0]
    return 0 if value is None else int(value)


def alltime_count_job(spark: SparkSession, root: str,
                      max_files_per_trigger: int | None = None, checkpoint: str | None = None,
                      output: str | None = None, trigger: dict | None = None) -> DataFrame | list[StreamingQuery]:
    """Stream the ingest topic into an all-time count changelog; return the compacted totals."""
    folders = Folders(spark, "alltime_count", checkpoint, output)
    running = start_alltime_count(_raw_stream(spark, root, max_files_per_trigger), folders.output,
                                  folders.checkpoint, trigger, name=folders.name)
    if running:
        return running
    return alltime_totals(spark, folders.output)


# ---- tier 1: closed buckets -----------------------------------------------------------------

_OPEN = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("key", T.StringType()),
                      T.StructField("count", T.LongType()), T.StructField("newest", T.TimestampType())])


def start_closed_counts(records: DataFrame, to_rows: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
                        size: str = "30 seconds", delay: str = "0 seconds", by: str | None = None,
                        trigger: dict | None = None, name: str | None = None, delimiter: str = DELIMITER,
                        dedupe: bool = True) -> StreamingQuery | None:
    """Count records per (window, key) and publish each count once, when its window has closed.

    A window closes when a record ``delay`` after its end has come; records that come for a closed window are
    dropped. ``to_rows`` makes the published rows from (window_start, key, count); they are appended to ``out``
    per micro-batch, partitioned by ``by``. Open counts lie in a table under ``checkpoint``, not in memory.
    """
    size_us, delay_us = parse_duration(size), parse_duration(delay)
    counts, seen = BatchState(f"{checkpoint}/open", _OPEN), BatchState(f"{checkpoint}/seen", SEEN)
    keyed = records.select("partition", "offset", "ts", last_field("value", delimiter).alias("key"))

    def is_closed(newest: dt.datetime | None) -> Column:
        # The window of the newest record is open, so the table of counts always holds the newest time.
        end = F.unix_micros("window_start") + F.lit(size_us + delay_us)
        return F.lit(False) if newest is None else end <= F.lit(micros_of(newest))

    def publish(batch: DataFrame, batch_id: int) -> None:
        before, tasks = counts.before(batch.sparkSession, batch_id), task_count(batch)
        fresh = first_seen(batch, batch_id, seen, tasks) if dedupe else batch
        added = fresh.where(F.col("ts").isNotNull()).select(
            floor_time("ts", size_us).alias("window_start"), "key", F.lit(1).cast("long").alias("count"),
            F.col("ts").alias("newest"))
        still_open = before.unionByName(added).where(~is_closed(latest(before, "newest")))
        merged = (spread(still_open, tasks, "window_start", "key").groupBy("window_start", "key")
                  .agg(F.sum("count").alias("count"), F.max("newest").alias("newest")))
        stored = counts.replace(merged, batch_id)
        closed = stored.where(is_closed(latest(stored, "newest")) & F.col("key").isNotNull())
        publish_once(to_rows(closed.drop("newest")), batch_id, out, by)

    return run(keyed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint), trigger, name)


def as_partials(counts: DataFrame) -> DataFrame:
    """Closed bucket counts as partials, stamped at bucket start + 100 ms, with their date."""
    stamp = shift_micros("window_start", STAMP_OFFSET_US)
    return counts.select(stamp.alias("ts"), "key", F.col("count").alias("n"), utc_date(stamp).alias("dt"))


def bucket_ingest_job(spark: SparkSession, root: str, delay: str = "0 seconds", size: str = "30 seconds",
                      max_files_per_trigger: int | None = None, checkpoint: str | None = None,
                      output: str | None = None, trigger: dict | None = None) -> DataFrame | list[StreamingQuery]:
    """Stream tier 1 into a date-partitioned partials table; return the published partials."""
    folders = Folders(spark, "bucket_ingest", checkpoint, output)
    running = _running(start_closed_counts(_raw_stream(spark, root, max_files_per_trigger), as_partials, folders.output,
                                           folders.checkpoint, size, delay, "dt", trigger, folders.name))
    if running:
        return running
    return spark.read.schema(TIER1_OUT).parquet(folders.output).select("ts", "key", "n")


# ---- tier 2: window changelog ---------------------------------------------------------------

_TOTALS = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("key", T.StringType()),
                        T.StructField("total", T.LongType()), T.StructField("changed", T.BooleanType())])


def window_row(totals: DataFrame, size_us: int) -> DataFrame:
    """Window totals as rows of the window changelog."""
    return totals.select("window_start", shift_micros("window_start", size_us).alias("window_end"), "key", "total")


def start_window_changelog(partials: DataFrame, out: str, checkpoint: str, size: str = "1 minute",
                           retention: str = "1 day", trigger: dict | None = None, name: str | None = None,
                           dedupe: bool = True, to_rows: Callable[[DataFrame], DataFrame] | None = None,
                           ) -> StreamingQuery | None:
    """Tier 2 on a stream: sum partial counts per (window, key) and publish changed totals per micro-batch.

    Totals of windows up to ``retention`` behind the newest lie in a table under ``checkpoint``, not in memory;
    partials of older windows are dropped. ``to_rows`` makes other rows than those of the window changelog.
    """
    size_us, retention_us = check_window_size(size), parse_duration(retention)
    totals, seen = BatchState(f"{checkpoint}/totals", _TOTALS), BatchState(f"{checkpoint}/seen", SEEN)
    changelog = per_batch_changelog(out, ["*"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = totals.before(batch.sparkSession, batch_id).withColumn("changed", F.lit(False))
        tasks = task_count(batch)
        fresh = first_seen(batch, batch_id, seen, tasks) if dedupe else batch
        added = fresh.where(F.col("ts").isNotNull()).select(
            floor_time("ts", size_us).alias("window_start"), "key", F.col("n").alias("total"), F.lit(True).alias("changed"))
        # A batch is measured against the newest window of the last but one, so neighbouring files may lie far apart.
        rows, newest = before.unionByName(added), latest(totals.before(batch.sparkSession, batch_id - 1), "window_start")
        if newest is not None:
            rows = rows.where(F.unix_micros("window_start") + F.lit(size_us + retention_us) > F.lit(micros_of(newest)))
        stored = totals.replace(spread(rows, tasks, "window_start", "key").groupBy("window_start", "key").agg(
            F.sum("total").alias("total"), F.max("changed").alias("changed")), batch_id)
        updates = window_row(stored.where("changed"), size_us)
        changelog(to_rows(updates) if to_rows else updates, batch_id)

    return run(partials.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint), trigger, name)


def window_ingest_job(spark: SparkSession, root: str, size: str = "1 minute", retention: str = "1 day",
                      max_files_per_trigger: int | None = None, checkpoint: str | None = None,
                      output: str | None = None, trigger: dict | None = None) -> DataFrame | list[StreamingQuery]:
    """Stream tier 2 from the partials into a window changelog; return it compacted."""
    folders = Folders(spark, "window_ingest", checkpoint, output)
    stream = topic_stream(spark, table_path(root, "partials"), schemas.PARTIALS, max_files_per_trigger)
    running = _running(start_window_changelog(stream.select("partition", "offset", "ts", "key", "n"), folders.output,
                                              folders.checkpoint, size, retention, trigger, folders.name))
    if running:
        return running
    log = read_changelog(spark, folders.output, WINDOW_CHANGELOG)
    return cl.latest_per_window(log).select("window_start", "window_end", "key", "total")


def cascade_job(spark: SparkSession, root: str, first: str = "30 seconds", second: str = "1 minute",
                delay: str = "0 seconds", retention: str = "1 day", max_files_per_trigger: int | None = None,
                folder: str | None = None, as_of=None, n: int = 60, limit: int | None = None,
                trigger: dict | None = None) -> DataFrame | list[StreamingQuery]:
    """Tiers 1 and 2 as two streaming queries joined by the stored partials; then the lookback board.

    Tier 1 appends closed buckets to ``<folder>/partials``; tier 2 streams
    that table into ``<folder>/window_log``. The returned leaderboard is
    asked of the stored changelog as of its newest window (or ``as_of``). With
    a ``trigger`` both tiers run side by side, and ``cascade_leaderboard``
    answers from ``folder`` at any time.
    """
    check_window_size(second, first)
    base = folder or run_folder(spark, "cascade")
    partials, log = f"{base}/partials", f"{base}/window_log"
    tier1 = start_closed_counts(_raw_stream(spark, root, max_files_per_trigger), as_partials, partials,
                                f"{base}/checkpoints/tier1", first, delay, "dt", trigger)
    fs.make_folder(spark, partials)
    tier2 = start_window_changelog(topic_stream(spark, partials, STORED_PARTIALS), log, f"{base}/checkpoints/tier2",
                                   second, retention, trigger, dedupe=False)
    return _running(tier1, tier2) or cascade_leaderboard(spark, base, second, as_of, n, limit)


def cascade_leaderboard(spark: SparkSession, folder: str, size: str = "1 minute", as_of=None, n: int = 60,
                        limit: int | None = None) -> DataFrame:
    """Lookback leaderboard of what a cascade has published under ``folder`` so far."""
    changelog = read_changelog(spark, f"{folder}/window_log", WINDOW_CHANGELOG)
    as_of = latest(changelog, "window_start") if as_of is None else as_of
    if as_of is None:
        return spark.createDataFrame([], "key string, total bigint")
    return lb.lookback_leaderboard(changelog, lb.Lookback.of(as_of, n, size), limit)


# ---- archive and dedupe ---------------------------------------------------------------------

def raw_archive_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                    checkpoint: str | None = None, output: str | None = None,
                    trigger: dict | None = None) -> DataFrame | list[StreamingQuery]:
    """Land each distinct ingest record once in an append-only table partitioned by date."""
    folders = Folders(spark, "raw_archive", checkpoint, output)
    records = _raw_stream(spark, root, max_files_per_trigger).withColumn("dt", utc_date("ts"))
    running = _running(start_unseen(records, folders.output, folders.checkpoint, "dt", trigger, folders.name))
    return running or read_unseen(spark, folders.output, records.schema)


def stream_dedup(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                 checkpoint: str | None = None, output: str | None = None,
                 trigger: dict | None = None) -> DataFrame | list[StreamingQuery]:
    """Pass each ingest record on once, however long after the first its copies arrive."""
    folders = Folders(spark, "stream_dedup", checkpoint, output)
    records = _raw_stream(spark, root, max_files_per_trigger)
    running = _running(start_unseen(records, folders.output, folders.checkpoint, None, trigger, folders.name))
    return running or read_unseen(spark, folders.output, records.schema)


# ---- alerts ---------------------------------------------------------------------------------

def stream_hot_key_alert(spark: SparkSession, root: str, threshold: int = 100, delay: str = "0 seconds",
                         size: str = "1 minute", max_files_per_trigger: int | None = None,
                         checkpoint: str | None = None, output: str | None = None,
                         trigger: dict | None = None) -> DataFrame | list[StreamingQuery]:
    """Append one alert per (closed window, key) whose line count reaches ``threshold``."""
    folders = Folders(spark, "hot_key_alert", checkpoint, output)
    running = _running(start_closed_counts(
        _raw_stream(spark, root, max_files_per_trigger), lambda counts: counts.where(F.col("count") >= threshold),
        folders.output, folders.checkpoint, size, delay, trigger=trigger, name=folders.name))
    if running:
        return running
    return (spark.read.schema("window_start timestamp, key string, count bigint").parquet(folders.output)
                 .select("window_start", "key", "count"))


# ---- changelog state ------------------------------------------------------------------------

def stream_window_compaction(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                             checkpoint: str | None = None, output: str | None = None,
                             trigger: dict | None = None) -> DataFrame | list[StreamingQuery]:
    """Upsert each micro-batch of the window changelog into a stored current-state table."""
    folders = Folders(spark, "window_compaction", checkpoint, output)
    stream = read_table(spark, root, "window_log", streaming=True, max_files_per_trigger=max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, folders.output, ["window_start", "key"], WINDOW_STATE, _window_part())

    running = _running(run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", folders.checkpoint),
                           trigger, folders.name))
    if running:
        return running
    return vt.read_versioned(spark, folders.output, WINDOW_STATE)


def stream_leaderboard_refresh(spark: SparkSession, root: str, as_of=None, n: int = 60, unit: str = "1 minute",
                               include_current: bool = True, max_files_per_trigger: int | None = None,
                               checkpoint: str | None = None, output: str | None = None,
                               trigger: dict | None = None) -> DataFrame | list[StreamingQuery]:
    """Keep a lookback leaderboard table current as window changelog updates stream in.

    Each micro-batch upserts its in-range updates into a compacted state of
    the range and atomically replaces the leaderboard table.
    """
    folders = Folders(spark, "leaderboard_refresh", checkpoint, output)
    if as_of is None:
        as_of = latest(read_table(spark, root, "window_log"), "window_start")
    rng = lb.Lookback.of(as_of, n, unit, include_current)
    state, board = f"{folders.output}/state", f"{folders.output}/leaderboard"
    stream = read_table(spark, root, "window_log", streaming=True, max_files_per_trigger=max_files_per_trigger)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        compacted = upsert(lb.lookback_filter(batch, rng), state, ["window_start", "key"], WINDOW_STATE,
                           _window_part())
        totals = lb.lookback_filter(compacted, rng).groupBy("key").agg(F.sum("total").alias("total"))
        vt.replace_table(totals, board, F.lit("all"))

    running = _running(run(stream.writeStream.foreachBatch(refresh).option("checkpointLocation", folders.checkpoint),
                           trigger, folders.name))
    if running:
        return running
    table = vt.read_versioned(spark, board, T.StructType([T.StructField("key", T.StringType()),
                                                          T.StructField("total", T.LongType())]))
    return lb.order_by_total(table)


# ---- lateness as records stream in ----------------------------------------------------------

FLAGGED = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                        T.StructField("ts", T.TimestampType()), T.StructField("is_late", T.BooleanType())])
_LATE_STATE = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("max_ts", T.TimestampType()),
                            T.StructField("max_offset", T.LongType())])


def flag_batch(batch: DataFrame, state: DataFrame, size_us: int, chunk: int = late.DEFAULT_CHUNK):
    """Flag one micro-batch of records against the per-partition state of the batches before it.

    Returns (flagged records, new state). Within the batch the chunked
    partition history gives each record its predecessors in offset order,
    and the state's largest ts carries in what arrived in earlier batches:
    a record is late when its bucket is older than the newest bucket that
    arrived before it.
    """
    hist = late.partition_history(batch.select("partition", "offset", "ts"), chunk=chunk)
    carried = (hist.join(state.select("partition", "max_ts"), "partition", "left")
                   .withColumn("prev_max_ts", F.greatest("prev_max_ts", "max_ts")))
    flagged = carried.select("partition", "offset", "ts", late.late_flag(size_us).alias("is_late"))
    seen = batch.groupBy("partition").agg(F.max("ts").alias("max_ts"), F.max("offset").alias("max_offset"))
    new_state = (state.unionByName(seen).groupBy("partition")
                      .agg(F.max("max_ts").alias("max_ts"), F.max("max_offset").alias("max_offset")))
    return flagged, new_state


def stream_late_record_split(spark: SparkSession, root: str, size: str = "30 seconds",
                             max_files_per_trigger: int | None = None,
                             checkpoint: str | None = None, output: str | None = None,
                             trigger: dict | None = None, chunk: int = late.DEFAULT_CHUNK) -> DataFrame:
    """Flag late ingest records as they stream in; late ones also go to a side table.

    Copies are dropped however late they come, and every record is kept. Lateness follows arrival: offset
    order within a micro-batch, batch order across them, which is the batch
    rule whenever a partition's offsets arrive in order. Writes
    ``<out>/flagged`` (every record once, with is_late), ``<out>/late`` and
    the per-partition state ``<out>/state`` per micro-batch, and returns the
    flagged table. Each batch is flagged with built-in operators over chunks
    of offsets, so no task holds a whole topic partition; a replayed batch
    reads the state written before it and rewrites its own folders.
    """
    folders = Folders(spark, "late_split", checkpoint, output)
    size_us = parse_duration(size)
    stream = _raw_stream(spark, root, max_files_per_trigger).select("partition", "offset", "ts")
    write_all = per_batch_changelog(f"{folders.output}/flagged", ["partition", "offset", "ts", "is_late"])
    write_late = per_batch_changelog(f"{folders.output}/late", ["partition", "offset", "ts"])
    write_state = per_batch_changelog(f"{folders.output}/state", ["partition", "max_ts", "max_offset"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        state = state_before(spark, f"{folders.output}/state", batch_id, _LATE_STATE)
        flagged, new_state = flag_batch(publish_unseen(batch, batch_id, folders.output), state, size_us, chunk)
        flagged = flagged.persist()
        try:
            write_all(flagged, batch_id)
            write_late(flagged.where(F.col("is_late")), batch_id)
            write_state(new_state.coalesce(1), batch_id)
        finally:
            flagged.unpersist()

    running = _running(run(stream.writeStream.foreachBatch(publish).option("checkpointLocation", folders.checkpoint),
                           trigger, folders.name))
    if running:
        return running
    schema = T.StructType([T.StructField("seq", T.LongType())] + FLAGGED.fields)
    return read_changelog(spark, f"{folders.output}/flagged", schema).drop("seq")


__all__ = [
    "alltime_count_job", "alltime_totals", "skipped_total", "bucket_ingest_job", "cascade_job", "cascade_leaderboard",
    "raw_archive_job", "start_alltime_count", "start_closed_counts", "start_window_changelog", "stream_dedup", "stream_hot_key_alert",
    "stream_late_record_split", "flag_batch", "stream_leaderboard_refresh", "stream_window_compaction",
    "window_ingest_job", "running_counts",
]



# Reference SQL (DuckDB) of the final tables, with default parameters. Read in one
# micro-batch the streams are exact, so they equal the batch answers; the tier-1
# stream and the alert keep windows that end after the newest record time open.

ALLTIME_COUNT_JOB_SQL = f"""SELECT key, count(*) AS total FROM ({KEYED_RECORDS}) GROUP BY key"""

BUCKET_INGEST_JOB_SQL = f"""SELECT {plus_ms(floor_ms("ts", 30000), 100)} AS ts, key, count(*) AS n
FROM ({KEYED_RECORDS}) WHERE {plus_ms(floor_ms("ts", 30000), 30000)} <= (SELECT max(ts) FROM raw_records)
GROUP BY ALL"""

WINDOW_INGEST_JOB_SQL = ingest_plans.WINDOW_SUM_SQL

RAW_ARCHIVE_JOB_SQL = f"""SELECT DISTINCT "partition", "offset", ts, key, value, {utc_day("ts")} AS dt
FROM raw_records"""

STREAM_DEDUP_SQL = """SELECT DISTINCT "partition", "offset", ts, key, value FROM raw_records"""

STREAM_HOT_KEY_ALERT_SQL = f"""SELECT {floor_ms("ts", 60000)} AS window_start, key, count(*) AS count
FROM ({KEYED_RECORDS}) WHERE {plus_ms(floor_ms("ts", 60000), 60000)} <= (SELECT max(ts) FROM raw_records)
GROUP BY ALL HAVING count(*) >= 100"""

STREAM_WINDOW_COMPACTION_SQL = state_plans.WINDOW_LOG_COMPACTION_WRITE_SQL

STREAM_LEADERBOARD_REFRESH_SQL = leaderboard_plans.LOOKBACK_LEADERBOARD_SQL

STREAM_LATE_RECORD_SPLIT_SQL = topic_health_plans.LATE_RECORD_SPLIT_SQL
