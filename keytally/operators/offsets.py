"""Positions in a topic: seeking by time, consumer-group commits, lag and restarts.

Tables of positions have one row per topic partition. They are computed first
and, once their row count is known to be small, broadcast to the records, which
then stay where they are. Beyond that count the join shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.timefmt import to_utc_datetime


# Positions that may be broadcast: some 2 MB.
_BROADCAST_ROWS = 100_000
# Offsets counted together when pending records are summed up.
_CHUNK = 1 << 17


def _positions(table: DataFrame) -> DataFrame:
    """``table`` computed and marked for broadcast if it has few rows, else as it is."""
    rows = table.limit(_BROADCAST_ROWS + 1).collect()
    if len(rows) > _BROADCAST_ROWS:
        return table
    return F.broadcast(table.sparkSession.createDataFrame(rows, table.schema))


def offsets_for_time(raw: DataFrame, start) -> DataFrame:
    """Per partition, the first offset whose ts is at or after ``start`` (null if none)."""
    start_ts = F.lit(to_utc_datetime(start))
    return raw.groupBy("partition").agg(
        F.min(F.when(F.col("ts") >= start_ts, F.col("offset"))).alias("first_offset"))


def replay_from_time(raw: DataFrame, start) -> DataFrame:
    """Distinct records from each partition's first offset at or after ``start`` on.

    Older records that arrived after that offset are kept, unlike a time filter.
    Records are filtered before copies are collapsed, so only the replayed
    range is shuffled.
    """
    since = raw.where(F.col("ts") >= F.lit(to_utc_datetime(start)))
    first = since.groupBy("partition").agg(F.min("offset").alias("first_offset"))
    return (raw.join(_positions(first), "partition", "inner")
               .where(F.col("offset") >= F.col("first_offset"))
               .select("partition", "offset", "ts", "key", "value")
               .distinct())


def current_commits(commits: DataFrame) -> DataFrame:
    """Current commit per (group_id, partition): latest commit_ts, ties to the highest offset."""
    latest = F.max(F.struct("commit_ts", "committed_offset"))
    return (commits.groupBy("group_id", "partition")
                   .agg(latest.alias("_c"))
                   .select("group_id", "partition", F.col("_c.committed_offset").alias("committed_offset")))


def offset_resets(commits: DataFrame) -> DataFrame:
    """Commits that moved a (group, partition) position backwards, with the re-read span."""
    w = Window.partitionBy("group_id", "partition").orderBy("commit_ts", "committed_offset")
    return (commits.distinct()
                   .withColumn("previous_offset", F.lag("committed_offset").over(w))
                   .where(F.col("committed_offset") < F.col("previous_offset"))
                   .select("group_id", "partition", "commit_ts", "previous_offset", "committed_offset",
                           (F.col("previous_offset") - F.col("committed_offset")).alias("reread")))


def resume_from_commits(raw: DataFrame, commits: DataFrame, group: str = "bucketer") -> DataFrame:
    """Distinct records a group has not processed: offset >= its current commit.

    A partition the group never committed is read from its start.
    """
    cur = current_commits(commits.where(F.col("group_id") == F.lit(group))).drop("group_id")
    return (raw.join(_positions(cur), "partition", "left")
               .where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
               .select("partition", "offset", "ts", "key", "value")
               .distinct())


def consumer_lag(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Per (group, partition): committed position, end of the topic, lag and pending records.

    Distinct offsets are counted per chunk; single ones are looked at only in
    the chunk that a commit points into.
    """
    cur = current_commits(commits)
    chunk = F.floor(F.col("offset") / F.lit(_CHUNK)).cast("long")
    offsets = raw.select("partition", "offset", chunk.alias("_chunk")).distinct()
    chunks = offsets.groupBy("partition", "_chunk").agg(F.count("offset").alias("_n"), F.max("offset").alias("_last"))
    ends = chunks.groupBy("partition").agg((F.max("_last") + 1).alias("end_offset"))
    at = cur.withColumn("_at", F.floor(F.col("committed_offset") / F.lit(_CHUNK)).cast("long"))
    later = at.join(chunks, "partition").where(F.col("_chunk") > F.col("_at")).select("group_id", "partition", "_n")
    inside = (at.withColumnRenamed("_at", "_chunk").join(offsets, ["partition", "_chunk"])
                .where(F.col("offset") >= F.col("committed_offset")).select("group_id", "partition", F.lit(1).alias("_n")))
    pending = later.unionByName(inside).groupBy("group_id", "partition").agg(F.sum("_n").alias("pending"))
    return (cur.join(ends, "partition", "left")
               .join(pending, ["group_id", "partition"], "left")
               .select("group_id", "partition", "committed_offset",
                       F.coalesce("end_offset", F.lit(0)).cast("long").alias("end_offset"),
                       (F.coalesce("end_offset", F.lit(0)) - F.col("committed_offset")).cast("long").alias("lag"),
                       F.coalesce("pending", F.lit(0)).cast("long").alias("pending")))
