"""Stored current-state tables: compacted window changelog and upserted totals.

Tables are versioned (see :mod:`keytally.sources.tables`): a rewrite or an
upsert publishes a new manifest atomically, and readers see the old or the
new table, never a mix. Without ``target`` a job writes under a fresh
folder in the session's shared state root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally import schemas
from keytally.functions.timefmt import utc_date
from keytally.operators import changelog as cl
from keytally.plans._common import table
from keytally.session import run_folder
from keytally.sources import tables as vt

WINDOW_STATE = schemas.WINDOW_STATE
COUNT_STATE = schemas.COUNT_STATE
COUNT_BUCKETS = 16
# Times that an upsert starts anew after other writers committed first.
COMMIT_TRIES = 5


def _window_part():
    return vt.date_text(utc_date("window_start"))


def _count_part():
    return vt.hash_bucket(F.col("key"), COUNT_BUCKETS)


def compact_window_log(log: DataFrame, target: str) -> DataFrame:
    """Rewrite ``target`` as the compaction of ``log`` plus its own current rows; return the new table.

    Including the current rows makes reruns idempotent: compacting the same
    input again, or the output together with the input, changes nothing.
    """
    spark = log.sparkSession
    base = vt.current_version(spark, target)
    current = vt.read_versioned(spark, target, WINDOW_STATE, version=base)
    merged = cl.latest_per_window(log.select(*WINDOW_STATE.fieldNames()).unionByName(current))
    vt.replace_table(merged, target, _window_part(), base)
    return vt.read_versioned(spark, target, WINDOW_STATE)


def upsert(updates: DataFrame, target: str, keys: list[str], schema, part_col) -> DataFrame:
    """Merge changelog updates into a stored state table; an older seq never wins.

    Only the partitions the updates touch are read and rewritten; the list
    of touched partitions is small (dates or hash buckets), so it is the
    only thing brought to the driver. If another writer commits meanwhile, the
    merge is done again on its version, so neither update is lost.
    """
    spark = updates.sparkSession
    updates = updates.select(*schema.fieldNames())
    touched = [r[0] for r in updates.select(part_col.alias("_p")).distinct().collect()]
    values = [c for c in schema.fieldNames() if c not in keys and c != "seq"]
    latest = cl.latest_update(updates, keys, values).select(*schema.fieldNames())
    for attempt in range(1, COMMIT_TRIES + 1):
        base = vt.current_version(spark, target)
        current = vt.read_versioned(spark, target, schema, touched, base)
        try:
            vt.replace_partitions(cl.merge_latest(current, latest, keys), target, part_col, touched, base)
            break
        except vt.ConcurrentCommit:
            if attempt == COMMIT_TRIES:
                raise
    return vt.read_versioned(spark, target, schema)


def window_log_compaction_write(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the compacted window changelog as a date-partitioned table and return it."""
    target = target or run_folder(spark, "window_state")
    return compact_window_log(table(spark, root, "window_log"), target)


def _split(log: DataFrame, split):
    if split is not None:
        return split
    lo, hi = log.agg(F.min("seq"), F.max("seq")).first()
    return (lo + hi) // 2 if lo is not None else 0


def window_state_upsert(spark: SparkSession, root: str, split: int | None = None,
                        target: str | None = None) -> DataFrame:
    """Build window state from updates with seq <= split, then upsert the later ones."""
    log = table(spark, root, "window_log")
    split = _split(log, split)
    target = target or run_folder(spark, "window_state")
    compact_window_log(log.where(F.col("seq") <= split), target)
    return upsert(log.where(F.col("seq") > split), target, ["window_start", "key"], WINDOW_STATE, _window_part())


def count_state_upsert(spark: SparkSession, root: str, split: int | None = None,
                       target: str | None = None) -> DataFrame:
    """Build client totals from updates with seq <= split, then upsert the later ones."""
    log = table(spark, root, "count_log")
    split = _split(log, split)
    target = target or run_folder(spark, "count_state")
    initial = cl.latest_count_per_key(log.where(F.col("seq") <= split)).select(*COUNT_STATE.fieldNames())
    vt.replace_table(initial, target, _count_part())
    return upsert(log.where(F.col("seq") > split), target, ["key"], COUNT_STATE, _count_part())


# Reference SQL (DuckDB): every written state table equals the compaction of the whole log.

WINDOW_LOG_COMPACTION_WRITE_SQL = """SELECT window_start, arg_max(window_end, seq) AS window_end, key,
  arg_max(total, seq) AS total, max(seq) AS seq FROM window_log GROUP BY window_start, key"""

WINDOW_STATE_UPSERT_SQL = WINDOW_LOG_COMPACTION_WRITE_SQL

COUNT_STATE_UPSERT_SQL = """SELECT key, arg_max(total, seq) AS total, max(seq) AS seq FROM count_log GROUP BY key"""
