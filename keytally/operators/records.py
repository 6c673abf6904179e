"""Record-level transforms of the ingest topic: keys, copies, audit listings.

A topic record is identified by (partition, offset); at-least-once delivery
can repeat it, and the copies are identical rows. Deduplication therefore
groups on the projected columns themselves (a hash aggregate with no
buffers), after dropping wide columns that are not needed, so the shuffle
carries only a few fields per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.keys import DELIMITER, last_field, malformed_reason, names_client
from keytally.functions.timefmt import epoch_ms, format_utc

RECORD_ID = ["partition", "offset"]
# A task that groups so many records holds some 200 MB, however large the topic is.
ROWS_PER_TASK = 500_000


def task_count(rows: DataFrame) -> int | None:
    """Tasks that a shuffle of ``rows`` needs for ``ROWS_PER_TASK`` each; None if the session's own number will do."""
    needed = -(-rows.count() // ROWS_PER_TASK)
    return needed if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def spread(rows: DataFrame, tasks: int | None, *cols: str) -> DataFrame:
    """Deal rows by ``cols`` over so many tasks; without a number, leave that to the grouping that follows."""
    return rows.repartition(tasks, *cols) if tasks else rows


def unique_records(df: DataFrame, *cols: str) -> DataFrame:
    """One row per record (partition, offset) with the given columns.

    Copies of a record are identical, so grouping on the projected columns
    equals keeping one copy per (partition, offset).
    """
    return df.select(*RECORD_ID, *[c for c in cols if c not in RECORD_ID]).distinct()


def key_by_last_field(raw: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Replace each record's key with the client named by the last field of its line.

    A projection: copies stay, and lines that name no client are dropped.
    """
    return (raw.where(names_client("value", delimiter))
               .select("partition", "offset", "ts", last_field("value", delimiter).alias("key"), "value"))


def keyed_records(raw: DataFrame, *cols: str, delimiter: str = DELIMITER, tasks: int | None = None) -> DataFrame:
    """Distinct keyed records: (partition, offset, key, *cols), one row per record with a key.

    ``tasks`` is how many tasks collapse the copies (see :func:`task_count`).
    """
    keyed = (raw.where(names_client("value", delimiter))
                .select(*RECORD_ID, *[c for c in cols if c not in ("key", "value")],
                        last_field("value", delimiter).alias("key")))
    return spread(keyed, tasks, *RECORD_ID).distinct()


def redelivery_dedup(raw: DataFrame) -> DataFrame:
    """One row per record with the number of copies delivered."""
    return (raw.groupBy("partition", "offset", "ts", "key", "value")
               .agg(F.count(F.lit(1)).alias("copies"))
               .select("partition", "offset", "ts", "key", "value", "copies"))


def with_malformed_reason(raw: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """All rows with ``reason`` set where the line names no client (null otherwise)."""
    return raw.withColumn("reason", malformed_reason("value", delimiter))


def malformed_lines(raw: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Rows (copies included) whose line names no client, with the reason."""
    return (with_malformed_reason(raw, delimiter)
            .where(F.col("reason").isNotNull())
            .select("partition", "offset", "ts", "key", "value", "reason"))


def split_malformed(raw: DataFrame, quarantine_location: str, delimiter: str = DELIMITER):
    """Write rows naming no client to a quarantine table and return (good rows, counts per reason).

    The quarantine table is appended to, partitioned by reason; the good rows
    are returned unchanged and lazily.
    """
    flagged = with_malformed_reason(raw, delimiter)
    bad = flagged.where(F.col("reason").isNotNull())
    bad.write.mode("append").partitionBy("reason").parquet(quarantine_location)
    counts = bad.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    return good, counts


def record_listing(raw: DataFrame) -> DataFrame:
    """Audit listing of delivered ingest records (one row per delivery)."""
    return raw.select("partition", "offset", format_utc("ts").alias("time_text"),
                      epoch_ms("ts").alias("epoch_ms"), "key", "value")


def partials_listing(partials: DataFrame) -> DataFrame:
    """Audit listing of published partial counts (one row per delivery)."""
    return partials.select("partition", "offset", format_utc("ts").alias("time_text"),
                           epoch_ms("ts").alias("epoch_ms"), "key", "n")


def window_listing(log: DataFrame) -> DataFrame:
    """Flat listing of window changelog updates with formatted start and ms bounds."""
    return log.select("seq", "key", format_utc("window_start").alias("start_text"),
                      epoch_ms("window_start").alias("start_ms"),
                      epoch_ms("window_end").alias("end_ms"), "total")
