"""The counting service from broker to broker: lines in, partial counts, window totals and all-time counts out.

Four queries run side by side. The first passes each line on once, however late its copies arrive; two follow
it, counting clients all-time and per closed bucket; the last sums the published buckets into windows::

    lines ─▶ lines/ ─┬─▶ counts/                  (client)              ─▶ all its lines
                     └─▶ partials/ ─▶ windows/    (client, window start) ─▶ its lines in the window

All output is in the wire layouts of the topics. Each query has its checkpoint under the same folder, so a
service started again on that folder goes on where it stopped and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keytally.functions.timefmt import parse_duration, shift_micros
from keytally.functions.wire import bytes_to_long, long_to_bytes, utf8_text, window_key_bytes, window_key_client, window_key_start_ms
from keytally.operators import changelog as cl
from keytally.operators import leaderboard as lb
from keytally.plans._common import latest
from keytally.session import run_folder
from keytally.sources import fs
from keytally.sources.dump import encode_records
from keytally.sources.topics import read_table
from keytally.streaming.common import changelog_sink, read_changelog, topic_stream
from keytally.streaming.jobs import as_partials, running_counts, start_closed_counts, start_window_changelog
from keytally.streaming.once import read_unseen, start_unseen

WIRE_CHANGELOG = T.StructType([T.StructField("seq", T.LongType()), T.StructField("key", T.BinaryType()),
                               T.StructField("value", T.BinaryType())])
_PARTIALS = T.StructType([T.StructField("timestamp", T.TimestampType()), T.StructField("key", T.BinaryType()),
                          T.StructField("value", T.BinaryType()), T.StructField("seq", T.LongType()),
                          T.StructField("dt", T.DateType())])


def _wire_partials(counts: DataFrame) -> DataFrame:
    return encode_records(as_partials(counts), "long").withColumn("dt", F.to_date("timestamp"))


def _wire_totals(updates: DataFrame) -> DataFrame:
    return updates.select(window_key_bytes("key", "window_start").alias("key"), long_to_bytes("total").alias("value"))


def start_service(records: DataFrame, folder: str, delay: str = "0 seconds", retention: str = "1 day",
                  trigger: dict | None = None, name: str = "service") -> list[StreamingQuery]:
    """Count a stream of broker records (partition, offset, timestamp, binary key and value) into ``folder``.

    A bucket closes when a line ``delay`` after its end has come; older lines still count all-time. Window
    totals take in partial counts up to ``retention`` behind the newest. Returns the running queries; with
    the default trigger all input is processed and none are left.
    """
    spark = records.sparkSession

    def checkpoint(query: str) -> str:
        return f"{folder}/checkpoints/{query}"

    lines = records.select("partition", "offset", F.col("timestamp").alias("ts"), utf8_text("value").alias("value"))
    once = start_unseen(lines, f"{folder}/lines", checkpoint("lines"), None, trigger, f"{name}-lines")

    counts = running_counts(read_unseen(spark, f"{folder}/lines", lines.schema, streaming=True)).where("key is not null")
    alltime = changelog_sink(counts.select(F.encode("key", "UTF-8").alias("key"), long_to_bytes("total").alias("value")),
                             f"{folder}/counts", checkpoint("counts"), trigger=trigger, name=f"{name}-counts")

    tier1 = start_closed_counts(read_unseen(spark, f"{folder}/lines", lines.schema, streaming=True), _wire_partials,
                                f"{folder}/partials", checkpoint("partials"), delay=delay, by="dt", trigger=trigger,
                                name=f"{name}-partials", dedupe=False)

    fs.make_folder(spark, f"{folder}/partials")
    partials = topic_stream(spark, f"{folder}/partials", _PARTIALS).select(
        F.col("timestamp").alias("ts"), utf8_text("key").alias("key"), bytes_to_long("value").alias("n"))
    tier2 = start_window_changelog(partials, f"{folder}/windows", checkpoint("windows"), retention=retention,
                                   trigger=trigger, name=f"{name}-windows", dedupe=False, to_rows=_wire_totals)
    return [q for q in (once, alltime, tier1, tier2) if q is not None]


def service_totals(spark: SparkSession, folder: str) -> DataFrame:
    """(topic, key, value): the newest value of every record key that the service has published so far."""
    tables = [cl.latest_update(read_changelog(spark, f"{folder}/{topic}", WIRE_CHANGELOG), ["key"], ["value"])
              .select(F.lit(topic).alias("topic"), "key", "value") for topic in ("counts", "windows")]
    return tables[0].union(tables[1])


def service_leaderboard(spark: SparkSession, folder: str, as_of=None, n: int = 60, limit: int | None = None) -> DataFrame:
    """Lookback leaderboard of what the service has published so far, as of its newest window or ``as_of``."""
    start = F.timestamp_millis(window_key_start_ms("key"))
    log = read_changelog(spark, f"{folder}/windows", WIRE_CHANGELOG).select(
        "seq", start.alias("window_start"), shift_micros(start, parse_duration("1 minute")).alias("window_end"),
        utf8_text(window_key_client("key")).alias("key"), bytes_to_long("value").alias("total"))
    as_of = latest(log, "window_start") if as_of is None else as_of
    if as_of is None:
        return spark.createDataFrame([], "key string, total bigint")
    return lb.lookback_leaderboard(log, lb.Lookback.of(as_of, n), limit)


def broker_service_job(spark: SparkSession, root: str, delay: str = "0 seconds", max_files_per_trigger: int | None = None,
                       folder: str | None = None, trigger: dict | None = None) -> DataFrame | list[StreamingQuery]:
    """Run the service on the ``lines`` topic of the stored broker records; return what it has published.

    Called again with the same ``folder`` it takes in only new records. With a ``trigger`` it keeps running
    and returns its queries; ``service_leaderboard`` answers from the folder meanwhile.
    """
    folder = folder or run_folder(spark, "broker_service")
    records = read_table(spark, root, "topic_dump", streaming=True, max_files_per_trigger=max_files_per_trigger)
    running = start_service(records.where("topic = 'lines'"), folder, delay, trigger=trigger,
                            name=f"broker-service-{folder.rstrip('/')[-12:]}")
    return running or service_totals(spark, folder)
