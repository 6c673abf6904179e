"""How many different clients were active in any past period, from summaries kept while lines stream in.

Counts of distinct clients can't be added up, but sketches can be united. The stream keeps one sketch of bounded
size per hour; a late line updates the sketch of its own hour. Questions read the sketches, never the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keytally import schemas
from keytally.functions.keys import last_field, names_client
from keytally.operators import changelog as cl
from keytally.operators.sketches import distinct_over_lookbacks, distinct_sketches
from keytally.sources.topics import table_path
from keytally.streaming.common import Folders, changelog_sink, read_changelog, topic_stream

SKETCH_CHANGELOG = T.StructType([T.StructField("seq", T.LongType()), T.StructField("window_start", T.TimestampType()),
                                 T.StructField("sketch", T.BinaryType())])


def distinct_clients(spark: SparkSession, output: str, lookbacks=(1, 24, 168)) -> DataFrame:
    """(as_of, hours, approx_keys) for every hour with active clients, from the sketches stored so far."""
    log = read_changelog(spark, output, SKETCH_CHANGELOG)
    return distinct_over_lookbacks(cl.latest_update(log, ["window_start"], ["sketch"]), lookbacks)


def distinct_clients_job(spark: SparkSession, root: str, lookbacks=(1, 24, 168), max_files_per_trigger: int | None = None,
                         checkpoint: str | None = None, output: str | None = None,
                         trigger: dict | None = None) -> DataFrame | list[StreamingQuery]:
    """Stream the ingest topic into hourly sketches of its clients; return the clients of each lookback in hours.

    Called again with the same ``output`` it takes in what is new. With a ``trigger`` it keeps running and
    ``distinct_clients`` answers meanwhile.
    """
    folders = Folders(spark, "distinct_clients", checkpoint, output)
    stream = topic_stream(spark, table_path(root, "raw_records"), schemas.RAW_RECORDS, max_files_per_trigger)
    keyed = stream.where(names_client("value")).select("ts", last_field("value").alias("key"))
    running = changelog_sink(distinct_sketches(keyed, "1 hour"), folders.output, folders.checkpoint, trigger=trigger,
                             name=folders.name)
    return [running] if running else distinct_clients(spark, folders.output, lookbacks)
