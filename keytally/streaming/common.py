"""Stream readers, per-batch sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keytally.session import run_folder
from keytally.sources import fs
from keytally.sources.topics import read_topic


def topic_stream(spark: SparkSession, location: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream of typed records."""
    return read_topic(spark, location, schema, streaming=True, max_files_per_trigger=max_files_per_trigger)


def state_before(spark: SparkSession, folder: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The state that the newest batch before ``batch_id`` wrote to ``<folder>/seq=<batch>`` (empty if none)."""
    done = [int(n[len("seq="):]) for n in fs.list_names(spark, folder) if n.startswith("seq=")]
    earlier = [b for b in done if b < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema).where("false")  # known to be empty, so joins with it are left out
    return spark.read.schema(schema).parquet(f"{folder}/seq={max(earlier)}")


class BatchState:
    """A table that every micro-batch writes anew from the one before, as ``<folder>/seq=<batch>``.

    It takes the place of state in memory where that would grow with the input. A replayed batch starts from
    the same tables as the first time. Of those written in this run only the last three are kept.
    """

    def __init__(self, folder: str, schema: T.StructType):
        self.folder, self.schema = folder, schema
        self._written: list[str] = []

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as the batches before ``batch_id`` left it."""
        return state_before(spark, self.folder, batch_id, self.schema)

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the table of ``batch_id`` and return it as stored."""
        target = f"{self.folder}/seq={batch_id}"
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(target)
        self._written.append(target)
        if len(self._written) > 3:
            fs.remove_folder(rows.sparkSession, self._written.pop(0))
        return rows.sparkSession.read.schema(self.schema).parquet(target)


def publish_once(rows: DataFrame, batch_id: int, location: str, by: str | None = None) -> None:
    """Append the rows of a micro-batch as ``<location>/seq=<batch>``; a replay leaves what was published alone.

    They are written aside and renamed into place, so that a stream reading ``location`` takes each file once.
    """
    spark, target = rows.sparkSession, f"{location}/seq={batch_id}"
    if not fs.exists(spark, target):
        aside = f"{location}/_aside/{batch_id}-{uuid.uuid4().hex}"
        (rows.write.partitionBy(by) if by else rows.write).parquet(aside)
        fs.move_folder(spark, aside, target)


_PAIR = "_pair"  # the same text in a checkpoint and in the output that it belongs to
_OWN = {_PAIR, f".{_PAIR}.crc", "_checkpoint", "output"}


def bind(spark: SparkSession, checkpoint: str, output: str) -> None:
    """Tie an output to the checkpoint whose micro-batches it holds, or raise ``ValueError``.

    A new checkpoint numbers its batches from 0 again, and those of an output written before would be taken
    for replays. A checkpoint that has moved on sends a new output only what changes from then on.
    """
    def pair(folder: str) -> str | None:
        return fs.read_text(spark, f"{folder}/{_PAIR}") if fs.exists(spark, f"{folder}/{_PAIR}") else None

    def used(folder: str) -> bool:
        return not _OWN.issuperset(fs.list_names(spark, folder))

    ours, theirs = pair(checkpoint), pair(output)
    if theirs is None and used(checkpoint) == used(output):
        ours = ours or uuid.uuid4().hex
        fs.publish_text(spark, f"{checkpoint}/{_PAIR}", ours)
        fs.publish_text(spark, f"{output}/{_PAIR}", ours)
        theirs = pair(output)
    if ours != theirs:
        raise ValueError(f"{output} was not written with the checkpoint {checkpoint}; give both their former partners")


class Folders:
    """Checkpoint and output folders of one job run, and the name of its streaming query.

    Given one of them, the other lies in it, so that a later run with the same argument continues.
    """

    def __init__(self, spark: SparkSession, job: str, checkpoint: str | None = None, output: str | None = None):
        base = run_folder(spark, job)
        self.output = output or f"{checkpoint or base}/output"
        self.checkpoint = checkpoint or f"{self.output}/_checkpoint"
        self.name = f"{job}-{base.rsplit('/', 1)[-1][:12]}"
        bind(spark, self.checkpoint, self.output)


def per_batch_changelog(location: str, columns: list[str]):
    """foreachBatch sink: the rows of batch ``b`` replace folder ``seq=<b>``.

    A replayed batch rewrites its own folder, so replays never duplicate updates.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*columns).write.mode("overwrite").parquet(f"{location}/seq={batch_id}")

    return write


def run(writer, trigger: dict | None, name: str | None = None) -> StreamingQuery | None:
    """Start a configured writer; with the default trigger, wait until all input is processed.

    With another trigger the query keeps running and is returned; ``name``
    makes it findable among ``spark.streams.active``.
    """
    if name:
        writer = writer.queryName(name)
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return None
    return writer.trigger(**trigger).start()


def read_changelog(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """A per-batch changelog folder as a table, ``seq`` taken from the batch folders."""
    if not fs.exists(spark, location):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(location).select(*schema.fieldNames())


def changelog_sink(agg: DataFrame, location: str, checkpoint: str, columns: list[str] | None = None,
                   trigger: dict | None = None, name: str | None = None):
    """Publish the changed rows of a streaming aggregate as a changelog, one folder per batch.

    Each micro-batch's updated rows replace ``<location>/seq=<batch>``, so a
    replayed batch rewrites its own rows and ``seq`` orders all updates.
    """
    cols = columns or agg.columns
    writer = (agg.writeStream.outputMode("update").foreachBatch(per_batch_changelog(location, cols))
                 .option("checkpointLocation", checkpoint))
    return run(writer, trigger, name)
