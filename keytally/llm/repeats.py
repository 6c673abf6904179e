"""Finding windows of text that occur earlier in a corpus, with whatever index compares them.

Every window of a fixed length has an anchor: the least hash of the short spans in it. Equal windows
have equal anchors, and neighbouring windows mostly share one; such a run is a strip. Strips meet by
anchor, as narrow rows without their text, and hashes tell which are equal. Where a strip has later
copies, or different strips share an anchor, contents are fetched, and an index decides window by window.
It gets the first copy of a strip and the first later one. What it finds for the later one holds for
all later copies, and what it finds for the first holds for all that are not later.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.llm.common import written
from keytally.llm.rolling import Spans

_SLICE = 1 << 20
# Strips of one anchor beyond this number meet window by window instead, spread over many tasks.
_CROWD = 20_000
_STRIPS_PER_GROUP = 4_000


class Kind(NamedTuple):
    """What a text is a sequence of, and how long a repeat must be."""

    values: Callable[[str], np.ndarray]
    window: int
    anchor: int
    within_document: bool  # whether an earlier place in the same document counts


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[:len(x) - (width - size)], x[width - size:])


def strips(values: np.ndarray, kind: Kind) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, hash, start, number of windows, and whether windows may repeat inside, of every strip."""
    reach, position_bits = kind.window - kind.anchor + 1, np.uint64(9)
    for at in range(0, max(0, len(values) - kind.window + 1), _SLICE):
        spans = Spans(values[at:at + _SLICE + kind.window - 1])
        short = (spans.windows(kind.anchor) >> position_bits) << position_bits
        place = np.arange(len(short), dtype=np.uint64) & np.uint64(511)
        low, high = _least(short | place, reach), _least(short | (np.uint64(511) - place), reach)
        anchors = low >> position_bits
        twice = (low & np.uint64(511)) != np.uint64(511) - (high & np.uint64(511))
        starts = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))
        # Only a span that occurs twice is the anchor of more than ``reach`` windows in a row.
        length = np.diff(np.append(starts, len(anchors)))
        pieces = -(-length // reach)
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + step * reach
        ends = np.append(starts[1:], len(anchors))
        yield (anchors[starts].view(np.int64), spans.hashes(starts, ends + kind.window - 1).view(np.int64),
               starts + at, ends - starts, np.logical_or.reduceat(twice, starts))


def _places(docs: DataFrame, kind: Kind) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "text_id", "anchor", "print", "start", "n", "inner"]
        for batch in batches:
            for doc, text_id, text in zip(*(batch.column(i) for i in range(3))):
                for anchor, print_, start, n, inner in strips(kind.values(text.as_py()), kind):
                    size = len(anchor)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc.as_py()] * size, pa.int64()), pa.array(np.full(size, text_id.as_py())),
                         pa.array(anchor), pa.array(print_), pa.array(start.astype(np.int64)),
                         pa.array(n.astype(np.int32)), pa.array(inner)], names)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in run(batches):
            held.append(batch)
            size += batch.num_rows
            if size > 50_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return docs.mapInArrow(joined, "doc long, text_id long, anchor long, print long, start long, n int, inner boolean")


def _contents(docs: DataFrame, asked: DataFrame, kind: Kind) -> DataFrame:
    """The values under each strip that ``asked`` names, to be compared in the strip's group.

    A crowded strip comes as one row for each window; ``offset`` is the window's place in the strip.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, wanted in zip(*(batch.column(i) for i in range(3))):
                values, rows = kind.values(text.as_py()), []
                for s in wanted.as_py():
                    start, n, strip = s["start"], s["n"], (s["anchor"], s["print"], s["n"], s["again"])
                    if not s["crowded"]:
                        rows.append((*strip, s["anchor"], start, 0, values[start:start + n + kind.window - 1].tobytes()))
                        continue
                    own = Spans(values[start:start + n + kind.window - 1]).windows(kind.window).view(np.int64)
                    rows += [(*strip, h, start + i, i, values[start + i:start + i + kind.window].tobytes())
                             for i, h in enumerate(own.tolist())]
                types = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc.as_py()] * len(rows), pa.int64()), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                    ["doc", "anchor", "print", "n", "again", "route", "start", "offset", "content"])

    per_doc = asked.groupBy("doc", "text_id").agg(
        F.collect_list(F.struct("start", "n", "anchor", "print", "again", "crowded")).alias("asked"))
    return (docs.dropDuplicates(["doc", "text_id"]).join(per_doc, ["doc", "text_id"]).select("doc", "text", "asked")
            .mapInArrow(run, "doc long, anchor long, print long, n int, again boolean, route long, start long, "
                             "offset int, content binary"))


def with_repeats(docs: DataFrame, id_col: str, text_col: str, kind: Kind,
                 compare: Callable[[list[np.ndarray], np.ndarray], list[np.ndarray]], job: str) -> DataFrame:
    """(doc, text, repeats) for every row: the (start, n) of runs of windows that occur earlier.

    Earlier means a smaller id or, if ``kind`` says so, an earlier start in the same document; a null id
    comes before all others. ``compare`` gets the values of strips and their documents' order, sorted by
    place, and returns for each strip which of its windows occur earlier.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("text_id", F.xxhash64("text")).select("doc", "text_id", "text")

    # One shuffle by anchor serves all windows.
    same = Window.partitionBy("anchor", "print", "n").orderBy("doc", "start")
    place = F.struct("doc", "start") if kind.within_document else F.struct("doc")
    met = (_places(rows, kind).repartition("anchor")
           .withColumn("again", F.first(place).over(same) < place).withColumn("turn", F.row_number().over(same)))
    by_anchor = Window.partitionBy("anchor")
    apart = (F.min("print").over(by_anchor) < F.max("print").over(by_anchor)) | F.col("inner")
    later = F.min(F.when(F.col("again"), F.col("turn"))).over(Window.partitionBy("anchor", "print", "n"))
    met = (met.withColumn("apart", apart).withColumn("later", later)
           .withColumn("asked", F.expr("turn = 1 and (apart or later is not null) or turn <=> later"))
           .withColumn("crowded", F.sum(F.col("asked").cast("int")).over(by_anchor) > _CROWD)
           .where("again or apart or asked")
           .select("doc", "text_id", "anchor", "print", "start", "n", "again", "asked", "crowded"))
    met = written(met, job)

    asked = met.where("asked")
    groups = 1 + asked.count() // _STRIPS_PER_GROUP
    # Texts are shuffled once: for the strips' contents, and to meet what was found.
    placed = rows.repartition("doc", "text_id")
    contents = _contents(placed, asked, kind).withColumn("group", F.pmod(F.hash("route"), F.lit(groups)))
    dtype = kind.values("").dtype

    def decide(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc", "ascending"), ("start", "ascending")])
        values = [np.frombuffer(c, dtype) for c in group.column("content").to_pylist()]
        found = compare(values, group.column("doc").to_numpy())
        repeated, windows = np.concatenate(found), np.array([len(f) for f in found])
        row = np.repeat(np.arange(len(found)), windows)
        place = np.arange(len(row)) - (np.cumsum(windows) - windows)[row]
        # A run of repeated windows ends with its strip.
        goes_on = repeated[1:] & repeated[:-1] & (place[1:] > 0)
        first = np.flatnonzero(repeated & ~np.append(False, goes_on))
        length = np.flatnonzero(repeated & ~np.append(goes_on, False)) - first + 1
        row, first = row[first], place[first]
        strip = {c: group.column(c).to_numpy()[row] for c in ("anchor", "print", "n", "again")}
        return pa.table(strip | {"first": (group.column("offset").to_numpy()[row] + first).astype(np.int32),
                                 "length": length.astype(np.int32)})

    decided = contents.groupBy("group").applyInArrow(
        decide, "anchor long, print long, n int, again boolean, first int, length int")
    repeats = (met.join(decided, ["anchor", "print", "n", "again"])
               .select("doc", "text_id", (F.col("start") + F.col("first")).alias("start"), F.col("length").alias("n"))
               .groupBy("doc", "text_id").agg(F.collect_list(F.struct("start", "n")).alias("repeats")))
    return placed.join(repeats, ["doc", "text_id"], "left").select(
        F.when(F.col("doc") != -(1 << 63), F.col("doc")).alias("doc"), "text", "repeats")


def covered(length: int, repeats: list[dict] | None, window: int) -> np.ndarray:
    """Which of ``length`` values lie in a repeated window."""
    change = np.zeros(length + 1, np.int64)
    for r in repeats or ():
        change[r["start"]] += 1
        change[r["start"] + r["n"] + window - 1] -= 1
    return np.cumsum(change[:-1]) > 0
