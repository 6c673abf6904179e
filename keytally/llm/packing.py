"""Packing documents into training sequences by multiway number partitioning.

Each task packs the documents it reads, a chunk of ``chunk_tokens`` at a time, so nothing is
shuffled and memory stays bounded. Of each document whole windows of ``capacity`` tokens are cut
off first. What remains goes, in pieces of at most ``piece`` tokens, through Karmarkar-Karp
differencing: partial partitions with opposing imbalances merge until one is left, whose windows
are nearly equal. If the fullest window exceeds the capacity, the number of windows rises.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.tokens import ByteBpe

CAPACITY = 1024
END_OF_DOCUMENT = 0
# What the vocabulary's tokenizer gives an id of its own wherever it stands in a text.
SPECIAL = {"<|endoftext|>": 50256}
# Documents packed together at most, so that many short ones take no more memory than few long ones.
_CHUNK_DOCUMENTS = 4096


def balanced_windows(lengths: list[int], windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal ``lengths`` into ``windows`` near-equal sums; returns (window of each item, sums).

    Multiway differencing: every item starts as a partition of its own. The two partitions with the
    widest spread merge, the fullest windows of one meeting the emptiest of the other.
    """
    n = len(lengths)
    parent = np.arange(n * windows, dtype=np.int64)  # slot of a merged partition that took a slot in
    sums, slots, heap = {}, {}, []
    for i, length in enumerate(lengths):
        row = np.zeros(windows, np.int64)
        row[0] = length
        sums[i], slots[i] = row, np.arange(i * windows, (i + 1) * windows)
        heap.append((-length, i))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        merged = sums[a] + sums.pop(b)[::-1]
        parent[slots.pop(b)[::-1]] = slots[a]
        order = np.argsort(-merged, kind="stable")
        sums[a], slots[a] = merged[order], slots[a][order]
        heapq.heappush(heap, (int(merged[order[-1]] - merged[order[0]]), a))
    last = heap[0][1]
    window_of = np.empty(n * windows, np.int64)
    window_of[slots[last]] = np.arange(windows)
    at = np.arange(n, dtype=np.int64) * windows
    while not np.array_equal(parent[at], at):
        at = parent[at]
    return window_of[at], sums[last]


def fit_windows(lengths: list[int], capacity: int) -> np.ndarray:
    """Window of each item, with as few windows as near-equal filling allows."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        window_of, sums = balanced_windows(lengths, windows)
        if sums.max() <= capacity:
            return window_of
        windows += max(1, windows // 256)


def _pack_chunk(docs: list[tuple], first_sequence: int, capacity: int, piece: int) -> tuple[list[tuple], int]:
    """Rows (doc, start, ids, doc_tokens, sequence, offset) of a chunk, and the next free sequence."""
    rows, rest, sequence = [], [], first_sequence
    for doc, ids in docs:
        total = len(ids) // 4
        full = total - total % capacity
        for start in range(0, full, capacity):
            rows.append((doc, start, ids[4 * start:4 * (start + capacity)], total, sequence, 0))
            sequence += 1
        for start in range(full, total, piece):
            rest.append((doc, start, ids[4 * start:4 * min(start + piece, total)], total))
    if rest:
        window_of = fit_windows([len(r[2]) // 4 for r in rest], capacity)
        filled: dict[int, tuple[int, int]] = {}
        for item, window in zip(rest, window_of.tolist()):
            own, used = filled.get(window) or (sequence, 0)
            sequence += window not in filled
            rows.append((*item, own, used))
            filled[window] = own, used + len(item[2]) // 4
    return rows, sequence


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = CAPACITY, piece: int = 256, chunk_tokens: int = 400_000) -> DataFrame:
    """Pack every document, ended by id 0, into sequences of at most ``capacity`` tokens.

    One row per piece: the document's id, ``start`` (tokens of the document before it), ``ids``
    (little-endian uint32), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there; pieces
    lie gapless from 0). A null or empty text is a document of its end token alone; repeated rows and
    null ids are documents of their own; an empty table gives no rows. Other columns are ignored.
    ``vocabulary`` is a rank file that every executor can read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = ByteBpe(vocabulary, SPECIAL), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 36
        names, waiting, held = ["doc", "start", "ids", "doc_tokens", "sequence_id", "offset"], [], 0

        def flush():
            nonlocal sequence, waiting, held
            rows, sequence = _pack_chunk(waiting, sequence, capacity, piece)
            waiting, held = [], 0
            columns = list(zip(*rows))
            types = [id_arrow, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        id_arrow = None
        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = bpe.encode(text.as_py() or "") + end
                waiting.append((doc, ids))
                held += len(ids) // 4
                if held >= chunk_tokens or len(waiting) >= _CHUNK_DOCUMENTS:
                    yield flush()
        if waiting:
            yield flush()

    packed = docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        run, f"doc {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("doc", id_col)


def pack_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Pieces of all ``documents`` packed into 1024-token sequences, each with a checksum of its ids.

    ``vocabulary`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    return piece_digests(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)


def piece_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack ``docs`` and keep of each piece its place, length and the CRC-32 of its ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(docs, vocabulary).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
