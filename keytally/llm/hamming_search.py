"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into 16-bit segments, each with an index of its own. A search looks up all segment values
within radius 0, then 1, and so on. After radius r over m segments every code within a distance of
m * (r + 1) - 1 has been seen, so a query is done once its k-th verified distance is covered.

Equal codes are one entry. Entries and queries are dealt into blocks of bounded size, every pair of
blocks is searched by one task, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ENTRIES_PER_BLOCK = 1 << 16
QUERIES_PER_BLOCK = 1 << 13


def sign_codes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, code): one bit for each component above zero, padded to whole 64-bit words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for vector in batch.column(1):
                bits = np.packbits(np.array(vector.as_py(), np.float64) > 0)
                codes.append(np.pad(bits, (0, -len(bits) % 8)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], ["id", "code"])

    rows = vectors.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>"))
    return rows.where(rows[0].isNotNull() & (F.size(rows[1]) > 0)).mapInArrow(run, "id long, code binary")


class SegmentIndex:
    """Multi-index over codes of one length, given as rows of 64-bit words."""

    def __init__(self, words: np.ndarray):
        self.words, segments = words, words.view(np.uint16)
        self.order = np.argsort(segments, axis=0, kind="stable")
        counts = (np.bincount(segments[:, j], minlength=1 << 16) for j in range(segments.shape[1]))
        self.starts = [np.concatenate([[0], np.cumsum(c)]) for c in counts]

    def near(self, queries: np.ndarray, k: int, tie: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per query its number, the ``k`` nearest entries by (distance, ``tie``), and their distances."""
        waiting = np.arange(len(queries))
        best = [np.empty(0, np.int64)] * len(queries)
        for radius in range(17):
            own, entries = self._lookup(queries[waiting], radius)
            covered = len(self.starts) * (radius + 1) - 1
            bounds = np.searchsorted(own, np.arange(len(waiting) + 1))
            still = []
            for i, query in enumerate(waiting.tolist()):
                seen = np.union1d(best[query], entries[bounds[i]:bounds[i + 1]])
                distance = np.bitwise_count(self.words[seen] ^ queries[query]).sum(axis=1, dtype=np.int64)
                first = np.lexsort((tie[seen], distance))[:k]
                best[query] = seen[first]
                if radius == 16 or len(first) == min(k, len(self.words)) and distance[first[-1]] <= covered:
                    yield query, seen[first], distance[first]
                else:
                    still.append(query)
            waiting = np.array(still, np.int64)
            if not still:
                return

    def _lookup(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Entries that differ from a query by ``radius`` bits in some segment, grouped by query."""
        flips = np.array([sum(1 << b for b in bits) for bits in combinations(range(16), radius)], np.uint16)
        segments, found = queries.view(np.uint16), []
        for j, starts in enumerate(self.starts):
            value = (segments[:, j, None] ^ flips).ravel().astype(np.int64)
            first, count = starts[value], starts[value + 1] - starts[value]
            hit = np.flatnonzero(count)
            first, count = first[hit], count[hit]
            place = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            found.append((np.repeat(hit // len(flips), count), self.order[place, j]))
        own, entries = (np.concatenate(x) for x in zip(*found))
        by_query = np.argsort(own, kind="stable")
        return own[by_query], entries[by_query]


def nearest(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest other ids of every query, by Hamming distance and then by id.

    Both tables have (id, code); codes of other lengths than the query's are not compared. Repeated
    rows count once. Rows: query_id, neighbor_id, distance, rank (from 1).
    """
    # Of equal codes the k + 1 smallest ids suffice, since a query skips itself only.
    by_code = Window.partitionBy("code").orderBy("id")
    members = codes.distinct().withColumn("n", F.row_number().over(by_code)).where(F.col("n") <= k + 1).drop("n")
    entries = members.groupBy("code").agg(F.min("id").alias("first"))
    wanted = queries.distinct()
    asked = wanted.select("code").distinct()
    entry_blocks = max(1, -(-entries.count() // ENTRIES_PER_BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int):
        return F.pmod(F.xxhash64("code"), F.lit(n)).cast("int")

    left = entries.select("code", "first", dealt(entry_blocks).alias("e"), every(query_blocks).alias("q"))
    right = asked.select("code", dealt(query_blocks).alias("q"), every(entry_blocks).alias("e"))

    def search(block: pa.Table, asked_here: pa.Table) -> pa.Table:
        found = {"query": [], "code": [], "distance": []}
        known = np.array(block.column("code").to_pylist(), object)
        ties = block.column("first").to_numpy()
        own = np.array(asked_here.column("code").to_pylist(), object)
        lengths, own_lengths = (np.array([len(c) for c in codes], np.int64) for codes in (known, own))
        for length in np.unique(own_lengths):
            same, here = known[lengths == length], own[own_lengths == length]
            if not len(same):
                continue
            words, ask = (np.frombuffer(b"".join(x), np.uint64).reshape(len(x), -1) for x in (same, here))
            index = SegmentIndex(words)
            for at in range(0, len(ask), 256):
                for query, entry, distance in index.near(ask[at:at + 256], k + 1, ties[lengths == length]):
                    found["query"] += [here[at + query]] * len(entry)
                    found["code"] += same[entry].tolist()
                    found["distance"] += distance.tolist()
        return pa.table(found, pa.schema([("query", pa.binary()), ("code", pa.binary()), ("distance", pa.int32())]))

    near = left.groupBy("e", "q").cogroup(right.groupBy("e", "q")).applyInArrow(
        search, "query binary, code binary, distance int")
    by_entry = Window.partitionBy("query").orderBy("distance", "first")
    near = (near.join(entries, "code").withColumn("n", F.row_number().over(by_entry)).where(F.col("n") <= k + 1)
            .join(members, "code"))
    by_id = Window.partitionBy("query").orderBy("distance", "id")
    near = near.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
    per_query = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    return (near.select(F.col("query").alias("code"), F.col("id").alias("neighbor_id"), "distance")
            .join(wanted.withColumnRenamed("id", "query_id"), "code").where("query_id <> neighbor_id")
            .withColumn("rank", F.row_number().over(per_query)).where(F.col("rank") <= k)
            .select("query_id", "neighbor_id", "distance", "rank"))


def embedding_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest sign codes of every row of ``embeddings`` whose id is divisible by 20."""
    codes = sign_codes(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding")
    return nearest(codes, codes.where(F.col("id") % 20 == 0))
