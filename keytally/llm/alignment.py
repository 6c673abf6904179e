"""Aligning two tokenizers' ids of the same text, and counting which ids stand for each other.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, a group of tokens ends: the
ends of both are keys of dictionaries to token numbers, and the keys they share, in order, slice both id lists
into groups. Every id of a group is linked with every id of the other side.

How often two ids are linked in the whole corpus is counted by blocks of documents. A block lists each pair of
ids once, whatever the number of its documents, so little is shuffled; the counts come back to the block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.common import tokenizer_file, written
from keytally.llm.tokens import ByteBpe

# Distinct pairs of ids per document, summed over a block's documents.
BLOCK_PAIRS = 1_000_000
# Groups with more links are expanded over their distinct ids only.
_LARGE = 1 << 16
_SIDE = 32  # bits of a pair's code that hold the second id


class PieceBpe:
    """Encodes texts with a sentencepiece BPE model, which puts a space before a text."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        self.bytes = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(pieces)]

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text."""
        return self._model.encode(text, num_threads=1)


def groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens up to the end of each group, on both sides, from the bytes at which tokens end.

    Of tokens that end at the same byte the last counts.
    """
    at_a, at_b = (dict(zip(ends.tolist(), count(1))) for ends in (ends_a, ends_b))
    common = [end for end in at_a if end in at_b]  # in order, as ends ascend
    return tuple(np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (at_a, at_b))


def linked_pairs(a: np.ndarray, b: np.ndarray, upto_a: np.ndarray, upto_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs (a << 32 | b) of ids in the same group, ascending, and how often each is linked."""
    size_a, size_b = np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0)
    large = size_a * size_b > _LARGE
    partners = np.repeat(np.where(large, 0, size_b), size_a)  # of each token of a
    first = np.repeat(upto_b - size_b, size_a)
    of_a = np.repeat(np.arange(len(partners)), partners)
    of_b = np.arange(len(of_a)) + np.repeat(first - (np.cumsum(partners) - partners), partners)
    pairs, times = np.unique(a[of_a] << _SIDE | b[of_b], return_counts=True)
    for group in np.flatnonzero(large):
        (ids_a, n_a), (ids_b, n_b) = (np.unique(ids[upto[group] - size[group]:upto[group]], return_counts=True)
                                      for ids, upto, size in ((a, upto_a, size_a), (b, upto_b, size_b)))
        pairs, where = np.unique(np.append(pairs, (ids_a[:, None] << _SIDE | ids_b).ravel()), return_inverse=True)
        times = np.bincount(where, np.append(times, np.outer(n_a, n_b).ravel())).astype(np.int64)
    return pairs, times


class _Writer:
    """Text of groups, ``a1,a2|b1;a3|b2,b3``, from tables of every id with each mark that may follow it."""

    def __init__(self, size_a: int, size_b: int):
        self._a, self._b = (np.array([f"{i}{mark}" for mark in marks for i in range(size)], object)
                            for size, marks in ((size_a, ",|"), (size_b, ",;")))
        self._size_a, self._size_b = size_a, size_b

    def text(self, a: np.ndarray, b: np.ndarray, upto_a: np.ndarray, upto_b: np.ndarray) -> str:
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[upto_a - 1] = last_b[upto_b - 1] = 1
        out = np.empty(len(a) + len(b), object)
        size_a, size_b = np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0)
        out[np.arange(len(a)) + np.repeat(upto_b - size_b, size_a)] = self._a[a + last_a * self._size_a]
        out[np.arange(len(b)) + np.repeat(upto_a, size_b)] = self._b[b + last_b * self._size_b]
        return "".join(out.tolist())[:-1]


_ALIGNED = "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def align(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text",
          block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Documents and blocks of aligned tokens, as one table of two kinds of rows.

    A document's row has its id, the number of tokens, groups and links, the SHA-256 of its groups as text,
    and its distinct pairs: their places in the block's list and how often each is linked. A block's row
    (``pairs`` not null) lists its pairs and how many of its documents hold each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, pieces = ByteBpe(byte_vocabulary), PieceBpe(piece_model)
        length_a, length_b = bpe.lengths(), np.fromiter(map(len, pieces.bytes), np.int64)
        write = _Writer(len(length_a), len(length_b)).text
        block, rows, held = TaskContext.get().partitionId() << 32, [], 0

        def flush() -> pa.RecordBatch:
            nonlocal block, rows, held
            every = [row[-2] for row in rows]
            pairs, where, docs_of = np.unique(np.concatenate(every), return_inverse=True, return_counts=True)
            places = np.split(where.astype(np.int32), np.cumsum(list(map(len, every)))[:-1])
            columns = [*zip(*(row[:6] for row in rows))]
            out = [pa.array([*column, None], type) for column, type in zip(columns, (*[pa.int64()] * 5, pa.string()))]
            out += [pa.array([*places, None], pa.list_(pa.int32())),
                    pa.array([*(row[-1].astype(np.int32) for row in rows), None], pa.list_(pa.int32())),
                    pa.array([None] * len(rows) + [pairs], pa.list_(pa.int64())),
                    pa.array([None] * len(rows) + [docs_of.astype(np.int32)], pa.list_(pa.int32())),
                    pa.array([block] * (len(rows) + 1))]
            block, rows, held = block + 1, [], 0
            return pa.RecordBatch.from_arrays(out, names)

        names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "places", "times", "pairs", "docs", "block"]
        none = np.empty(0, np.int64)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                b = pieces.encode(text) if text else []
                # The first vocabulary covers all bytes, so only the second can fail to give the text back.
                if not text or b"".join(map(pieces.bytes.__getitem__, b)) != f" {text}".encode():
                    rows.append((doc, 0, 0, 0, 0, "", none, none))
                else:
                    a, b = np.frombuffer(bpe.encode(f" {text}"), "<u4").astype(np.int64), np.array(b, np.int64)
                    upto = groups(np.cumsum(length_a[a]), np.cumsum(length_b[b]))
                    pairs, times = linked_pairs(a, b, *upto)
                    digest = hashlib.sha256(write(a, b, *upto).encode()).hexdigest()
                    rows.append((doc, len(a), len(b), len(upto[0]), int(times.sum()), digest, pairs, times))
                    held += len(pairs)
                if held >= block_pairs or len(rows) >= block_pairs // 10:
                    yield flush()
        if rows:
            yield flush()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, f"{_ALIGNED}, places array<int>, times array<int>, pairs array<long>, docs array<int>, block long")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(pair, count, best) of an aligned table: in how many documents two ids are linked, and whether no other
    partner of the first id is linked in more."""
    listed = blocks.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "docs")).alias("p"))
    counts = listed.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.docs").alias("count"))
    # Partners of one id are at most as many as the other vocabulary has ids.
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", _SIDE)))
    return counts.withColumn("best", F.col("count") == most)


def link_report(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text",
                block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """How well each document's links agree with the corpus: one row for every row of ``docs``.

    ``n_best`` counts links to a partner that the first id is linked with in most documents, ties included;
    ``count_sum`` adds up the documents of each link's pair. A null or empty text, or one that the second
    tokenizer changes, has no tokens: all numbers are 0 and the digest is empty. Repeated rows and null ids
    are documents of their own. Other columns are ignored.
    """
    aligned = written(align(docs, byte_vocabulary, piece_model, id_col, text_col, block_pairs), "alignment")
    asked = aligned.where("pairs is not null").select(F.col("block").alias("asked_by"), F.posexplode("pairs").alias("place", "pair"))
    known = asked.join(pair_counts(aligned), "pair").select("asked_by", "place", "count", "best")

    def look_up(documents: pa.Table, known: pa.Table) -> pa.Table:
        count, best = np.zeros(known.num_rows, np.int64), np.zeros(known.num_rows, np.int64)
        place = known.column("place").to_numpy()
        count[place], best[place] = known.column("count").to_numpy(), known.column("best").to_numpy()
        sums = []
        for value in (best, count):
            sums.append(pa.array([int(times.values.to_numpy() @ value[places.values.to_numpy()]) for places, times in
                                  zip(documents.column("places"), documents.column("times"))], pa.int64()))
        kept = documents.drop_columns(["places", "times", "block"])
        return kept.append_column("n_best", sums[0]).append_column("count_sum", sums[1])

    documents = aligned.where("pairs is null").drop("pairs", "docs")
    found = documents.groupBy("block").cogroup(known.groupBy("asked_by")).applyInArrow(
        look_up, f"{_ALIGNED}, n_best long, count_sum long")
    return found.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of all ``documents`` between the vocabularies ``byte_bpe_50k`` and ``piece_bpe_32k``.

    ``tokenizers`` is their folder, by default the one that TOKENIZER_DIR names.
    """
    return link_report(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers),
                       tokenizer_file("piece_bpe_32k.model", tokenizers))
