"""Removing repeated passages with a logarithmic family of suffix arrays.

Suffixes arrive in batches, in the order of their documents. A batch is sorted into a suffix array and
scanned against the arrays of all levels for matches of the full length; then it becomes a level
itself, and levels of equal size merge, so that n batches leave about log2(n) arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keytally.llm import repeats

LENGTH = 100
_BATCH = 1 << 16


class SuffixLevels:
    """Sorted suffixes, as far as their first ``length`` bytes, in levels that double in size."""

    def __init__(self, length: int = LENGTH):
        self.length = length
        self.levels: list[tuple[int, np.ndarray]] = []  # batches in it, suffixes

    def add(self, texts: list[np.ndarray]) -> np.ndarray:
        """Index every suffix of at least ``length`` bytes; tells which begin as an earlier one does."""
        windows = np.array([len(t) for t in texts]) - self.length + 1
        # All texts on end are viewed at once, without what runs from one into the next.
        starts = np.arange(windows.sum()) + np.repeat(np.arange(len(texts)) * (self.length - 1), windows)
        views = np.lib.stride_tricks.sliding_window_view(np.concatenate(texts), self.length)
        # Whole bytes compare as they are, while a string type would end at a zero byte.
        suffixes = np.ascontiguousarray(views[starts]).view(f"V{self.length}").ravel()
        own, first, place = _distinct(suffixes)
        seen = np.zeros(len(own), bool)
        for _, level in self.levels:
            at = np.minimum(_search(level, own), len(level) - 1)
            seen |= level[at] == own
        repeated = seen[place] | (first[place] != np.arange(len(suffixes)))
        self.levels.append((1, own[~seen]))
        while len(self.levels) > 1 and self.levels[-1][0] >= self.levels[-2][0]:
            (a, x), (b, y) = self.levels.pop(), self.levels.pop()
            both = np.concatenate([y, x])
            self.levels.append((a + b, both[np.argsort(_ordered(both), kind="stable")]))
        self.levels = [x for x in self.levels if len(x[1])]
        return repeated


def _ordered(suffixes: np.ndarray) -> np.ndarray:
    """The same bytes in a type that sorts. Zero bytes at the end sort like none, but all have one length."""
    return suffixes.view(f"S{suffixes.dtype.itemsize}")


def _search(level: np.ndarray, own: np.ndarray) -> np.ndarray:
    return np.searchsorted(_ordered(level), _ordered(own))


def _distinct(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    _, first, place = np.unique(_ordered(suffixes), return_index=True, return_inverse=True)
    return suffixes[first], first, place


def _compare(strips: list[np.ndarray], docs: np.ndarray) -> list[np.ndarray]:
    index, found, held, size = SuffixLevels(), [], [], 0
    for i, strip in enumerate(strips):
        held.append(strip)
        size += len(strip) - LENGTH + 1
        if size >= _BATCH or i == len(strips) - 1:
            cuts = np.cumsum([len(s) - LENGTH + 1 for s in held])[:-1]
            found += np.split(index.add(held), cuts)
            held, size = [], 0
    return found


BYTES = repeats.Kind(lambda text: np.frombuffer(text.encode(), np.uint8), LENGTH, 32, within_document=True)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a 100-byte string which also starts earlier in the table.

    One row per row: ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the bytes left.
    Strings are judged on the texts as given and never cross documents. Null and empty texts keep
    nothing; rows with equal id and text count as one document; a null id comes before all others.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(*(batch.column(i) for i in range(3))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                gone = repeats.covered(len(data), found.as_py(), LENGTH)
                spans = int(gone[:1].sum() + (np.diff(gone.astype(np.int8)) == 1).sum())
                rows.append((doc.as_py(), len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    found = repeats.with_repeats(docs, id_col, text_col, BYTES, _compare, "suffix_levels")
    return found.mapInArrow(cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed(
        "doc", id_col)


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each of the ``documents``, as counts and a digest."""
    left = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return left.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) kept_sha256")
