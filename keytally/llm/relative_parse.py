"""Removing repeated passages by relative Lempel-Ziv parsing over words.

A document is factored greedily against reference text of earlier documents: a factor is the longest
run of words that goes on as the reference does. Factors as long as a window are repeats. Where one
ends, the next may begin inside it, so the windows that straddle the boundary are looked up anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keytally.llm import repeats
from keytally.llm.rolling import Spans, word_hashes

WORDS = 50


class Reference:
    """Words of earlier documents in blocks, each with a sorted index of where its windows start."""

    def __init__(self, window: int = WORDS):
        self.window = window
        self.blocks: list[tuple[np.ndarray, np.ndarray]] = []  # window hashes, their places

    def add(self, hashes: np.ndarray, first_place: int) -> None:
        order = np.argsort(hashes, kind="stable")
        self.blocks.append((hashes[order], order + first_place))
        while len(self.blocks) > 1 and len(self.blocks[-1][0]) >= len(self.blocks[-2][0]):
            (a, x), (b, y) = self.blocks.pop(), self.blocks.pop()
            both = np.concatenate([b, a])
            order = np.argsort(both, kind="stable")
            self.blocks.append((both[order], np.concatenate([y, x])[order]))

    def factors(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length in words, and place in the reference of every factor of at least a window.

        ``hashes`` are those of the text's windows.
        """
        place = np.full(len(hashes), -1, np.int64)
        for known, places in self.blocks:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            place = np.where((place < 0) & (known[at] == hashes), places[at], place)
        goes_on = (place[1:] == place[:-1] + 1) & (place[:-1] >= 0)
        starts = np.flatnonzero((place >= 0) & ~np.concatenate([[False], goes_on]))
        last = np.flatnonzero((place >= 0) & ~np.concatenate([goes_on, [False]]))
        return starts, last - starts + self.window, place[starts]


def _compare(strips: list[np.ndarray], docs: np.ndarray) -> list[np.ndarray]:
    """Documents become reference text only when a later one is parsed."""
    reference, found, place = Reference(), [], 0
    hashes = [Spans(s).windows(WORDS) for s in strips]
    cuts = np.flatnonzero(np.diff(docs)) + 1
    for a, b in zip(np.append(0, cuts), np.append(cuts, len(docs))):
        own = np.concatenate(hashes[a:b])
        repeated = np.zeros(len(own) + 1, np.int64)
        starts, lengths, _ = reference.factors(own)
        np.add.at(repeated, starts, 1)
        np.add.at(repeated, starts + lengths - WORDS + 1, -1)
        found += np.split(np.cumsum(repeated[:-1]) > 0, np.cumsum([len(h) for h in hashes[a:b]])[:-1])
        reference.add(own, place)
        place += len(own) + 1
    return found


PASSAGES = repeats.Kind(lambda text: word_hashes(np.frombuffer(text.encode(), np.uint8)), WORDS, 12, within_document=False)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a run of 50 words which also starts in a document with a smaller id.

    One row per row: ``n_words``, ``n_removed`` and ``kept``, the words left, joined by single spaces.
    Runs are judged on the texts as given. Null, empty and blank texts keep nothing; rows with equal ids
    don't count as earlier than each other; a null id comes before all others.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(*(batch.column(i) for i in range(3))):
                words = text.as_py().encode().split()
                gone = repeats.covered(len(words), found.as_py(), WORDS)
                rows.append((doc.as_py(), len(words), int(gone.sum()),
                             b" ".join(w for w, g in zip(words, gone.tolist()) if not g).decode()))
            types = [pa.int64()] * 3 + [pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["doc", "n_words", "n_removed", "kept"])

    found = repeats.with_repeats(docs, id_col, text_col, PASSAGES, _compare, "relative_parse")
    return found.mapInArrow(cut, "doc long, n_words long, n_removed long, kept string").withColumnRenamed("doc", id_col)


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each of the ``documents``, as counts and a digest."""
    left = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return left.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256) kept_sha256")
