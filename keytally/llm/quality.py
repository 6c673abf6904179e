"""Ordinal quality grades by cumulative-link regression on hashed text.

A document has a set of hashed traits of its words, and one weight per hash gives it a score. Ordered
thresholds cut the scores into grades: P(grade >= k) = 1 / (1 + exp(threshold_k - score)). The model is
fitted on a bounded sample of rated documents and grades all documents where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rated documents that the model is fitted on, at most; those with the smallest hashes are taken.
SAMPLE_DOCUMENTS = 6000
# Documents are selected from this chance of being clean and good; low, so that few good ones are lost.
SELECT_FROM = 0.4
# Hashes stay that occur this many standard deviations more or less often in some grades.
SIGNIFICANT = 4.0


_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'-")


def _share(name: bytes, part: int, whole: int) -> int:
    """Trait for a share of the text, in steps of a tenth; shares under a twentieth are none."""
    return crc32(b"%s=%d" % (name, min(9, 10 * part // whole) + 1 if 20 * part >= whole else 0))


def features(text: str | None) -> set[int]:
    """Hashed traits of a whole text.

    Of each word: itself, how it starts, how it ends, and capitals. Of all words: which share has unusual
    marks, is in capitals, or repeats the word before.
    """
    found, raw = set(), (text or "").encode()
    every = raw.split()
    for word in set(every):
        plain = word.lower().strip(b".,;:")
        found.update((crc32(plain), crc32(b"<" + plain[:5]), crc32(word[-3:] + b">"), int(word.isupper())))
    if every:
        marked = len(raw) - len(raw.translate(None, _MARKS))
        found.update((_share(b"marks", min(marked, len(every)), len(every)),
                      _share(b"capitals", sum(map(bytes.isupper, every)), len(every)),
                      _share(b"again", sum(map(bytes.__eq__, every, every[1:])), len(every))))
    return found


class OrdinalModel(NamedTuple):
    """``thresholds`` rise; there is one fewer than there are grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def tails(self, text: str | None) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... of a text."""
        score = sum(map(self.weights.get, self.weights.keys() & features(text)))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


def fit_sets(sets: list[np.ndarray], grades: np.ndarray, n_grades: int, epochs: int = 150, rate: float = 0.05,
             penalty: float = 1e-4) -> OrdinalModel:
    """Full-batch Adam on the cumulative-link likelihood, with an absolute penalty on the weights."""
    n = len(sets)
    hashes, flat = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    count, keep = np.bincount(flat, minlength=len(hashes)), np.zeros(len(hashes), bool)
    for k in range(1, n_grades):
        share = (grades >= k).mean()
        expected, seen = count * share, np.bincount(flat, (grades >= k)[row], len(hashes))
        keep |= np.abs(seen - expected) > SIGNIFICANT * np.sqrt(expected * (1 - share)) + 1.5
    place, hashes = np.cumsum(keep) - 1, hashes[keep]
    flat, row = place[flat[keep[flat]]], row[keep[flat]]

    m, at = len(hashes), np.arange(n)
    value = np.concatenate([np.zeros(m), np.linspace(-1, 1, n_grades + 1)[1:-1]])
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for epoch in range(1, epochs + 1):
        score = np.bincount(row, value[flat], n)
        edges = np.concatenate([[-np.inf], value[m:], [np.inf]])
        below = 1 / (1 + np.exp(np.clip(score[:, None] - edges, -50, 50)))  # P(grade < k)
        below[:, 0], below[:, -1] = 0, 1
        slope = below * (1 - below)
        inside = np.maximum(below[at, grades + 1] - below[at, grades], 1e-9) * n
        up, down = slope[at, grades + 1] / inside, slope[at, grades] / inside
        by_edge = np.bincount(grades, down, n_grades + 1) - np.bincount(grades + 1, up, n_grades + 1)
        gradient = np.concatenate([np.bincount(flat, (up - down)[row], m) + penalty * np.sign(value[:m]), by_edge[1:-1]])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        value -= rate * (mean / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.99**epoch)) + 1e-4)
        value[m:] = np.sort(value[m:])
    return OrdinalModel(dict(zip(hashes.tolist(), value[:m].tolist())), value[m:])


def fit(rated: DataFrame, n_grades: int, text_col: str = "text", grade_col: str = "grade", id_col: str = "doc_id",
        sample: int = SAMPLE_DOCUMENTS) -> OrdinalModel:
    """Model of the grades 0 to ``n_grades`` - 1 of at most ``sample`` rows; null grades are skipped.

    Without any rated row every text is as likely to have any grade.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.array(sorted(features(t.as_py())), "<u4").tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(sets, pa.binary())], ["grade", "hashes"])

    rows = (rated.where(F.col(grade_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(sample)
            .select(F.col(text_col).cast("string"), F.col(grade_col).cast("int"))
            .mapInArrow(hashed, "grade int, hashes binary").collect())
    if not rows:
        return OrdinalModel({}, np.log(np.arange(1, n_grades) / np.arange(n_grades - 1, 0, -1)))
    distinct = {bytes(r.hashes): r.grade for r in rows}  # copies would make chance words look significant
    return fit_sets([np.frombuffer(h, "<u4") for h in distinct], np.array(list(distinct.values())), n_grades)


def grade(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``tails``, the probabilities of at least grade 1, 2, and so on.

    Whole texts count. Null and empty texts get the grades of a text without features; repeated rows
    stay. The two new columns replace equally named ones.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # at most the hashes of the sample

    @F.pandas_udf("array<double>")
    def tails(texts):
        return texts.map(shared.value.tails, na_action=None)

    graded = docs.withColumn("tails", tails(F.col(text_col).cast("string")))
    return graded.withColumn("expected_grade", F.aggregate("tails", F.lit(0.0), lambda a, p: a + p))


def rating(quality: Column, toxic: Column) -> Column:
    """0: toxic, 1: poor but not toxic, 2: good and clean; null unless the ratings tell."""
    return F.when(toxic == 1, 0).when((toxic == 0) & (quality == 0), 1).when((toxic == 0) & (quality == 1), 2)


def fit_documents(spark: SparkSession, root: str) -> OrdinalModel:
    """Model of ``rating`` from the tables ``documents`` and ``labels``."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select(
        "doc_id", rating(F.col("quality"), F.col("toxic")).alias("grade"))
    # Only the sample's labels meet the texts.
    chosen = labels.where("grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return fit(docs.join(F.broadcast(chosen), "doc_id"), 3)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every row of ``documents``, the chances that it is clean and good, and whether to select it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    graded = grade(docs.select("doc_id", "text"), fit_documents(spark, root))
    return graded.select("doc_id", "expected_grade", F.col("tails")[0].alias("p_clean"),
                         F.col("tails")[1].alias("p_good"), (F.col("tails")[1] >= SELECT_FROM).alias("selected"))
