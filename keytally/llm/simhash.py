"""Near duplicates by SimHash, found through deletion variants of fingerprint segments.

Fingerprints that differ in few bits are cut into so few segments that one segment differs in at most one bit.
For every bit of a segment, the segment without that bit is a key. Fingerprints within reach share such a key,
meet there and are compared. Documents with equal fingerprints are one class, which takes part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.common import written
from keytally.llm.components import components

BITS = 64
SEED = 42
# Fingerprints sharing a key are compared with each other up to this number.
_CROWD = 500
# The bits that are set in each value of a byte.
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE = np.arange(8) * 256


def fingerprint(text: str | None, n: int = 3) -> int:
    """SimHash of the n-word shingles of a whole text, repeats included, A-Z lower-cased.

    A bit is set if over half of the shingles' 64-bit hashes have it. A text with fewer words is one
    shingle; without words all bits are 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    n = min(n, len(words))
    spans = zip((ends - lengths)[:len(words) - n + 1].tolist(), ends[n - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    places = hashes.view(np.uint8).reshape(-1, 8) + _BYTE
    times = np.bincount(places.ravel(), minlength=8 * 256).reshape(8, 256) @ _BITS_OF_BYTE
    return int(np.packbits(2 * times.ravel() > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, n: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, print) of every row of ``docs``; the 64 bits are a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), n) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, "id long, print long")


def _long(bits: int) -> int:
    """64 bits as the signed number that Spark stores them in."""
    return bits - (1 << BITS) * (bits >> (BITS - 1))


def _signatures(differ: int):
    """Keys (segment, bit, rest) of the column ``print``, of which any two within ``differ`` bits share one."""
    count = differ // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    keys = []
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        ones = (1 << (high - low)) - 1
        segment = F.shiftrightunsigned("print", low).bitwiseAND(_long(ones))
        # If all others differ in two bits or more, an even number leaves none for the last segment.
        whole = differ % 2 == 0 and i == count - 1
        for bit in [None] if whole else range(high - low):
            rest = segment if whole else segment.bitwiseAND(_long(ones & ~(1 << bit)))
            keys.append(F.struct(F.lit(low if whole else low + bit).alias("bit"), rest.alias("rest")))
    return F.explode(F.array(*keys))


def near_prints(prints: DataFrame, differ: int, crowd: int = _CROWD) -> DataFrame:
    """Links (a, b) that join all distinct ``prints`` within ``differ`` bits of each other, at least through others.

    Where more than ``crowd`` share a key they are not compared in pairs: each gets keys with ``differ`` of
    all its bits deleted. Those who share such a key are within reach, and they are few.
    """
    met = prints.select("print", _signatures(differ).alias("key")).select("print", "key.bit", "key.rest")
    size = F.count("*").over(Window.partitionBy("bit", "rest"))
    met = written(met.withColumn("size", size).where("size > 1"), "simhash")
    small, other = met.where(F.col("size") <= crowd), F.col("b")
    pairs = small.withColumnRenamed("print", "a").join(small.select("bit", "rest", F.col("print").alias("b")), ["bit", "rest"])
    links = pairs.where((F.col("a") < other) & (F.bit_count(F.col("a").bitwiseXOR(other)) <= differ)).select("a", "b")
    masks = [_long((1 << BITS) - 1 - sum(1 << bit for bit in bits)) for bits in combinations(range(BITS), differ)]
    kept = F.explode(F.lit(masks))
    deleted = (met.where(F.col("size") > crowd).select("print").distinct().select("print", kept.alias("kept"))
               .groupBy("kept", F.col("print").bitwiseAND(F.col("kept")).alias("rest"))
               .agg(F.collect_list("print").alias("prints")).where("size(prints) > 1"))
    return links.union(deleted.select(F.col("prints")[0], F.explode("prints"))).distinct()


def simhash_groups(docs: DataFrame, n: int = 3, differ: int = 2, id_col: str = "doc_id", text_col: str = "text",
                   crowd: int = _CROWD) -> DataFrame:
    """(id_col, print, component_id) for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``differ`` bits; the component is the smallest
    id reachable by links. Null, empty and blank texts all have the fingerprint 0 and link like others.
    Repeated rows stay. A null id is never another's component; its own is that of its fingerprint, null if
    no other row has one. Other columns are ignored.
    """
    prints = written(fingerprints(docs, n, id_col, text_col), "simhash")
    classes = written(prints.groupBy("print").agg(F.min("id").alias("first")), "simhash")
    joined = written(components(near_prints(classes.select("print"), differ, crowd)), "simhash")
    member = joined.withColumnRenamed("id", "print").join(classes, "print")
    least = member.groupBy("component").agg(F.min("first").alias("least"))
    linked = member.join(least, "component").select("print", "least")
    found = classes.join(linked, "print", "left").select("print", F.coalesce("least", "first").alias("component_id"))
    return prints.join(found, "print").select(F.col("id").alias(id_col), "print", "component_id")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` whose fingerprints of 3-word shingles differ in at most 2 bits."""
    groups = simhash_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
