"""Exact Jaccard join of word n-gram sets by vertical partitioning.

N-grams are ordered by their hashes, and cuts through that order divide every set into fragments.

Candidates: two sets that are similar enough differ in few n-grams. With more fragments than that,
some fragment is equal in both, so documents meet only where a whole fragment is equal. Fragments are
cut by the size of the set. Similar sets have several equal fragments, and meet under the one that the
fewest documents have: each document leaves out as many of its most common fragments as it can spare, which
keeps stock phrases from bringing everybody together. Sets so sparse that too many fragments are empty also
meet under the first n-grams of the order, of which similar sets share one.

Verification: the overlap of a pair is counted in one fragment after the other and summed. A pair leaves
as soon as the fragments still to come can't make it similar.

Equal sets are one class, which takes part once. Where many classes meet, all are compared with a few
of them first. What that leaves apart is compared in blocks, inside tasks that return only the links
needed to connect it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.common import passing, written
from keytally.llm.components import components
from keytally.llm.rolling import Spans, mixed, word_hashes

# Sets within a factor of this are cut into fragments alike.
_SIZE_STEP = 1.25
# Fragments in which overlaps are counted.
_PARTS = 4
_GRAMS = [f"grams_{i}" for i in range(_PARTS)]
# Classes of one meeting that all others are compared with first.
_CENTRES = 4
# Classes of one meeting that are compared pair by pair at most; larger meetings are compared in blocks.
_FEW = 32
# Documents in a block of a family, and n-grams whose overlaps are counted at a time.
_FAMILY_BLOCK = 1000
_SLICE = 1024


def ngrams(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of a whole text, A-Z lower-cased.

    A text with fewer words is one n-gram; a null, empty or blank one has none.
    """
    words = word_hashes(np.frombuffer((text or "").encode().lower(), np.uint8))
    if not len(words):
        return words
    return np.unique(Spans(words).windows(min(n, len(words))))


def meeting_keys(grams: np.ndarray, similarity: float) -> list[tuple[np.ndarray, int]]:
    """Lists of keys, each with a number that can be spared.

    Two sets of at least this similarity share a key of some list, even if each leaves out as many keys
    of the list as it can spare, as long as both leave out the first ones of the same order.
    """
    n, found = len(grams), []
    if not n:
        return found
    own, high = (int(math.log(x + 1e-9, _SIZE_STEP)) for x in (n, n / similarity))
    sparse = False
    # A pair meets in the size class of its larger set.
    for size in range(own, high + 1):
        largest = _SIZE_STEP ** (size + 1)
        differ = int(2 * largest * (1 - similarity) / (1 + similarity))
        parts = differ + 4 + differ // 16
        part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        ends = np.append(starts[1:], n)
        # Each n-gram that only one set has spoils one fragment at most; so many can be between this and any similar set.
        spoilt = int((n + min(largest, n / similarity)) * (1 - similarity) / (1 + similarity) + 1e-6)
        found.append((mixed(Spans(grams).hashes(starts, ends) + part[starts] * np.uint64(2 * size + 1)),
                      max(0, len(starts) - spoilt - 1)))
        sparse |= len(starts) <= spoilt
    if sparse:
        found.append((grams[:n - math.ceil(similarity * n - 1e-9) + 1], 0))
    return found


def _sets(docs: DataFrame, id_col: str, text_col: str, n: int, similarity: float) -> DataFrame:
    """Of each document the size of its set, a hash of it, and its lists of meeting keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, lists = [], [], []
            for text in batch.column(1):
                grams = ngrams(text.as_py(), n)
                sizes.append(len(grams))
                prints.append(Spans(grams).windows(len(grams))[0].astype(np.int64) if len(grams) else None)
                lists.append([{"spare": spare, "keys": keys.view(np.int64)} for keys, spare in meeting_keys(grams, similarity)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()),
                 pa.array(lists, pa.list_(pa.struct({"spare": pa.int32(), "keys": pa.list_(pa.int64())})))],
                ["id", "size", "print", "lists"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, "id long, size long, print long, lists array<struct<spare:int,keys:array<long>>>")


def _meetings(heads: DataFrame) -> DataFrame:
    """(id, size, key, crowd) of the documents that meet others, whose number with them is the crowd."""
    crowd = F.count("*").over(Window.partitionBy("key"))
    # The number of a list and what it can spare fit into one column of these many rows.
    lists = heads.select("id", "size", F.posexplode("lists").alias("at", "list"))
    keys = lists.select("id", "size", (F.col("list.spare") * 64 + F.col("at")).alias("list"), F.explode("list.keys").alias("key"))
    shared = written(keys.withColumn("crowd", crowd).where("crowd > 1"), "ngram_join")
    common = F.row_number().over(Window.partitionBy("id", "size", "list").orderBy(F.desc("crowd"), "key"))
    left = shared.withColumn("common", common).where("common > list div 64")
    return written(left.select("id", "size", "key").withColumn("crowd", crowd).where("crowd > 1"), "ngram_join")


def _parts(docs: DataFrame, id_col: str, text_col: str, n: int, wanted: DataFrame) -> DataFrame:
    """The wanted documents' sets (id, grams_0, grams_1, ...), each fragment in a column of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[] for _ in range(_PARTS)]
            for text in batch.column(1):
                own = ngrams(text.as_py(), n)
                cuts = np.searchsorted(own, [np.uint64((i << 64) // _PARTS) for i in range(1, _PARTS)])
                for part, piece in zip(parts, np.split(own.view(np.int64), cuts)):
                    part.append(piece)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(part, pa.list_(pa.int64())) for part in parts)],
                                             ["id", *_GRAMS])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(wanted, "id").dropDuplicates(["id"]).mapInArrow(
        run, ", ".join(["id long", *(f"{grams} array<long>" for grams in _GRAMS)]))


def _similar(pairs: DataFrame, parts: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (a, b, size_a, size_b) whose overlaps sum up to the similarity.

    Each fragment is a step of its own, so that only one fragment of the sets is shuffled at a time.
    """
    percent = round(similarity * 100)
    left = pairs.select("*", F.lit(0).alias("both"), F.col("size_a").alias("left_a"), F.col("size_b").alias("left_b"))
    for grams in _GRAMS:
        of_a, of_b = (parts.select(F.col("id").alias(x), F.col(grams).alias(f"grams_{x}")) for x in "ab")
        counted = left.join(of_a, "a").join(of_b, "b").select(
            "a", "b", "size_a", "size_b", (F.col("both") + F.size(F.array_intersect("grams_a", "grams_b"))).alias("both"),
            *((F.col(f"left_{x}") - F.size(f"grams_{x}")).alias(f"left_{x}") for x in "ab"))
        most = F.col("both") + F.least("left_a", "left_b")
        left = written(counted.where(100 * most >= percent * (F.col("size_a") + F.col("size_b") - most)), "ngram_join")
    return left.select("a", "b")


def _within_families(met: DataFrame, parts: DataFrame, similarity: float) -> DataFrame:
    """Links that join what is similar among documents (id, key) that meet, directly or through others.

    A family is dealt into blocks of bounded size. A task holds two blocks, sums up the overlaps of
    their documents over slices of the n-gram order, and returns one link for each document at most.
    """
    heads = met.groupBy("key").agg(F.min("id").alias("a"))
    families = components(met.join(heads, "key").select("a", F.col("id").alias("b"))).withColumnRenamed("component", "family")
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / _FAMILY_BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = families.join(sizes, "family").withColumn("block", block).withColumn("other", other).select(
        "id", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    percent = round(similarity * 100)

    def link(group: pa.Table) -> pa.Table:
        ids, doc = np.unique(np.repeat(group.column("id").to_numpy(), pc.list_value_length(group.column("grams"))),
                             return_inverse=True)
        grams = np.concatenate([chunk.flatten().to_numpy() for chunk in group.column("grams").chunks])
        size, n = np.bincount(doc), len(ids)
        _, gram, count = np.unique(grams, return_inverse=True, return_counts=True)
        shared = count > 1  # others add to no overlap
        column = (np.cumsum(shared) - 1)[gram]
        both = np.zeros((n, n), np.float32)
        for at in range(0, int(shared.sum()), _SLICE):
            here = shared[gram] & (column >= at) & (column < at + _SLICE)
            has = np.zeros((n, _SLICE), np.float32)
            has[doc[here], column[here] - at] = 1
            both += has @ has.T
        both = both.astype(np.int64)
        linked = 100 * both >= percent * (size[:, None] + size - both)
        np.fill_diagonal(linked, True)
        least = np.arange(n)
        while True:
            lower = np.array([least[row].min() for row in linked])
            if np.array_equal(lower, least):
                return pa.table({"a": ids[least], "b": ids})
            least = lower

    sets = parts.select("id", F.concat(*_GRAMS).alias("grams"))
    return dealt.join(sets, "id").groupBy("family", "low", "high").applyInArrow(link, "a long, b long").where("a <> b")


def similar_groups(docs: DataFrame, n: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id_col, n_shingles, component_id) for every row of ``docs``.

    Documents link when the Jaccard similarity of their n-gram sets reaches ``similarity`` (in whole
    percent); the component is the smallest id reachable by links. Documents without words link with
    nothing. Rows of one id should hold one text; if not, they count as linked. A null id is never
    another's component. Other columns are ignored.
    """
    # The keys take far more room than all else, and are not needed once it is known who meets.
    with passing(_sets(docs, id_col, text_col, n, similarity), "ngram_join") as keyed:
        sets = written(keyed.drop("lists"), "ngram_join")
        known = sets.where("print is not null and id is not null")
        classes = known.groupBy("print", "size").agg(F.min("id").alias("first"))
        copies = written(known.join(classes, ["print", "size"]).where("id <> first"), "ngram_join")
        heads = keyed.where("print is not null and id is not null").join(copies, ["id", "print", "size"], "left_anti")
        met = _meetings(heads)
    links = copies.select(F.col("first").alias("a"), F.col("id").alias("b"))
    with passing(_parts(docs, id_col, text_col, n, met.select("id").distinct()), "ngram_join") as parts:
        joined = components(_links(links, met, parts, similarity))
    return sets.join(joined, "id", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _pairs(met: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs (a, b, size_a, size_b) of those who ``met`` (id, size, id_a, size_a) and whose sizes allow it."""
    fits = F.least("size_a", "size") * 100 >= round(similarity * 100) * F.greatest("size_a", "size")
    ends = F.array_sort(F.array(F.struct("id", "size"), F.struct(F.col("id_a").alias("id"), F.col("size_a").alias("size"))))
    return met.where(fits).select(ends.alias("e")).distinct().select(*(F.col("e")[i][c].alias(name) for i, c, name in (
        (0, "id", "a"), (1, "id", "b"), (0, "size", "size_a"), (1, "size", "size_b"))))


def _links(links: DataFrame, met: DataFrame, parts: DataFrame, similarity: float) -> DataFrame:
    """``links`` (a, b) of copies, and such that connect all similar classes, from the keys under which they ``met``."""
    # The document that meets most others comes first: copies were likely made from it.
    fame = met.groupBy("id").agg(F.sum("crowd").alias("fame"))
    met = written(met.join(fame, "id"), "ngram_join")
    order = Window.partitionBy("key").orderBy(F.desc("fame"), "id")
    ranked = written(met.withColumn("rank", F.row_number().over(order)), "ngram_join")
    centre = ranked.where(F.col("rank") <= _CENTRES).select("key", *(F.col(c).alias(f"{c}_a") for c in ("id", "size", "rank")))
    pairs = _pairs(ranked.join(centre, "key").where("rank > rank_a"), similarity)
    links = written(links.union(_similar(pairs, parts, similarity)), "ngram_join")

    # Meetings that are larger than the centres could cover, and not in one group yet.
    joined = written(components(links), "ngram_join").withColumnRenamed("component", "group")
    group = ranked.join(joined, "id", "left").withColumn("group", F.coalesce("group", "id"))
    apart = (F.min("group") < F.max("group")) & (F.count("*") > _CENTRES + 1)
    still = written(group.join(group.groupBy("key").agg(apart.alias("apart")).where("apart"), "key")
                    .select("id", "size", "key", "crowd", "rank", "group"), "ngram_join")
    few = still.where(F.col("crowd") <= _FEW)
    other = few.where(F.col("rank") > _CENTRES).select("key", *(F.col(c).alias(f"{c}_a") for c in ("id", "size", "rank", "group")))
    pairs = written(_pairs(few.join(other, "key").where("rank > rank_a and group <> group_a"), similarity), "ngram_join")
    if not pairs.isEmpty():
        links = written(links.union(_similar(pairs, parts, similarity)), "ngram_join")
    many = still.where(F.col("crowd") > _FEW).select("id", "key")
    if not many.isEmpty():
        links = written(links.union(_within_families(many, parts, similarity)), "ngram_join")
    return links


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` that share at least 90 % of their 3-word shingles."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"), n=3, similarity=0.9)


def one_of_each(docs: DataFrame, n: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` without near copies: of each group the row with the smallest id stays.

    Of rows with equal ids one stays. Rows with a null id all stay, having no place in a group.
    """
    groups = similar_groups(docs, n, similarity, id_col, text_col)
    firsts = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    kept = docs.join(firsts, id_col, "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
