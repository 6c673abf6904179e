"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions, each with a tree over the bytes before it. Every node estimates its
decision by Krichevsky and Trofimov's rule from the counts of the training texts. A node's weight says
how well that estimate did against those of its longer contexts, so that a prediction mixes the
estimates of all depths.

Counts, the tree and the scores stay distributed: documents lie in blocks, a block sends each of its
n-grams once, the tree is worked out by context, and every block gets back the n-grams it asked for.
Blocks are scored in turns, since their answers take far more room on disk than all else.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.common import written
from keytally.llm.rolling import word_hashes

DEPTH = 5
BLOCK_BYTES = 16 << 20
_TURNS = 2
_SLICE_BYTES = 1 << 20
_HALF = np.log(0.5)
# Ends a text, and is the context of its first byte; normalised texts have no line ends.
_END = b"\n"
_END_WORD = 0


def held_out(doc_id: int | None) -> bool:
    """One document in five is not learned from."""
    return zlib.crc32(str(doc_id).encode()) % 5 == 1


def normalised(text: str | None) -> tuple[bytes, int]:
    """Lower-cased (A-Z) words joined by single spaces, and their number."""
    words = (text or "").encode().lower().split()
    return b" ".join(words), len(words)


def _slices(ids: list, texts: pa.ChunkedArray):
    """Ids, n-grams, word hashes and per-document sizes of both, a bounded number of bytes at a time."""
    held, size, own = [], 0, []
    for i, (doc, text) in enumerate(zip(ids, texts)):
        body, n_words = normalised(text.as_py())
        held.append(_END * DEPTH + body + _END)
        own.append((doc, len(body) + 1, n_words))
        size += len(held[-1])
        if size >= _SLICE_BYTES or i == len(ids) - 1:
            data = np.frombuffer(b"".join(held), np.uint8)
            coded = np.ones(len(data), bool)
            starts = np.cumsum([0] + [len(h) for h in held[:-1]])
            coded[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
            gram = np.zeros(len(data) - DEPTH, np.int64)
            for j in range(DEPTH + 1):
                gram = (gram << 8) | data[j:j + len(gram)]
            docs, n_bytes, n_words = (list(x) for x in zip(*own))
            yield docs, gram[coded[DEPTH:]], word_hashes(data).view(np.int64), np.array(n_bytes), np.array(n_words)
            held, size, own = [], 0, []


def _ask(block: pa.Table) -> pa.Table:
    """Each n-gram and word of a block once, with its count in the training documents."""
    found = {0: [], 1: []}
    for docs, grams, words, n_bytes, n_words in _slices(block.column("id").to_pylist(), block.column("text")):
        learned = np.array([not held_out(d) for d in docs])
        ends = np.full(len(docs), _END_WORD, np.int64)
        for kind, keys, own in ((0, np.append(words, ends), np.append(np.repeat(learned, n_words), learned)),
                                (1, grams, np.repeat(learned, n_bytes))):
            distinct, place = np.unique(keys, return_inverse=True)
            found[kind].append((distinct, np.bincount(place, own, len(distinct)).astype(np.int64)))
    columns = []
    for kind, parts in found.items():
        keys, counts = (np.concatenate(x) for x in zip(*parts))
        distinct, place = np.unique(keys, return_inverse=True)
        counts = np.bincount(place, counts, len(distinct)).astype(np.int64)
        columns.append((np.full(len(distinct), block.column("block")[0].as_py(), np.int32),
                        np.full(len(distinct), kind, np.int32), distinct, counts))
    return pa.table([np.concatenate(c) for c in zip(*columns)], names=["block", "kind", "key", "n"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, seven steps up."""
    shift = np.ones_like(x)
    for i in range(7):
        shift = shift * (x + i)
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(shift)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of such counts, in any order."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0)
            - 1.1447298858494002)  # log(pi)


def weigh(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of a node with ``longer``, that of its longer contexts, and its own weight."""
    own = log_estimate(zeros, ones)
    both = np.logaddexp(_HALF + own, _HALF + longer)
    return both, np.exp(_HALF + own - both)


def _subtree(keys: np.ndarray, counts: np.ndarray, top: int):
    """Nodes at depth ``top`` (node, zeros, ones, log probability), and P(bit) of all eight decisions of
    each n-gram as its contexts of at least that depth mix it, with the count there."""
    byte = keys & 255
    step = np.arange(8)
    node = (1 << step) | (byte[:, None] >> (8 - step))
    bit = (byte[:, None] >> (7 - step)) & 1
    weight = np.broadcast_to(counts[:, None], bit.shape).ravel()
    longer = below = mixed = seen = None
    for depth in range(DEPTH, top - 1, -1):
        context = (keys >> 8) & ((1 << 8 * depth) - 1)
        names, first, place = np.unique(((context[:, None] << 8) | node).ravel(), return_index=True, return_inverse=True)
        ones = np.bincount(place, weight * bit.ravel(), len(names))
        total = np.bincount(place, weight, len(names))
        if below is None:
            log_all, own = log_estimate(total - ones, ones), np.ones(len(names))
        else:
            longer = np.bincount(place[below], log_all, len(names))
            log_all, own = weigh(total - ones, ones, longer)
        estimate = (np.where(bit.ravel() == 1, ones[place], (total - ones)[place]) + 0.5) / (total[place] + 1)
        # A context that was never seen leaves the decision to the shorter one.
        share = own[place] if mixed is None else np.where(seen > 0, own[place], 1.0)
        mixed = estimate if mixed is None else share * estimate + (1 - share) * mixed
        seen, below = total[place], first
    return (names, total - ones, ones, log_all), mixed.reshape(-1, 8), seen.reshape(-1, 8), node, bit


_TOP = 2  # contexts of at least two bytes are worked out apart, shorter ones together


def _tops(group: pa.Table) -> pa.Table:
    """What the node of one byte of context needs from its longer ones."""
    (names, zeros, ones, log_all), *_ = _subtree(group.column("key").to_numpy(), group.column("n").to_numpy(), _TOP)
    return pa.table({"node": names & 0xFFFF, "zeros": zeros, "ones": ones, "log": log_all})


def _scorer(root: np.ndarray):
    """``root``: P(1), weight and count of nodes, at [0] with one byte of context and at [1] without."""
    def score(group: pa.Table) -> pa.Table:
        keys = group.column("key").to_numpy()
        _, mixed, seen, node, bit = _subtree(keys, group.column("n").to_numpy(), _TOP)
        for level, context in enumerate(((keys >> 8) & 255, np.zeros(len(keys), np.int64))):
            one, own, total = (root[level, i][context[:, None], node] for i in range(3))
            share = np.where(seen > 0, own, 1.0)
            mixed = share * np.where(bit == 1, one, 1 - one) + (1 - share) * mixed
            seen = total
        return pa.table({"key": keys, "value": np.log10(mixed).sum(axis=1)})

    return score


def _root(tops: DataFrame) -> np.ndarray:
    """The two shortest depths, from at most 256 * 255 sums."""
    sums = tops.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "log")))
    sums = written(sums, "context_tree").toPandas()
    zeros, ones, longer = np.zeros((3, 1 << 16))
    for into, c in ((zeros, "zeros"), (ones, "ones"), (longer, "log")):
        into[sums["node"].to_numpy(np.int64)] = sums[c]
    root = np.zeros((2, 3, 256, 256))
    for level in range(2):
        log_all, own = weigh(zeros, ones, longer)
        shape = (-1, 256)
        root[level] = np.stack([((ones + 0.5) / (zeros + ones + 1)).reshape(shape), own.reshape(shape),
                                (zeros + ones).reshape(shape)]) if level == 0 else np.broadcast_to(
            np.stack([(ones + 0.5) / (zeros + ones + 1), own, zeros + ones])[:, None], (3, 256, 256))
        zeros, ones, longer = (x.reshape(shape).sum(axis=0) for x in (zeros, ones, log_all))
    return root


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document with a model of those that ``held_out`` doesn't name.

    Texts are scored as their lower-cased words, joined by single spaces, and an end. One row per row:
    ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those in training texts),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word frequencies), ``score``
    (log10 probability under the context trees) and ``bits_per_byte``. A null or empty text is an end
    alone; a null id counts as learned from; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
    asked = written(texts.groupBy("block").applyInArrow(_ask, "block int, kind int, key long, n long"), "context_tree")
    totals = written(asked.groupBy("kind", "key").agg(F.sum("n").alias("n")), "context_tree")
    known = totals.where("kind = 0 and n > 0").agg(F.count("*").alias("distinct"), F.sum("n").alias("all")).first()
    n_all, floor = known["all"] or 0, (known["all"] or 0) + 0.5 * (known["distinct"] + 1)

    grams = totals.where("kind = 1").select("key", "n", F.expr("(key >> 8) & 65535").alias("context"))
    root = _root(grams.groupBy("context").applyInArrow(_tops, "node long, zeros double, ones double, log double"))
    values = grams.groupBy("context").applyInArrow(_scorer(root), "key long, value double")
    answers = written(values.withColumn("kind", F.lit(1)).unionByName(
        totals.where("kind = 0").select("key", F.col("n").cast("double").alias("value"), F.lit(0).alias("kind"))), "context_tree")

    def score(block: pa.Table, told: pa.Table) -> pa.Table:
        kind, keys, values = (told.column(c).to_numpy() for c in ("kind", "key", "value"))
        by_kind = []
        for k in (0, 1):
            own, value = keys[kind == k], values[kind == k]
            order = np.argsort(own)
            by_kind.append((own[order], value[order]))
        (word_keys, counts), (gram_keys, logs) = by_kind
        rows = []
        for docs_here, grams, words, n_bytes, n_words in _slices(block.column("id").to_pylist(), block.column("text")):
            own = np.repeat(np.arange(len(docs_here)), n_words)
            count = counts[np.searchsorted(word_keys, words)]
            end = counts[np.searchsorted(word_keys, _END_WORD)]
            n = len(docs_here)
            base = np.bincount(own, np.log10((count + 0.5) / floor), n) + np.log10((end + 0.5) / floor)
            coded = np.bincount(np.repeat(np.arange(n), n_bytes), logs[np.searchsorted(gram_keys, grams)], n)
            rows.append(pa.table({
                "id": pa.array(docs_here, pa.int64()), "held_out": [held_out(d) for d in docs_here],
                "n_tokens": n_words.astype(np.int64) + 1, "n_known": np.bincount(own, count > 0, n).astype(np.int64) + int(end > 0),
                "train_tokens": np.full(n, n_all, np.int64), "base_score": base, "score": coded,
                "bits_per_byte": -coded * np.log2(10) / n_bytes}))
        return pa.concat_tables(rows)

    scored = []
    for turn in range(min(_TURNS, blocks)):
        now = F.col("block") % _TURNS == turn
        told = asked.where(now).drop("n").join(answers, ["kind", "key"])
        scored.append(written(texts.where(now).groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
            score, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
                   "score double, bits_per_byte double"), "context_tree"))
    return reduce(DataFrame.union, scored).withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents``, those held out from training among them."""
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"))
