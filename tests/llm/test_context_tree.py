"""Context-tree weighting against a plain recursive version, and held-out scores against word frequencies."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keytally.llm import context_tree as ct


def plain_scores(rows):
    """log10 probability of every text by walking the trees of all eight decisions."""
    counts = Counter()

    def steps(text):
        data = ct._END * ct.DEPTH + ct.normalised(text)[0] + ct._END
        for i in range(ct.DEPTH, len(data)):
            for b in range(8):
                yield data[i - ct.DEPTH:i], (1 << b) | (data[i] >> (8 - b)), (data[i] >> (7 - b)) & 1

    for doc, text in rows:
        if not ct.held_out(doc):
            for context, node, bit in steps(text):
                for d in range(ct.DEPTH + 1):
                    counts[context[ct.DEPTH - d:], node, bit] += 1
    nodes = {(c, n) for c, n, _ in counts}
    children = {}
    for c, n in nodes:
        if c:
            children.setdefault((c[1:], n), []).append((c, n))
    logs = {}

    def estimate(c, n):
        a, b = counts[c, n, 0], counts[c, n, 1]
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    for c, n in sorted(nodes, key=lambda x: -len(x[0])):
        own = estimate(c, n)
        if len(c) < ct.DEPTH:
            longer = sum(logs[x] for x in children[c, n])
            top = max(own, longer)
            logs[c, n] = top + math.log(.5 * math.exp(own - top) + .5 * math.exp(longer - top))
        else:
            logs[c, n] = own

    def predict(context, node, bit, d):
        c = context[ct.DEPTH - d:]
        a, b = counts[c, node, 0], counts[c, node, 1]
        own = ((b if bit else a) + .5) / (a + b + 1)
        if d == ct.DEPTH or (context[ct.DEPTH - d - 1:], node) not in nodes:
            return own
        weight = math.exp(math.log(.5) + estimate(c, node) - logs[c, node])
        return weight * own + (1 - weight) * predict(context, node, bit, d + 1)

    return {doc: sum(math.log10(predict(*s, 0)) for s in steps(text)) for doc, text in rows}


def test_scores_equal_the_plain_version(spark):
    texts = [None, "", "abracadabra abracadabra", "The cat sat", "the  cat\nsat on the mat", "zebra é", "cat mat sat the"]
    rows = list(enumerate(texts * 2))
    got = {r.doc_id: r for r in ct.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc, score in plain_scores(rows).items():
        assert got[doc].score == pytest.approx(score, abs=1e-6)
    tokens = Counter(w for d, t in rows if not ct.held_out(d) for w in [*(t or "").lower().split(), None])
    total, distinct = sum(tokens.values()), len(tokens)
    for doc, text in rows:
        own = [*(text or "").lower().split(), None]
        assert got[doc].n_tokens == len(own) and got[doc].train_tokens == total
        assert got[doc].n_known == sum(tokens[w] > 0 for w in own)
        want = sum(math.log10((tokens[w] + .5) / (total + .5 * (distinct + 1))) for w in own)
        assert got[doc].base_score == pytest.approx(want)


def test_blocks_do_not_matter(spark, sf, monkeypatch):
    whole = {r.doc_id: r for r in ct.document_scores(spark, sf).collect()}
    monkeypatch.setattr(ct, "BLOCK_BYTES", 400_000)
    for r in ct.document_scores(spark, sf).collect():
        assert r.score == pytest.approx(whole[r.doc_id].score, rel=1e-9)


def test_answers_of_few_blocks_lie_on_disk_at_once(spark, sf, monkeypatch):
    sizes, written = [], ct.written

    def counted(df, job):
        table = written(df, job)
        if "score" in table.columns:
            sizes.append(table.count())
        return table

    monkeypatch.setattr(ct, "BLOCK_BYTES", 100_000)
    monkeypatch.setattr(ct, "written", counted)
    n = ct.document_scores(spark, sf).count()
    assert n == sum(sizes) == spark.read.parquet(f"{sf}/documents.parquet").count()
    assert max(sizes) < 0.7 * n


def test_unseen_texts_are_predicted_better_than_by_word_frequencies(spark, data_root):
    scores = ct.document_scores(spark, f"{data_root}/sf0.1").where("held_out")
    row = scores.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert row.score > row.base


def test_odd_rows(odd_documents, no_documents):
    got = ct.score_texts(odd_documents)
    assert got.count() == odd_documents.count() and got.where(F.isnan("score") | (F.col("score") >= 0)).count() == 0
    assert ct.score_texts(no_documents).count() == 0
