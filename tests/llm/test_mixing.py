"""Mixing: the exponent meets its target, and sources get their share of the budget."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from keytally.llm import mixing


def shares(spark, *tokens):
    return spark.createDataFrame([(str(i), t / sum(tokens)) for i, t in enumerate(tokens)], "source string, share double")


def test_exponent_meets_entropy_and_repetition(spark):
    p = [0.7, 0.2, 0.1]
    a = mixing.exponent(shares(spark, *p), target_entropy=0.9)
    w = [x**a / sum(y**a for y in p) for x in p]
    assert -sum(x * math.log(x) for x in w) / math.log(3) == pytest.approx(0.9, abs=1e-6)
    assert 7 ** (1 - mixing.exponent(shares(spark, *p), max_repeats=2)) == pytest.approx(2, abs=1e-6)
    assert mixing.exponent(shares(spark, 1, 1), max_repeats=2) == pytest.approx(0, abs=1e-6)
    with pytest.raises(ValueError):
        mixing.exponent(shares(spark, 1))


@pytest.fixture(scope="module")
def sources(spark):
    rows = [(i, "a b c d", s) for i, s in enumerate(["big"] * 4000 + ["small"] * 1000 + ["tiny"] * 500)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_every_document_is_used_within_the_repetition_limit(sources):
    rows = mixing.mix(sources, max_repeats=3).collect()
    uses = Counter(r.doc_id for r in rows)
    assert len(uses) == 5500 and max(uses.values()) <= 3
    by_source = Counter(r.source for r in rows)
    assert by_source["big"] == 4000 and by_source["tiny"] == pytest.approx(1500, abs=3)
    for epoch in {r.epoch for r in rows}:
        assert max(Counter(r.doc_id for r in rows if r.epoch == epoch).values()) == 1


def test_budget_is_kept_and_split_by_weight(sources):
    rows = mixing.mix(sources, target_entropy=0.99, budget_tokens=6000).collect()
    tokens = Counter(r.source for r in rows)
    assert 5900 <= 4 * len(rows) <= 6000
    assert tokens["big"] > tokens["small"] > tokens["tiny"] > 300


def test_odd_rows(odd_documents, no_documents):
    assert mixing.mix(no_documents, max_repeats=2).count() == 0
    rows = mixing.mix(odd_documents, max_repeats=2).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in odd_documents.collect()}
    assert set(odd_documents.columns) < set(rows[0].asDict())


def test_report(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    uses = Counter(r.doc_id for r in mixing.mixture(spark, sf).collect())
    assert len(uses) == docs.count() and max(uses.values()) <= 2
