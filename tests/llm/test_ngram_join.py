"""The n-gram join against brute force over all pairs, with crowds of near copies and odd rows."""

from __future__ import annotations

import random
import uuid

import numpy as np
import pyarrow.parquet as pq
import pytest

from keytally.llm import common, ngram_join
from keytally.llm.components import components


def plain_set(text, n):
    w = (text or "").encode().lower().split()
    return frozenset(tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))) if w else frozenset()


def plain_groups(rows, n, percent):
    """Smallest reachable id by comparing all pairs."""
    sets = [(i, plain_set(t, n)) for i, t in rows]
    group = {i: i for i, _ in rows}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)):
                both = len(a & b)
                if 100 * both >= percent * (len(a) + len(b) - both):
                    x, y = sorted((root(i), root(j)))
                    group[y] = x
    return {i: (len(s), root(i)) for i, s in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, n, percent):
    rng, texts = random.Random(n), [None, "", " \n", "one", "One", "two words", "a b c", "a b c d"]
    for length in (5, 9, 12, 25, 60, 200, 900):
        for _ in range(6):
            base = [f"w{rng.randrange(5000)}" for _ in range(length)]
            texts += [edited(rng, base, e) for e in (0, 0, 1, 1, 2, 3, length // 40, length // 25, length // 15)]
    crowd = [f"c{i}" for i in range(150)]
    texts += [edited(rng, crowd, rng.randrange(1, 5)) for _ in range(120)]  # made without their common source
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), n, percent / 100).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(rows, n, percent)


def test_stock_passages_bring_nobody_together(spark, monkeypatch):
    """Documents that share a passage, but are not similar, are never compared all with all."""
    def refused(*_):
        raise AssertionError("compared in blocks")

    monkeypatch.setattr(ngram_join, "_within_families", refused)
    rng = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(100))
    texts = [f"{' '.join(f'w{rng.randrange(10**6)}' for _ in range(400))} {passage}" for _ in range(400)]
    rows = list(enumerate(texts + texts[:3]))
    got = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 400 for i, _ in rows}


def test_documents_equal_brute_force(spark, sf):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf}/documents.parquet").collect()]
    got = ngram_join.near_copies(spark, sf).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(rows, 3, 90)


def test_odd_rows(odd_documents, no_documents):
    rows = ngram_join.similar_groups(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r.component_id for r in rows if r.doc_id in (4, 5)} == {4}
    assert ngram_join.similar_groups(no_documents).count() == 0


def test_components_of_long_chains(spark):
    chain = list(np.random.default_rng(3).permutation(60))
    links = [(int(a), int(b)) for a, b in zip(chain, chain[1:])] + [(100, 101), (100, 101), (102, 102)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(60)} | {100: 100, 101: 100, 102: 102}


def test_keys_and_sets_are_removed_once_used(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "run_folder", lambda spark, job: f"{tmp_path}/{uuid.uuid4().hex}")
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[i:])) for i in range(8)]
    got = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    columns = {c for p in tmp_path.rglob("*.parquet") for c in pq.read_schema(p).names}
    assert {r.component_id for r in got} == {0}
    assert "print" in columns and not any(c == "keys" or c.startswith("grams") for c in columns)
