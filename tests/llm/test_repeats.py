"""Both removers of repeated passages against brute force, on made-up and on given documents."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from keytally.llm import relative_parse, repeats, suffix_levels


def plain_bytes(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = [True] * 100
            seen.add(data[i:i + 100])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def plain_words(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = (text or "").encode().split()
        gone, own = [False] * len(words), {tuple(words[i:i + 50]) for i in range(len(words) - 49)}
        for i in range(len(words) - 49):
            if tuple(words[i:i + 50]) in seen:
                gone[i:i + 50] = [True] * 50
        seen |= own
        out[doc] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    passages = [" ".join(f"p{rng.randrange(900)}" for _ in range(n)) for n in (20, 49, 50, 51, 80, 300)]
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 350, "ab" * 200, "xyz" * 90 + "a" * 200, "é" * 120, "\0" * 150]
    for i in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(90)))
                 for _ in range(rng.randrange(1, 7))]
        texts.append(rng.choice(["  ", " ", "\n"]).join(parts))
    texts += [texts[30]] * 5 + [texts[31][7:]] * 3 + ["the same words " * 60] * 2
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("crowd", [repeats._CROWD, 3])
def test_equal_brute_force(spark, rows, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "_CROWD", crowd)
    monkeypatch.setattr(repeats, "_STRIPS_PER_GROUP", 200)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_levels.without_repeats(df).collect()}
    assert got == plain_bytes(rows)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in relative_parse.without_repeats(df).collect()}
    assert got == plain_words(rows)


def test_blocks_repeated_inside_a_document(spark):
    """The middle of a block, or a periodic text in another phase, also stands in an earlier document."""
    def run(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    middle, period = run("m", 90), run("q", 7) + " "
    block = f"{run('a', 30)} {middle} {run('b', 30)} "
    rows = [(1, f"{run('x', 40)} {middle} {run('y', 40)}"), (2, block * 4), (3, block + run("z", 60)),
            (4, period * 12), (5, "q3 q4 q5 q6 " + period * 30 + run("v", 20))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in relative_parse.without_repeats(df).collect()}
    assert got == plain_words(rows)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_levels.without_repeats(df).collect()}
    assert got == plain_bytes(rows)


def test_index_decides_about_exact_copies(spark):
    """With an index that finds nothing, not even a copied text is a repeat."""
    text = " ".join(f"w{i}" for i in range(400))
    df = spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string")
    for kind in (suffix_levels.BYTES, relative_parse.PASSAGES):
        def blind(strips, docs, window=kind.window):
            return [np.zeros(len(s) - window + 1, bool) for s in strips]

        assert [r.repeats for r in repeats.with_repeats(df, "doc_id", "text", kind, blind, "blind").collect()] == [None] * 3


def test_documents_equal_brute_force(spark, sf):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf}/documents.parquet").collect()]
    want = {d: (*w[:3], hashlib.sha256(w[3]).hexdigest()) for d, w in plain_bytes(docs).items()}
    assert {r.doc_id: tuple(r)[1:] for r in suffix_levels.passage_report(spark, sf).collect()} == want
    want = {d: (*w[:2], hashlib.sha256(w[2].encode()).hexdigest()) for d, w in plain_words(docs).items()}
    assert {r.doc_id: tuple(r)[1:] for r in relative_parse.passage_report(spark, sf).collect()} == want


def test_levels_double():
    index, rng = suffix_levels.SuffixLevels(4), np.random.default_rng(1)
    for i in range(1, 20):
        text = rng.integers(0, 255, 50).astype(np.uint8)
        assert not index.add([text]).any() and index.add([text]).all()
        assert len(index.levels) <= 2 + i.bit_length()


def test_texts_are_indexed_together(monkeypatch):
    """One view serves all texts of a batch, and no suffix runs from one text into the next."""
    views, view = [], np.lib.stride_tricks.sliding_window_view
    monkeypatch.setattr(np.lib.stride_tricks, "sliding_window_view", lambda *a: views.append(a) or view(*a))
    texts = [np.frombuffer(t, np.uint8) for t in (b"abcdef", b"ghij", b"defghi", b"xbcdex")]
    found = suffix_levels.SuffixLevels(4).add(texts)
    assert len(views) == 1
    assert found.tolist() == [False] * 3 + [False] + [False] * 3 + [False, True, False]


def test_odd_rows(odd_documents, no_documents):
    for operator in (suffix_levels, relative_parse):
        assert operator.without_repeats(odd_documents).count() == odd_documents.count()
        assert operator.without_repeats(no_documents).count() == 0
