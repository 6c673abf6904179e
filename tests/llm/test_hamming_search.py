"""Hamming search against brute force, with many equal codes, ties and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from keytally.llm import hamming_search as h


def plain(ids, codes, k):
    want = set()
    for i, code in zip(ids, codes):
        if i % 20 == 0:
            near = sorted((int(np.bitwise_count(np.frombuffer(code, np.uint8) ^ np.frombuffer(c, np.uint8)).sum()), j)
                          for j, c in zip(ids, codes) if j != i)[:k]
            want |= {(i, j, d, r + 1) for r, (d, j) in enumerate(near)}
    return want


@pytest.mark.parametrize("entries, queries", [(1 << 16, 1 << 13), (100, 7)])
def test_equals_brute_force(spark, monkeypatch, entries, queries):
    monkeypatch.setattr(h, "ENTRIES_PER_BLOCK", entries)
    monkeypatch.setattr(h, "QUERIES_PER_BLOCK", queries)
    rng = np.random.default_rng(1)
    codes = [rng.bytes(8) for _ in range(300)]
    for base in codes[:20]:
        codes += [bytes(np.frombuffer(base, np.uint8) ^ np.uint8(1 << b)) for b in range(5)]
    codes += [codes[0]] * 200
    table = spark.createDataFrame(list(enumerate(map(bytearray, codes))), "id long, code binary")
    got = h.nearest(table.union(table.limit(5)), table.where("id % 20 = 0"), 6).collect()
    assert {tuple(r) for r in got} == plain(range(len(codes)), codes, 6) and len(got) == len(set(got))


def test_embeddings(spark, sf):
    rows = h.sign_codes(spark.read.parquet(f"{sf}/embeddings.parquet"), "vec_id", "embedding").collect()
    got = h.embedding_neighbors(spark, sf).collect()
    assert {tuple(r) for r in got} == plain([r.id for r in rows], [bytes(r.code) for r in rows], 10)


def test_odd_rows(spark):
    rows = [(0, None), (None, [1.0]), (20, []), (40, [1.0, -1.0]), (40, [1.0, -1.0]), (41, [1.0, 1.0]), (42, [1.0] * 70)]
    codes = h.sign_codes(spark.createDataFrame(rows, "vec_id long, v array<float>"), "vec_id", "v")
    assert [tuple(r) for r in h.nearest(codes, codes.where("id = 40")).collect()] == [(40, 41, 1, 1)]
    assert h.nearest(codes.limit(0), codes.limit(0)).count() == 0
