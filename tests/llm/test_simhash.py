"""SimHash groups against fingerprints by hand and brute force over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from keytally.llm import simhash


def plain_print(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i:i + n]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, differ):
    """Smallest id reachable, by comparing all pairs of (id, print)."""
    group = {i: i for i, _ in prints}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for k, (i, a) in enumerate(prints):
        for j, b in prints[:k]:
            if (a ^ b).bit_count() <= differ:
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return {i: root(i) for i, _ in prints}


def test_documents_equal_brute_force(spark, data_root):
    root = f"{data_root}/sf0.001"
    want = {r.doc_id: plain_print(r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    groups = plain_groups(sorted(want.items()), 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.similar_documents(spark, root).collect()}
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in want.items()}


def flipped(rng, value, bits):
    for bit in rng.sample(range(64), bits):
        value ^= 1 << bit
    return value


@pytest.mark.parametrize("differ, crowd", [(2, 500), (2, 3), (1, 500), (3, 500)])
def test_links_join_what_brute_force_joins(spark, differ, crowd):
    rng = random.Random(differ)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {flipped(rng, rng.choice(centres), rng.randrange(7)) for _ in range(400)} | {0, (1 << 64) - 1, 1 << 63}
    signed = [(p - (1 << 64) * (p >> 63),) for p in prints]
    links = simhash.near_prints(spark.createDataFrame(signed, "print long"), differ, crowd).collect()
    found = {p: p for p in prints}
    for a, b in ((r.a % (1 << 64), r.b % (1 << 64)) for r in links):
        assert (a ^ b).bit_count() <= differ
        low, high = sorted((found[a], found[b]))
        found = {p: low if g == high else g for p, g in found.items()}
    assert found == plain_groups([(p, p) for p in sorted(prints)], differ)


def test_odd_rows(odd_documents, no_documents):
    rows = simhash.simhash_groups(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r.component_id for r in rows if r.doc_id in (4, 5)} == {4}
    assert {r.component_id for r in rows if r.doc_id in (1, 2)} == {1}  # without words
    assert simhash.simhash_groups(no_documents).count() == 0
