"""Sketches: containment close to the truth, merging, and the walk to the next document."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from keytally.llm import scaled_sketch as s


def test_containment_of_very_unequal_texts(spark):
    part = " ".join(f"p{i}" for i in range(2000))
    whole = part + " " + " ".join(f"w{i}" for i in range(40_000))
    half = " ".join(f"p{i}" for i in range(1000)) + " " + " ".join(f"h{i}" for i in range(1000))
    df = spark.createDataFrame([(part, whole, half)], "a string, b string, c string")
    a, b, c = (s.sketch(F.col(x)) for x in "abc")
    row = df.select(s.containment(a, b).alias("all"), s.containment(c, b).alias("half"),
                    s.likeness(b, c).alias("like"), (s.merge(a, c) == s.merge(c, a)).alias("same")).first()
    assert row["all"] == 1.0 and abs(row.half - 0.5) < 0.1 and row.like == row.half and row.same


def test_short_texts_stay_like_their_edited_copies(spark):
    """Made-up texts of 40 words whose last third is replaced: 22 of 36 shingles stay."""
    rows = [(" ".join(f"t{i}w{k}" for k in range(40)), " ".join(f"t{i}{'w' if k < 26 else 'x'}{k}" for k in range(40)))
            for i in range(500)]
    df = spark.createDataFrame(rows, "a string, b string")
    like = [r[0] for r in df.select(s.likeness(s.sketch(F.col("a")), s.sketch(F.col("b")))).collect()]
    assert min(like) > 0.2 and sum(abs(x - 22 / 36) for x in like) / len(like) < 0.12


def test_next_row_by_descending_id(spark, odd_documents, no_documents):
    ids = [3 * i for i in range(500)]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(7)
    got = {r.text: r.next_text for r in s.with_next(df, "doc_id", ["text"]).collect()}
    assert got == {f"t{i}": f"t{ids[k - 1]}" for k, i in enumerate(ids)}
    assert s.with_next(odd_documents, "doc_id", ["text"]).count() == odd_documents.count()
    assert s.with_next(no_documents, "doc_id", ["text"]).count() == 0
    one = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    assert s.with_next(one, "doc_id", ["text"]).first().next_text == "x"


def test_report_over_documents(spark, sf):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    rows = {r.doc_id: r for r in s.fingerprint_report(spark, sf).collect()}
    assert rows.keys() == docs.keys()
    order = sorted(docs, reverse=True)
    prints = {}
    for i, doc_id in enumerate(order):
        text, following = docs[doc_id], docs[order[(i + 1) % len(order)]]
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        row = rows[doc_id]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
    mean = {c: sum(r[c] for r in rows.values()) / len(rows) for c in ("near_edited", "near_next")}
    assert mean["near_edited"] > 0.5 and mean["near_next"] < 0.1


def test_texts_without_words(odd_documents):
    rows = odd_documents.select("doc_id", s.sketch(F.col("text")).alias("h")).collect()
    assert [len(r.h) for r in rows if r.doc_id in (1, 2)] == [0, 0]
    assert all(r.h for r in rows if r.doc_id not in (1, 2))
