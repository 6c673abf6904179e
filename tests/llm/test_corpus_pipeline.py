"""The pipeline from documents to sequences, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from keytally.llm import mixing, scaled_sketch, secrets
from keytally.llm.common import written
from tests.llm.conftest import TAKEN, extras_kept


def test_stages_decide_and_keep_columns(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, sf), "test")
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
    raw, good, distinct, clean, mixed, _ = counts
    assert 0.5 * raw < good < raw and distinct < good and clean == distinct <= mixed


def test_odd_rows(odd_documents, no_documents, spark, sf):
    for docs in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES:
            docs = written(stage(spark, docs, sf), "test")


def test_extra_columns_come_back_unchanged(crowded_documents, spark, sf):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = written(stage(spark, crowded_documents, sf), "test")
        assert kept.columns == crowded_documents.columns and extras_kept(kept), name
    for df, added in ((secrets.redacted(crowded_documents), set()),
                      (mixing.mix(crowded_documents, max_repeats=2), {"epoch", "place"}),
                      (scaled_sketch.with_next(crowded_documents, "doc_id", ["text"]), {"next_text"})):
        assert df.count() >= 6 and set(TAKEN) - added <= set(df.columns) and extras_kept(df.drop(*added))
