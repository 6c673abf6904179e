"""Packing: windows keep every token once, sequences are gapless, and little is padded."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keytally.llm import packing
from keytally.llm.tokens import ByteBpe

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def test_differencing_balances_and_keeps_every_item():
    lengths = list(np.random.default_rng(7).integers(1, 300, 500))
    window_of, sums = packing.balanced_windows(lengths, 40)
    assert np.array_equal(np.sort(np.bincount(window_of, lengths, 40)), np.sort(sums))
    assert sums.max() - sums.min() <= 3


def test_window_count_rises_when_a_window_overflows():
    window_of = packing.fit_windows([600, 600, 600, 200], 1000)
    assert len(set(window_of.tolist())) == 3
    assert np.bincount(window_of, [600, 600, 600, 200]).max() <= 1000


def test_encoding_equals_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json"))
    bpe = ByteBpe(VOCABULARY, packing.SPECIAL)
    for text in ["", "a  b", "It's\n\n 12ab  ", "é ü 漢字\tx", "plain words here.", "x  <|endoftext|> y", "<|endoftext|>" * 2, " \n"]:
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def check_sequences(docs, pieces):
    bpe, by_doc, by_sequence = ByteBpe(VOCABULARY, packing.SPECIAL), defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, len(p.ids) // 4))
    want = defaultdict(list)
    for d in docs:
        want[d.doc_id].append(bpe.encode(d.text or "") + bytes(4))
    for doc_id, texts in want.items():
        if len(texts) == 1:
            own = sorted(by_doc[doc_id], key=lambda p: p.start)
            assert b"".join(bytes(p.ids) for p in own) == texts[0]
            assert {p.doc_tokens for p in own} == {len(texts[0]) // 4}
    assert sum(len(p.ids) for p in pieces) == sum(len(t) for texts in want.values() for t in texts)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= packing.CAPACITY


def test_round_trip_of_odd_rows(odd_documents, no_documents):
    check_sequences(odd_documents.collect(), packing.pack(odd_documents, VOCABULARY).collect())
    assert packing.pack(no_documents, VOCABULARY).count() == 0


def test_real_documents_are_packed_tightly(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    pieces = packing.pack(docs.coalesce(1), VOCABULARY).collect()
    check_sequences(docs.collect(), pieces)
    tokens = sum(len(p.ids) // 4 for p in pieces)
    assert tokens / (packing.CAPACITY * len({p.sequence_id for p in pieces})) > 0.99
    digest = packing.pack_documents(spark, sf, VOCABULARY).where("length = 1024").first()
    assert digest.offset == 0


def test_digest_matches_the_ids(odd_documents):
    bpe = ByteBpe(VOCABULARY)
    row = packing.piece_digests(odd_documents, VOCABULARY).where("doc_id = 5").first()
    assert row.ids_crc32 == zlib.crc32(bpe.encode("one") + bytes(4)) and row.length == row.doc_tokens


def test_many_empty_texts_take_little_memory(spark):
    import resource

    import pyarrow as pa

    def peak(batches):
        yield pa.RecordBatch.from_pydict({"n": [sum(b.num_rows for b in batches)], "mb": [resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024]})

    empty = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("").alias("text")).coalesce(1)
    packed = packing.pack(empty, VOCABULARY).select("sequence_id", "offset")
    assert packed.select("sequence_id").distinct().count() == 25 * 4 - 2  # 24 chunks of 4096 tokens and one of 1696
    row = packed.mapInArrow(peak, "n long, mb long").first()
    assert row.n == 100_000 and row.mb < 500
