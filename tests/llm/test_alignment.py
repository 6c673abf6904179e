"""Token alignment against the tokenizers' own output and a plain count over all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from keytally.llm import alignment
from keytally.llm.common import tokenizer_file


@pytest.fixture(scope="module")
def encoders():
    byte_level = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def _byte_of():
    """Byte that each character of the byte-level alphabet stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def plain_report(texts, byte_level, pieces):
    """All columns by comparing the byte ranges of groups, token by token."""
    alphabet, rows, counts = _byte_of(), [], Counter()
    for text in texts:
        links, parts = Counter(), []
        a = byte_level.encode(f" {text}", add_special_tokens=False) if text else None
        bytes_a = [bytes(alphabet[c] for c in token) for token in a.tokens] if text else []
        b = pieces.encode(text) if text else []
        bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(pieces.id_to_piece, b))]
        if text and b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            i = j = 0
            end_a = end_b = start_i = start_j = 0
            while i < len(bytes_a):
                end_a += len(bytes_a[i])
                i += 1
                while end_b < end_a:
                    end_b += len(bytes_b[j])
                    j += 1
                if end_a == end_b:
                    group = a.ids[start_i:i], b[start_j:j]
                    parts.append("|".join(",".join(map(str, ids)) for ids in group))
                    links.update((x, y) for x in group[0] for y in group[1])
                    start_i, start_j = i, j
            rows.append((len(a.ids), len(b), len(parts), links, hashlib.sha256(";".join(parts).encode()).hexdigest()))
        else:
            rows.append((0, 0, 0, links, ""))
        counts.update(set(links))
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    return [(n_a, n_b, n_groups, sum(links.values()), sum(n for p, n in links.items() if counts[p] == highest[p[0]]),
             sum(n * counts[p] for p, n in links.items()), digest) for n_a, n_b, n_groups, links, digest in rows]


# Made up to reach byte fallback, runs of spaces, special strings and tokens that split characters.
ODD = [None, "", " ", "   ", "a", " a  b   c ", "x\n\n  y\t", "<|endoftext|><s></s><0x0A>", "漢字かな交じり文 😀👩‍👩‍👧 é é ﬁ ½", "a▁b",
       "ab" * 500, "0123456789" * 20, " 　 ​", "word " * 300, "word " * 300]


def test_odd_texts_equal_a_plain_count(spark, encoders):
    df = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    got = alignment.link_report(df, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"), block_pairs=50)
    assert [tuple(r)[1:] for r in sorted(got.collect())] == plain_report(ODD, *encoders)


def test_documents_equal_a_plain_count(spark, data_root, encoders):
    rows = sorted(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect())
    got = sorted(alignment.aligned_documents(spark, f"{data_root}/sf0.001").collect())
    assert [r.doc_id for r in got] == [r.doc_id for r in rows]
    assert [tuple(r)[1:] for r in got] == plain_report([r.text for r in rows], *encoders)


def test_large_groups_count_distinct_ids(monkeypatch):
    rng = random.Random(1)
    a, b = (np.array([rng.randrange(9) for _ in range(n)]) for n in (60, 80))
    upto_a, upto_b = np.array([5, 50, 60]), np.array([30, 31, 80])
    usual = alignment.linked_pairs(a, b, upto_a, upto_b)
    monkeypatch.setattr(alignment, "_LARGE", 100)
    for want, got in zip(usual, alignment.linked_pairs(a, b, upto_a, upto_b)):
        assert np.array_equal(want, got)


def test_odd_rows(odd_documents, no_documents):
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    assert alignment.link_report(odd_documents, *files).count() == odd_documents.count()
    assert alignment.link_report(no_documents, *files).count() == 0
