"""Rows that every operator must survive: nulls, empty and long texts, ties, repeats and extra columns."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def odd_documents(spark):
    """Made up for the tests. The column ``key`` clashes with names that operators use inside."""
    long_text = " ".join(f"word{i % 997}" for i in range(30_000))
    rows = [(1, None, "en", None, 0, 1), (2, "", None, "a", None, 2), (None, "a text without an id", "en", "a", 20, 3),
            (3, long_text, "en", "a", len(long_text), None), (4, "one", "en", "b", 3, 4), (4, "one", "en", "b", 3, 4),
            (5, "one", "fr", "b", 3, 5), (6, "é ü 漢字 \t\n  x ", "de", "b", 13, 6)]
    return spark.createDataFrame(rows, DOCUMENTS + ", key long")


# Columns that operators use inside or add to their results.
TAKEN = ["findings", "blob", "row", "_stop", "_source", "_block", "_part", "_times", "_tokens", "_range", "_before", "_at", "_to",
         "tails", "expected_grade", "epoch", "place", "print", "size", "component_id"]


@pytest.fixture
def crowded_documents(spark):
    """Documents with an extra column of every taken name, which holds that name and the document's id."""
    rows = [(i, f"text number {i} with a few words", "en", "ab"[i % 2], 30, *(f"{name} {i}" for name in TAKEN)) for i in range(6)]
    return spark.createDataFrame(rows, f"{DOCUMENTS}, " + ", ".join(f"`{name}` string" for name in TAKEN))


def extras_kept(df):
    """Whether every extra column that ``df`` still has holds what it held."""
    return all(row[name] == f"{name} {row.doc_id}" for row in df.collect() for name in set(TAKEN) & set(df.columns))


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
