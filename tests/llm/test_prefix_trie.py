"""The trie by hand, and its parts: ranked lists and running values over many chunks. All turns are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keytally.llm import ordered
from keytally.llm.prefix_trie import endings, prefix_trie, prefixes

TURNS = "conv_id long, turn long, role string, text string, node long, chunk string"


def turns(spark, *rows):
    """Turns with extra columns whose names the trie uses itself."""
    return spark.createDataFrame([(*row, 7, "extra") for row in rows], TURNS)


def test_shared_beginnings(spark):
    rows = turns(spark, (1, 1, "user", "hi"), (1, 2, "bot", "hello"), (2, 1, "user", "hi"), (2, 2, "bot", "hé"),
                 (3, 5, "user", "hi"), (4, 1, "bot", "hi"), (None, 1, "user", "hi"))
    members = prefixes(rows, spark.createDataFrame([(9,)], "conv_id long"))
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie(members).collect()}
    # parent, conversations, children, leaves below, bytes saved below
    assert got == {(1, 0): (None, 5, 2, 3, 4), (1, 1): (1, 3, 2, 2, 4), (4, 1): (1, 1, 0, 1, 0),
                   (1, 2): (1, 1, 0, 1, 0), (2, 2): (1, 1, 0, 1, 0)}
    assert sorted(map(tuple, endings(members).collect())) == [(1, 0, 9), (1, 1, 3), (1, 2, 1), (2, 2, 2), (4, 1, 4)]


def test_odd_turns(spark):
    # null turns come first; null role and text are empty; repeated turns stay
    rows = turns(spark, (1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 3, "", ""), (2, 4, "user", "a"))
    got = sorted((r.depth, r.n_convs) for r in prefix_trie(prefixes(rows)).collect())
    assert got == [(0, 2), (1, 2), (2, 2), (3, 1)]
    assert prefix_trie(prefixes(turns(spark).limit(0))).count() == 0


@pytest.mark.parametrize("last", [1, 7, 1000])
def test_ranked_list(spark, last):
    ids = random.Random(3).sample(range(10**6), 300)
    links = spark.createDataFrame(list(zip(ids, [*ids[1:], None])), "id long, next long").repartition(5)
    assert {r.id: r.place for r in ordered.list_ranks(links, last).collect()} == {v: i for i, v in enumerate(ids)}


def test_running_values_across_chunks(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 1, 2, None]), i, rng.randrange(100)) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, at int, v long").repartition(3)
    chunked = ordered.in_chunks(df.repartition(20), "g", "at")
    chunked = chunked.withColumn("chunk", F.floor(F.col("at") / 37) + 100 * F.coalesce("g", F.lit(0)))  # more chunks than files
    sums = {r.at: r.total for r in ordered.running(chunked, "g", ["at"], total=F.col("v")).collect()}
    nexts = {r.at: r.then for r in ordered.following(chunked, "g", "at", "v", "then").collect()}
    for g, at, v in rows:
        assert sums[at] == sum(w for h, b, w in rows if h == g and b <= at)
        assert nexts[at] == next((w for h, b, w in rows if h == g and b > at), None)
