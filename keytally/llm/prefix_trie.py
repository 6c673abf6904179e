"""Shared beginnings of conversations as a trie, and what its subtrees would save, by an Euler tour.

A node stands for the conversations that begin with the same turns. The tour enters each node, visits its
children and leaves it again; one list links all these arcs. Once the list is ranked, a running sum over the
arcs gives every subtree's sum as the difference between leaving and entering its top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.common import written
from keytally.llm.ordered import following, in_chunks, list_ranks, running

# Arcs whose running sums are worked out together.
_CHUNK = 1 << 16


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, depth, path, parent_path, turns, n_bytes): every conversation at every depth, from the empty one.

    ``turns`` has conv_id, turn, role and text. Turns follow their number, null first; equal numbers follow
    role and a hash of the text. A null role or text is empty; turns without a conversation don't count.
    ``conversations`` adds ids (conv_id) that may have no turns. Equal paths mean equal turns: a path is the
    XOR of 128-bit hashes of each turn with its place.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    marked = in_chunks(turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(text).alias("one"), F.xxhash64(F.lit(1), text).alias("two"),
        F.octet_length(text).cast("long").alias("n_bytes"), F.monotonically_increasing_id().alias("row")), "conv_id", "turn", "role", "one", "row")
    numbered = running(marked, "conv_id", ["turn", "role", "one", "row"], depth=F.lit(1))
    own = [F.xxhash64("depth", "role", "one", "two"), F.xxhash64("two", "one", "role", "depth")]
    hashed = numbered.select("conv_id", "chunk", "depth", "n_bytes", *(h.alias(f"own_{i}") for i, h in enumerate(own)))
    paths = running(hashed, "conv_id", ["depth"], "xor", path_0=F.col("own_0"), path_1=F.col("own_1"))
    path = F.struct(*(F.col(f"path_{i}").alias(f"p{i}") for i in (0, 1)))
    parent = F.struct(*(F.col(f"path_{i}").bitwiseXOR(F.col(f"own_{i}")).alias(f"p{i}") for i in (0, 1)))
    every = turns.select("conv_id")
    if conversations is not None:
        every = every.union(conversations.select("conv_id"))
    top = F.struct(F.lit(0).cast("long").alias("p0"), F.lit(0).cast("long").alias("p1"))
    counted = paths.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    rows = paths.select("conv_id", "depth", path.alias("path"), parent.alias("parent_path"), "n_bytes")
    roots = every.where("conv_id is not null").distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), top.alias("path"), F.lit(None).cast(rows.schema["path"].dataType).alias("parent_path"),
        F.lit(0).cast("long").alias("n_bytes"))
    return rows.select("*").union(roots).join(counted, "conv_id", "left").withColumn("turns", F.coalesce("turns", F.lit(0)))


def prefix_trie(members: DataFrame) -> DataFrame:
    """Nodes of the trie over a table of :func:`prefixes`.

    A node is named by its smallest conversation and its depth. ``n_convs`` counts conversations that begin
    with its turns, ``n_children`` its children, ``n_leaves`` the nodes without children in its subtree, and
    ``saved_bytes`` adds up, over its subtree, the bytes of each node's last text for every conversation but
    one: what storing shared turns once would save. No conversations give no nodes.
    """
    found = members.groupBy("depth", "path").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("parent_path").alias("parent_path"),
        F.min("n_bytes").alias("n_bytes"))
    nodes = written(found.withColumn("node", F.monotonically_increasing_id()), "prefix_trie")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("path").alias("parent_path"),
                         (F.col("depth") + 1).alias("depth"))
    placed = nodes.drop("path").join(above, ["depth", "parent_path"], "left").drop("parent_path")
    siblings = following(in_chunks(placed, "parent", "conv_id"), "parent", "conv_id", "node", "next")
    children = siblings.where("parent is not null").groupBy("parent").agg(
        F.count("*").alias("n_children"), F.min_by("node", "conv_id").alias("first"))
    tree = written(siblings.join(children.withColumnRenamed("parent", "node"), "node", "left")
                   .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "prefix_trie")

    # Arc 2n enters node n, arc 2n + 1 leaves it.
    enter = F.struct((2 * F.col("node")).alias("id"), F.coalesce(2 * F.col("first"), 2 * F.col("node") + 1).alias("next"))
    leave = F.struct((2 * F.col("node") + 1).alias("id"), F.coalesce(2 * F.col("next"), 2 * F.col("parent") + 1).alias("next"))
    tour = tree.select(F.explode(F.array(enter, leave)).alias("arc")).select("arc.id", "arc.next")
    places = list_ranks(tour).select(F.shiftright("id", 1).alias("node"), F.col("id").bitwiseAND(1).alias("leaves"), "place")

    # Only entering counts; a node's own value is part of its subtree.
    value = {"leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("n_bytes")}
    arcs = places.join(tree.select("node", *(v.alias(f"own_{name}") for name, v in value.items())), "node")
    arcs = arcs.withColumn("chunk", F.floor(F.col("place") / _CHUNK)).withColumn("all", F.lit(0))
    entered = {name: F.when(F.col("leaves") == 0, F.col(f"own_{name}")).otherwise(0) for name in value}
    sums = running(written(arcs, "prefix_trie"), "all", ["place"], **entered)
    subtree = sums.groupBy("node").agg(*(
        (F.max(F.when(F.col("leaves") == 1, F.col(name))) - F.max(F.when(F.col("leaves") == 0, F.col(name) - F.col(f"own_{name}")))).alias(name)
        for name in value))
    return tree.join(subtree, "node").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                                             F.col("leaf").alias("n_leaves"), F.col("saved").alias("saved_bytes"))


def endings(members: DataFrame) -> DataFrame:
    """(conv_id, depth, ended): the node at which each conversation ``ended`` has its last turn."""
    first = members.groupBy("depth", "path").agg(F.min("conv_id").alias("first"))
    last = members.where(F.col("depth") == F.col("turns")).select("depth", "path", F.col("conv_id").alias("ended"))
    return last.join(first, ["depth", "path"]).select(F.col("first").alias("conv_id"), "depth", "ended")
