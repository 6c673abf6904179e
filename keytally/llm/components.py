"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of ``links`` (a, b): the smallest id reachable.

    Each round hangs a node's neighbours, and the node, under the smallest of them; trees flatten to
    stars in a number of rounds that grows with the logarithm of the longest chain. Repeated links and
    links of a node to itself do no harm.
    """
    edges = written(links.select("a", "b").distinct(), "components")
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        hung = written(
            both.join(least, "a")
            .select(F.explode(F.array(F.struct(F.col("a").alias("a"), "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e"))
            .select(F.col("e.a").alias("a"), F.col("e.least").alias("b")).distinct(), "components")
        # A star has one link for each node: to its centre, which is the smallest id.
        nodes = hung.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("b"))
        if nodes.where("n > 1").isEmpty():
            return nodes.select(F.col("a").alias("id"), F.col("b").alias("component"))
        edges = hung

