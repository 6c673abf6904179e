"""Running values and neighbours in tables too large, or groups too hot, to be sorted in one place.

A table is cut into chunks that follow each other in order. What a group has in earlier chunks is summed up
per chunk; only groups that lie in several chunks need it, and of these there are fewer than chunks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.llm.common import written

_KINDS = {"sum": (F.sum, lambda a, b: a + b), "xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(b))}


def in_chunks(df: DataFrame, *order: str) -> DataFrame:
    """``df`` as a written table with a column ``chunk``; chunks follow each other in ``order``."""
    return written(df.repartitionByRange(*order).withColumn("chunk", F.spark_partition_id()), "ordered")


def _edges(chunked: DataFrame, group: str, *values: Column) -> DataFrame:
    """Per chunk the ``values`` of groups that lie in several chunks."""
    several = Window.partitionBy(group)
    parts = chunked.groupBy(group, "chunk").agg(*values)
    return parts.withColumn("chunks", F.count("*").over(several)).where("chunks > 1").drop("chunks")


def running(chunked: DataFrame, group: str, order: list[str], kind: str = "sum", **values: Column) -> DataFrame:
    """Add to every row the running ``kind`` ('sum' or 'xor') of each of ``values`` within its group.

    ``order`` must tell the rows of a group apart and agree with the order of the chunks.
    """
    over, both = _KINDS[kind]
    before = Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    edges = _edges(chunked, group, *(over(v).alias(f"{name}_before") for name, v in values.items())).select(
        F.col(group).alias("group_before"), F.col("chunk").alias("chunk_before"),
        *(over(f"{name}_before").over(before).alias(f"{name}_before") for name in values))
    here = Window.partitionBy("chunk", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = chunked.select("*", *(over(v).over(here).alias(name) for name, v in values.items()))
    joined = local.join(edges, F.col(group).eqNullSafe(F.col("group_before")) & (F.col("chunk") == F.col("chunk_before")), "left")
    return joined.select(*chunked.columns, *(both(F.col(name), F.coalesce(f"{name}_before", F.lit(0))).alias(name) for name in values))


def following(chunked: DataFrame, group: str, order: str, value: str, name: str) -> DataFrame:
    """Add as ``name`` the ``value`` of the next row of the same group, null for its last."""
    later = Window.partitionBy(group).orderBy("chunk")
    edges = _edges(chunked, group, F.min_by(value, order).alias("first_there"), F.max(order).alias("last_here")).select(
        F.col(group).alias("group_there"), "last_here", F.lead("first_there").over(later).alias("first_there"))
    here = Window.partitionBy("chunk", group).orderBy(order)
    local = chunked.withColumn(name, F.lead(value).over(here))
    joined = local.join(edges, F.col(group).eqNullSafe(F.col("group_there")) & (F.col(order) == F.col("last_here")), "left")
    return joined.select(*chunked.columns, F.coalesce(name, "first_there").alias(name))


def list_ranks(links: DataFrame, last: int = 20_000) -> DataFrame:
    """(id, place) of every element of a linked list (id, next), from 0; ``next`` is null at the end.

    In each round elements toss a coin, and those with heads take the next one out of the list if it has
    tails; on average a quarter goes. What is left, at most ``last`` elements, is ranked in one task. Then
    those taken out get their places from those who took them, last round first. The work of all rounds
    together grows with the length of the list.
    """
    live, rounds = written(links.select("id", "next", F.lit(1).cast("long").alias("steps")), "list_ranks"), []
    while live.count() > last:
        heads = [F.xxhash64(F.lit(len(rounds)), F.col(c)).bitwiseAND(1) == 1 for c in ("id", "next")]
        takes = heads[0] & ~heads[1] & F.col("next").isNotNull()
        takers = live.where(takes).select(F.col("next").alias("id"), F.col("id").alias("taker"), F.col("steps").alias("ahead"))
        stage = written(live.where(~takes).join(takers, "id", "left"), "list_ranks")
        rounds.append(stage.select("id", "taker", "ahead"))
        live = written(stage.select(F.coalesce("taker", "id").alias("id"), "next",
                                    (F.col("steps") + F.coalesce("ahead", F.lit(0))).alias("steps")), "list_ranks")

    def rank(rest: pa.Table) -> pa.Table:
        ids, following = rest.column("id").to_numpy(), rest.column("next").fill_null(-1).to_numpy()
        order = np.argsort(ids)
        end = len(ids)
        at = np.append(order[np.searchsorted(ids, following, sorter=order) % max(end, 1)], end)
        at[:-1][rest.column("next").is_null().to_numpy(zero_copy_only=False)] = end
        togo = np.append(rest.column("steps").to_numpy(), 0)  # steps from each element to past the end
        while (at != end).any():
            togo, at = togo + togo[at], at[at]
        return pa.table({"id": ids, "place": togo.max() - togo[:-1]})

    places = live.groupBy().applyInArrow(rank, "id long, place long")
    for stage in reversed(rounds):
        own = F.struct(F.coalesce("taker", "id").alias("id"), F.col("place"))
        taken = F.struct(F.col("id"), (F.col("place") + F.col("ahead")).alias("place"))
        met = stage.join(places.withColumnRenamed("id", "known"), F.coalesce("taker", "id") == F.col("known"))
        places = met.select(F.explode(F.when(F.col("taker").isNull(), F.array(own)).otherwise(F.array(own, taken))).alias("p")).select("p.id", "p.place")
    return written(places, "list_ranks")
