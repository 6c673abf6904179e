"""Temperature mixing of sources, realised as budgeted permutations of blocks.

A source's weight is its token share to the power of an exponent: 1 keeps natural shares, 0 makes all
sources equal. The exponent is bisected until the mix reaches a target entropy or until no source
repeats more often than allowed. Each source then runs through its blocks in a new permutation per
epoch, until its part of the token budget is used. Everything runs on built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.common import WORD, boxed, written

# A source has so many blocks, and a block so many parts, at most; the last part used is whole.
BLOCKS = 4096
_STEPS_PER_JOB = 5


def token_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def exponent(shares: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None,
             steps: int = 30) -> float:
    """Exponent for ``shares`` (source, share), found by bisection.

    With ``target_entropy`` (a fraction of the entropy of equal weights) the largest exponent that
    reaches it; with ``max_repeats`` the smallest whose most repeated source is used at most that many
    times as often as the least repeated one. Each job measures all the points that the next
    ``_STEPS_PER_JOB`` bisections may ask for, whatever the number of sources.
    """
    if (target_entropy is None) == (max_repeats is None):
        raise ValueError("give either target_entropy or max_repeats")
    low, high = 0.0, 1.0
    for _ in range(0, steps, _STEPS_PER_JOB):
        n = 1 << _STEPS_PER_JOB
        points = [low + (high - low) * i / n for i in range(1, n)]
        p, a = F.col("share"), F.col("a")
        power = shares.where("share > 0").select("share", F.explode(F.array(*map(F.lit, points))).alias("a"))
        z = F.sum(F.pow(p, a))
        entropy = F.log(z) - F.sum(F.pow(p, a) * a * F.log(p)) / z
        measured = power.groupBy("a").agg(
            (entropy / F.greatest(F.log(F.count("*").cast("double")), F.lit(1e-12))).alias("entropy"),
            F.pow(F.max("share") / F.min("share"), 1 - a).alias("repeats"))
        by_point = {r.a: r for r in measured.collect()}
        if not by_point:
            return 1.0
        left, right = 0, n
        while right - left > 1:
            middle = (left + right) // 2
            row = by_point[points[middle - 1]]
            enough = row.entropy >= target_entropy if target_entropy is not None else row.repeats > max_repeats
            left, right = (middle, right) if enough else (left, middle)
        low, high = low + (high - low) * left / n, low + (high - low) * right / n
    return low if target_entropy is not None else high


def _deal(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """Rows of ``docs`` with their source, block, part of the block and tokens."""
    who = [F.col(id_col), F.col(text_col)]
    return boxed(docs, F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("_source"),
                 F.pmod(F.xxhash64(F.lit(seed), *who), F.lit(BLOCKS)).cast("int").alias("_block"),
                 F.pmod(F.xxhash64(F.lit(seed + 1), *who), F.lit(BLOCKS)).cast("int").alias("_part"),
                 token_count(F.col(text_col)).alias("_tokens"))


def _place(epoch: Column, seed: int) -> Column:
    """Where a block stands in the permutation of an epoch."""
    return F.xxhash64(F.lit(seed), F.col("_source"), epoch, F.col("_block"))


def mix(docs: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None,
        budget_tokens: int | None = None, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """Rows of ``docs`` as often as the mix uses them, with ``epoch`` (from 0) and ``place``.

    Sorting by (epoch, place) gives the training order. Without a budget, the budget is what lets the
    least repeated source run through once, so that no document is left out. A null source is a source;
    null and empty texts count no tokens and come with the other rows of their part; repeated rows stay
    together; an empty table gives no rows. Result columns replace equally named columns of ``docs``.
    """
    dealt = _deal(docs, id_col, text_col, source_col, seed)
    parts = written(dealt.groupBy("_source", "_block", "_part").agg(F.sum("_tokens").alias("tokens")), "mixing")
    totals = parts.groupBy("_source").agg(F.sum("tokens").alias("total"))
    whole = totals.agg(F.sum("total")).first()[0] or 0
    shares = written(totals.withColumn("share", F.col("total") / F.lit(float(max(whole, 1)))), "mixing")
    power = exponent(shares, target_entropy, max_repeats)
    weight = F.when(F.col("share") > 0, F.pow("share", F.lit(power)))
    sums = shares.agg(F.sum(weight).alias("z"), F.min(weight / F.col("share")).alias("least")).first()
    z = sums.z or 1.0
    budget = float(budget_tokens) if budget_tokens is not None else whole * z / (sums.least or 1.0)
    # Uses of a source: its budget over its tokens. Sources without tokens run through once.
    uses = F.coalesce(F.lit(budget / z) * weight / F.col("total"), F.lit(1.0))
    plan = (shares.withColumn("_uses", uses + 1e-9).withColumn("_whole", F.floor("_uses"))
            .withColumn("_left", ((F.col("_uses") - F.col("_whole")) * F.col("total")).cast("long"))
            .select("_source", "_whole", "_left"))

    # The last epoch stops at a block of its permutation, and there at a part.
    blocks = (parts.groupBy("_source", "_block").agg(F.sum("tokens").alias("tokens")).join(plan, "_source")
              .withColumn("_stop", _place(F.col("_whole"), seed)))
    so_far = Window.partitionBy("_source").orderBy("_stop").rowsBetween(Window.unboundedPreceding, 0)
    last = (blocks.withColumn("sum", F.sum("tokens").over(so_far))
            .where("sum > _left and sum - tokens <= _left")
            .select("_source", "_block", "_stop", (F.col("_left") - F.col("sum") + F.col("tokens")).alias("rest")))
    in_block = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    stops = (parts.join(last, ["_source", "_block"]).withColumn("sum", F.sum("tokens").over(in_block))
             .groupBy("_source", "_stop").agg(F.min(F.when(F.col("sum") > F.col("rest"), F.col("_part"))).alias("_stop_part")))
    plan = written(plan.join(stops, "_source", "left"), "mixing")

    here = _place(F.col("_whole"), seed)
    more = (here < F.col("_stop")) | ((here == F.col("_stop")) & (F.col("_part") < F.col("_stop_part")))
    times = F.col("_whole") + F.coalesce(more, F.lit(False)).cast("int")
    used = (dealt.join(plan, "_source").withColumn("_times", times).where("_times > 0")
            .withColumn("_epoch", F.explode(F.sequence(F.lit(0), (F.col("_times") - 1).cast("int")))))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("epoch", "place")]
    return used.select(*kept, F.col("_epoch").alias("epoch"), _place(F.col("_epoch").cast("long"), seed).alias("place"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all ``documents`` in which no source repeats more than twice: one row per use."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mix(docs, max_repeats=2.0).select("doc_id", "source", token_count(F.col("text")).alias("n_tokens"),
                                             "epoch", "place")
