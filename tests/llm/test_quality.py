"""The ordinal classifier: recovers graded texts it has not seen, and keeps thresholds in order."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from keytally.llm import quality


def graded_texts(n, seed):
    """Made-up texts whose marker words tell their grade."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        grade = i % 3
        words = [f"w{rng.randrange(3000)}" for _ in range(60)] + [["awful", "dull", "fine"][grade]] * rng.randrange(1, 4)
        rng.shuffle(words)
        rows.append((i, " ".join(words), grade))
    return rows


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, grade int"
    model = quality.fit(spark.createDataFrame(graded_texts(1500, 1), schema), 3)
    assert list(model.thresholds) == sorted(model.thresholds)
    got = quality.grade(spark.createDataFrame(graded_texts(300, 2), schema), model).collect()
    assert np.mean([sum(p >= 0.5 for p in r.tails) == r.grade for r in got]) > 0.95
    assert all(r.tails[0] >= r.tails[1] and abs(r.expected_grade - sum(r.tails)) < 1e-9 for r in got)


def test_documents_are_separated(spark, data_root):
    root = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").join(quality.quality_report(spark, root), "doc_id")
    clean = F.col("quality").eqNullSafe(1) & F.col("toxic").eqNullSafe(0)
    row = labels.agg(F.avg(F.when(clean, F.col("selected").cast("int"))).alias("clean"),
                     F.avg(F.when(~clean, F.col("selected").cast("int"))).alias("other")).first()
    assert row.clean > 0.98 and row.other < 0.1


def test_unseen_documents_are_separated(spark, data_root):
    root = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", quality.rating(F.col("quality"), F.col("toxic")).alias("grade"))
    rated = spark.read.parquet(f"{root}/documents.parquet").join(labels.where("grade is not null"), "doc_id")
    half = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2
    graded = quality.grade(rated.where(half == 0), quality.fit(rated.where(half == 1), 3))
    chosen = (F.col("tails")[1] >= quality.SELECT_FROM).cast("int")
    row = graded.agg(F.avg(F.when(F.col("grade") == 2, chosen)).alias("clean"), F.avg(F.when(F.col("grade") < 2, chosen)).alias("other")).first()
    assert row.clean > 0.98 and row.other < 0.1


def test_odd_rows(odd_documents, no_documents):
    model = quality.fit(no_documents.withColumn("grade", F.lit(1)), 3)
    assert quality.grade(odd_documents, model).count() == odd_documents.count()
    assert quality.grade(no_documents, model).count() == 0
    rated = odd_documents.withColumn("grade", (F.col("key") % 3).cast("int"))
    assert quality.grade(odd_documents, quality.fit(rated, 3)).where("expected_grade is null").count() == 0
