"""From raw documents to packed training sequences.

Stages run in order. Each gets a session, the documents that the one before kept, and the folder of the
tables, and returns documents; the last returns the pieces of packed sequences. Columns besides those of
``documents`` are handed on unchanged, whatever their names. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm import mixing, ngram_join, packing, quality, secrets
from keytally.llm.common import boxed, written


def select_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are likely toxic or poor, by a model of the table ``labels``.

    Null and empty texts have no traits and share one grade; repeated rows stay or go together.
    """
    graded = quality.grade(boxed(docs), quality.fit_documents(spark, root), "row.text")
    return graded.where(F.col("tails")[1] >= quality.SELECT_FROM).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group that shares most of its 5-word shingles.

    Of repeated rows one stays. Null and empty texts are nobody's copies; rows without an id all stay.
    """
    return ngram_join.one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets and count the characters anew; every row stays, and null texts stay null."""
    return secrets.redacted(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources up to twice; every document is used.

    A null source is a source. Null and empty texts count no tokens and are used with their neighbours.
    """
    mixed = mixing.mix(boxed(docs), max_repeats=2.0, id_col="row.doc_id", text_col="row.text", source_col="row.source")
    return mixed.select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens; a null or empty text is its end token alone."""
    return packing.piece_digests(docs)


STAGES = [
    ("quality classifier", select_quality),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, root), "corpus_pipeline")
    return docs
