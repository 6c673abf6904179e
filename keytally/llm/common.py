"""Helpers that several operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.session import run_folder
from keytally.sources import fs

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared folder, read back.

    Later steps then don't repeat the work, survive lost executors, and know the table's size. Once the
    table is complete, the shuffle files that led to it are removed.
    """
    return _stored(df, run_folder(df.sparkSession, job))


@contextmanager
def passing(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """As :func:`written`, for a table that nothing reads after the ``with`` block, which removes it."""
    path = run_folder(df.sparkSession, job)
    try:
        yield _stored(df, path)
    finally:
        fs.remove_folder(df.sparkSession, path)


def _stored(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def boxed(df: DataFrame, *columns: Column) -> DataFrame:
    """All columns of ``df`` as one struct ``row``, and ``columns``, whose names can then clash with none."""
    return df.select(F.struct("*").alias("row"), *columns)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def words(text: Column) -> Column:
    """Words of a text; none for a null, empty or blank one."""
    return F.filter(F.split(F.coalesce(text.cast("string"), F.lit("")), SPACE), lambda w: w != "")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
