"""Versioned Parquet tables with atomic replace, for compacted state.

Layout under a table root::

    _commits/<version>.json   manifest: the data folder of every partition
    data/<write id>/part=<value>/part-*.parquet

A writer puts new partition folders under a fresh ``data/<write id>`` and then
publishes the next manifest with an atomic create-by-rename. Readers take the
highest committed manifest and read exactly the folders it lists, so they see
the old or the new table, never a mix, and a failed writer leaves no trace
visible to them. An upsert rewrites only the partitions it touches (a date,
or a key-hash bucket); the manifest keeps pointing at the untouched ones.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.sources import fs

_COMMITS = "_commits"


class ConcurrentCommit(RuntimeError):
    """Another writer committed since the version that this write builds on."""


def _manifest_name(version: int) -> str:
    return f"{version:020d}.json"


def current_version(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """The latest committed version and its partition -> folder map ((0, {}) if none)."""
    names = [n for n in fs.list_names(spark, f"{root}/{_COMMITS}") if n.endswith(".json")]
    if not names:
        return 0, {}
    latest = max(names)
    manifest = json.loads(fs.read_text(spark, f"{root}/{_COMMITS}/{latest}"))
    return int(manifest["version"]), dict(manifest["partitions"])


def read_versioned(spark: SparkSession, root: str, schema: T.StructType,
                   partitions: list[str] | None = None, version: tuple[int, dict[str, str]] | None = None) -> DataFrame:
    """Content of a versioned table, now or as of a ``version`` read before; ``partitions`` limits it to some."""
    _, parts = version or current_version(spark, root)
    folders = [f"{root}/{p}" for d, p in sorted(parts.items()) if partitions is None or d in partitions]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def _write_partitions(df: DataFrame, root: str, part_col: Column) -> tuple[str, list[str]]:
    write_id = uuid.uuid4().hex
    folder = f"data/{write_id}"
    spark = df.sparkSession
    # Rebalancing brings a partition's rows together in few files and splits large ones.
    (df.withColumn("part", part_col.cast("string")).hint("rebalance", "part")
       .write.mode("errorifexists").partitionBy("part").parquet(f"{root}/{folder}"))
    parts = [n[len("part="):] for n in fs.list_names(spark, f"{root}/{folder}") if n.startswith("part=")]
    return folder, parts


def _commit(spark: SparkSession, root: str, version: int, parts: dict[str, str]) -> None:
    body = json.dumps({"version": version, "partitions": parts}, sort_keys=True)
    if not fs.publish_text(spark, f"{root}/{_COMMITS}/{_manifest_name(version)}", body):
        raise ConcurrentCommit(f"concurrent commit to {root} at version {version}")


def replace_table(df: DataFrame, root: str, part_col: Column,
                  base: tuple[int, dict[str, str]] | None = None) -> int:
    """Atomically replace the whole table with ``df``, partitioned by ``part_col``.

    Raises ``ConcurrentCommit`` if the table is newer than ``base``, the version that ``df`` was made from.
    """
    spark = df.sparkSession
    version, _ = base or current_version(spark, root)
    folder, written = _write_partitions(df, root, part_col)
    _commit(spark, root, version + 1, {p: f"{folder}/part={p}" for p in written})
    return version + 1


def replace_partitions(df: DataFrame, root: str, part_col: Column, touched: list[str],
                       base: tuple[int, dict[str, str]]) -> int:
    """Atomically replace the ``touched`` partitions with the rows of ``df``.

    ``df`` must hold the complete new content of every touched partition;
    partitions not touched keep their folders of ``base``, the version that
    ``df`` was made from. Raises ``ConcurrentCommit`` if the table is newer.
    """
    spark = df.sparkSession
    version, parts = base
    folder, written = _write_partitions(df, root, part_col)
    gone = set(touched)
    new_parts = {p: f for p, f in parts.items() if p not in gone}
    new_parts.update({p: f"{folder}/part={p}" for p in written})
    _commit(spark, root, version + 1, new_parts)
    return version + 1


def date_text(c: Column) -> Column:
    """Partition value text (``yyyy-MM-dd``) of a date column."""
    return F.date_format(c, "yyyy-MM-dd")


def hash_bucket(c: Column, buckets: int) -> Column:
    """Partition value of a key-hash bucket, for tables keyed without a time column."""
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("string")
