"""Session settings the jobs rely on, and where they keep durable state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# All formatted times, UTC dates and window arithmetic are defined in UTC.
UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (formatting and date parts follow it)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir) when the
    cluster names one. Only a local-mode session without that setting gets a
    fresh private folder, so a cluster job never writes to machine-local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streaming jobs and table writes need a shared folder"
        )
    root = tempfile.mkdtemp(prefix="keytally-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the state root for one run of ``job``."""
    return f"{state_root(spark)}/keytally/{job}/{uuid.uuid4().hex}"



def ship_by_value(module_name: str) -> None:
    """Send the functions of ``module_name`` to Python workers by value.

    Pandas UDFs defined in this package then run on executors where the
    package is not installed.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
