"""Required Spark session settings and the shared scratch directory for intermediate data."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key; by default Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Shredding would store 5 and 5.0 in the same decimal column, but integer fields must distinguish them.
    "spark.sql.variant.writeShredding.enabled": "false",
    "spark.sql.variant.pushVariantIntoScan": "false",
    # Split skewed join keys across tasks, even if that introduces an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session and return it."""
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    # By default Spark uses one listing task per file, which for many small files takes longer than reading them.
    listing_parallelism = max(32, spark.sparkContext.defaultParallelism)
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", listing_parallelism
    )
    return spark


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that setting out. It gets a temporary folder that is removed
    when the process ends.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = _local_scratch_root()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@functools.cache
def _local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="nestmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"
