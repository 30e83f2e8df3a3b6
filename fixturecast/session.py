"""Session settings the jobs expect, and where stored tables live."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings for every run: UTC for day boundaries, adaptive execution for
# runtime join choice, partition coalescing and skew splitting.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies SESSION_SETTINGS to a running session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``, a shared folder).
    Only a local-mode session without one gets a fresh folder of its own,
    so a test run never needs a cluster setting.
    """
    base = checkpoint_dir(spark)
    if base:
        return base
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for stored tables")
    import tempfile

    base = tempfile.mkdtemp(prefix="fixturecast-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir()


def store_root(spark: SparkSession, store: str | None = None, inputs: str | None = None) -> str:
    """Where stage jobs and incremental state keep their tables.

    ``store`` if given; else a folder in the checkpoint dir, one per input
    folder (``inputs``), so that stored state, stream checkpoints and stage
    tables of different datasets never mix.
    """
    if store:
        return store
    base = ensure_checkpoint_dir(spark).rstrip("/") + "/fixturecast_store"
    if inputs is None:
        return base
    location = inputs if "://" in inputs else os.path.abspath(inputs)
    return f"{base}/{hashlib.sha1(location.encode()).hexdigest()[:16]}"
