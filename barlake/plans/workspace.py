"""Where jobs keep what they write, and how they cut long lineages.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``
(read from the session).  Only when a session names none, as in local runs
and tests, does this module pick a local folder and set it as the
checkpoint directory.  Every job run writes below a fresh sub-folder, so
concurrent or repeated runs never share paths, and nothing here deletes
anything; who made a folder may remove it in the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder (its checkpoint directory)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        _ensure_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="barlake-work-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def _ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared work folder."""
    return f"{shared_root(spark)}/barlake/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable (sets a directory only when none is set)."""
    shared_root(spark)
