"""Session helpers: where jobs keep tables and checkpoints.

Jobs write their tables under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when a session has none (a laptop, a unit
test) is a fresh local folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None over Spark Connect."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, registering a private one if the session has none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    if sc is None or not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="demandlab-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the shared folder; returns the folder."""
    sc = _context(spark)
    if sc is None:
        return shared_dir(spark)
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one job run under the shared folder."""
    return os.path.join(shared_dir(spark), "demandlab", f"{label}-{uuid.uuid4().hex}")


def build_session(app_name: str = "demandlab", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off, for command-line runs."""
    b = (SparkSession.builder.appName(app_name)
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
         .config("spark.sql.files.maxPartitionBytes", "256m")
         .config("spark.ui.enabled", "false"))
    if master:
        b = b.master(master)
    return b.getOrCreate()
