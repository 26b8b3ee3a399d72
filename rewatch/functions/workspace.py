"""Where jobs keep intermediate and output data.

On a cluster, ``spark.checkpoint.dir`` names a shared, reliable folder (HDFS, S3,
...). Jobs cut lineage there with ``checkpoint()`` and write their default outputs
under it. Only a session on one machine may go without the setting; it gets a fresh
folder of its own, created once per session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder. Where none is set, a session with a local
    master gets a fresh local one and any other raises ``RuntimeError``, since
    executors on other machines could not read a local folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rewatch-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return sc.getCheckpointDir()


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared root."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "rewatch-jobs", job, uuid.uuid4().hex)
