"""Where jobs keep their durable state.

Streaming checkpoints, topic tables written by a job and lineage cuts all go
under the shared folder the session names in ``spark.checkpoint.dir``. On a
cluster that folder is on shared storage, so state survives a lost executor
or a restarted driver. Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that keep state"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; it never reuses an existing path."""
    return f"{work_root(spark)}/feedloom/{job}/{uuid.uuid4().hex}"
