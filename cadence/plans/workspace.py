"""Shared folders for jobs that write: taken from the session's checkpoint setting.

On a cluster every executor must see the same folder, so jobs never fall back
to a machine-local temporary directory: they use ``spark.checkpoint.dir``,
which the cluster names, and fail clearly when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder: ``spark.checkpoint.dir``, else the one set on its SparkContext.

    Raises if neither is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for job ``name`` under the shared root; ``fresh`` adds a unique run suffix."""
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{shared_root(spark)}/cadence/{name}{suffix}"
