"""Where jobs write their outputs and checkpoints.

Jobs that persist tables, models or stream state write below the shared
folder that the cluster names in ``spark.checkpoint.dir``.  The folder is
read from the session; this module never invents a machine-local one.
Each run gets its own fresh subfolder, so reruns never overwrite or delete
earlier output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class WorkspaceNotConfigured(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/lectern/{job}/{uuid.uuid4().hex}"
