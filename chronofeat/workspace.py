"""Where jobs write snapshot versions, training sets and stream checkpoints.

On a cluster this is the shared folder the session names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh private folder, which its Spark context then remembers.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or context.getConf().get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if root:
        return root.removeprefix("file:").rstrip("/") if context.master.startswith("local") else root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="chronofeat-"))
    return context.getCheckpointDir().removeprefix("file:")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder path for one run of a job; nothing is created or removed here."""
    return f"{shared_root(spark)}/chronofeat/{name}-{uuid.uuid4().hex[:12]}"
