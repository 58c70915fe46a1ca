"""Where jobs store their tables: a fresh folder under the cluster's shared checkpoint folder.

The shared folder is the session's ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory).  Only a local session with neither set gets a temporary folder of its
own; on a cluster the setting is required, because a machine-local folder would not be seen
by the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job output and lineage checkpoints."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tillstack-")
    context.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/tillstack/{purpose}-{uuid.uuid4().hex}"
