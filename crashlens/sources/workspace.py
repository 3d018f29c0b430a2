"""Scratch folders for jobs that write intermediate or published tables.

Jobs write below the folder the cluster names in ``spark.checkpoint.dir`` (shared storage that
every executor and the driver can reach), each run in a new sub-folder of its own. A session in
local mode, where the driver and every task share one machine, may have none; it then gets a new
temporary folder on that machine. On a cluster without the setting the jobs refuse to run rather
than write to a folder only one machine can see. Nothing here deletes anything.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory (see the module notes for local mode)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.conf.get("spark.master", "").startswith("local"):
        return tempfile.mkdtemp(prefix="crashlens-")
    raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for job output")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint directory, named for its purpose."""
    return f"{checkpoint_root(spark)}/crashlens-{purpose}-{uuid.uuid4().hex[:12]}"
