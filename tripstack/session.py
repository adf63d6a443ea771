"""Where jobs keep what they write.

Jobs write tables, landed objects and stream progress under the shared folder
the cluster names in ``spark.checkpoint.dir``. On a local master with no such
setting a private temporary folder is created and registered, which is what
tests do; on a cluster the setting is required, because a machine-local folder
would not be visible to other executors and would not survive their loss.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, without a trailing slash."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tripstack-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/tripstack/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
