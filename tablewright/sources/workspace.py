"""Where jobs write: a shared folder taken from the session.

On a cluster ``spark.checkpoint.dir`` names a shared, reliable folder; jobs
write their tables, exports and stream progress beneath it. Only when the
session names none and runs in a single process is a private folder created.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_ROOT_NAME = "tablewright"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a private one is set only for a local session that names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tablewright-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder beneath the shared root for one job's outputs."""
    return "/".join([checkpoint_root(spark), _ROOT_NAME, *parts])


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return workspace(spark, job, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def new_version_name() -> str:
    """Version names sort in creation order."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
