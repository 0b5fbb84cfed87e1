"""Shared working folders for jobs that keep state between runs.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
jobs create their tables under it. Only a local-mode session without that
setting gets a fresh temporary folder, so tests and notebooks work unchanged.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if needed.

    Raises RuntimeError on a non-local session without ``spark.checkpoint.dir``:
    a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a shared folder before running stateful jobs")
        root = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for the tables of one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tillroll/{job}/run-{uuid.uuid4().hex}"


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which a job keeps its tables over ``source`` between sessions.

    It lies directly under the folder that ``spark.checkpoint.dir`` names: Spark
    adds a folder per application to that setting, which a later session could not
    find again. Jobs over different inputs never share a folder.
    """
    own = checkpoint_root(spark)
    setting = spark.conf.get(_CONF, None) or spark.sparkContext.getConf().get(_CONF, None)
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{(setting or own).rstrip('/')}/tillroll/{job}/{key}"
