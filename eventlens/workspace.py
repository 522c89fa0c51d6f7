"""Where jobs keep checkpoints and intermediate tables.

On a cluster this must be shared storage every executor and the driver can
reach; the cluster names it in ``spark.checkpoint.dir``. Jobs read that
setting from the session. Only a local-mode session without the setting
gets a fresh folder of its own, so tests and single-machine runs work out of
the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises on a cluster session without ``spark.checkpoint.dir``: a local
    temporary folder would not be visible to executors or survive them.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlens-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage for checkpoints"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "eventlens", job, uuid.uuid4().hex)
