"""Where jobs put the files they write: a folder under the cluster's checkpoint directory.

On a cluster, ``spark.checkpoint.dir`` names shared storage that every executor
can reach, so lake days, published tables, stream checkpoints and lineage cuts go
there.  Only a local-mode session without that setting gets a fresh folder of its
own, which is then also made the session's checkpoint directory.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a new local folder only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    root = tempfile.mkdtemp(prefix="larder-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder for one run of a job (never reused, never cleared)."""
    return f"{checkpoint_root(spark)}/larder-work/{purpose}-{uuid.uuid4().hex[:12]}"


def new_database_name(prefix: str) -> str:
    """A unique catalog namespace name for one run of a job."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
