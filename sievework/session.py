"""Where jobs keep their outputs and checkpoints.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``,
which a cluster shares between all executors. Only when a session has none
(a local test session) is a fresh temporary folder made and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_base(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sievework-"))
        base = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_root(spark: SparkSession, name: str) -> str:
    """A new, unused storage root for one job run, under the shared folder."""
    return f"{checkpoint_base(spark)}/sievework/{name}-{uuid.uuid4().hex[:12]}"
